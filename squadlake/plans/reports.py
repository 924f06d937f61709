"""Standard Gold reports: leaderboards, the position group summary and the full listing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake import schemas
from squadlake.operators.ranking import top_rows, with_row_number
from squadlake.operators.timeline import Timeline, running_count
from squadlake.sources.tables import WriteResult, replace_table
from squadlake.workspace import materialize_with_size

LEADERBOARD_COLUMNS = (
    "name",
    "position_group",
    "goals",
    "assists",
    "performance_score",
    "market_tier",
)


def top_performers(
    scored: DataFrame, k: int = 10, tie_break: Sequence[str] = ("player_id",)
) -> DataFrame:
    """Return the top ``k`` rows by performance score. Rows tied at the cutoff may be excluded."""
    sort_keys = [F.desc_nulls_last("performance_score"), *tie_break]
    return top_rows(scored, sort_keys, k).select("place", *LEADERBOARD_COLUMNS)


def sql_leaderboard(
    spark: SparkSession,
    gold_table: str,
    k: int = 15,
    identity: Sequence[str] = ("player_id",),
) -> DataFrame:
    """Query a registered Gold table with SQL for the top ``k`` rows by rank.

    The ``identity`` columns precede the leaderboard columns in both the output and the tie-break order.
    """
    columns = ", ".join([*identity, *LEADERBOARD_COLUMNS])
    return spark.sql(
        f"""
        SELECT row_number() OVER (ORDER BY performance_rank, {columns}) AS place, {columns}
        FROM (SELECT * FROM IDENTIFIER(:gold) ORDER BY performance_rank, {columns} LIMIT :k)
        ORDER BY place
        """,
        {"gold": gold_table, "k": k},
    )


def summary_aggregates() -> list[Column]:
    """Return aggregates for player count, goals, assists and mean value, aliased for the dashboards."""
    return [
        F.count("*").alias("nb_joueurs"),
        F.sum("goals").alias("total_buts"),
        F.sum("assists").alias("total_passes"),
        F.round(F.avg("transfer_value_eur")).alias("valeur_moy_eur"),
    ]


def summarise(players: DataFrame, *keys: str) -> DataFrame:
    return players.groupBy(*keys).agg(*summary_aggregates())


def group_summary(players: DataFrame) -> DataFrame:
    """Summarise each position group, with ``place`` as the row number ordered by group name."""
    summary = materialize_with_size(summarise(players, "position_group"))
    numbered = Timeline.of(summary, [], ["position_group"]).with_columns(
        place=running_count()
    )
    return numbered.rows.select(F.col("place").cast("int"), *summary.rows.columns)


def export_listing(
    ranked: DataFrame, path: str, columns: Sequence[str], tie_break: Sequence[str]
) -> WriteResult:
    """Write ``columns`` for all rows in rank order, with the row number in ``place``.

    Reading the output files in filename order yields rows sorted by ``place``. Requires one shuffle.
    """
    sort_keys = ["performance_rank", *tie_break]
    numbered = with_row_number(
        ranked.select(*dict.fromkeys([*columns, *sort_keys])), sort_keys, "place"
    )
    return replace_table(numbered.select("place", *columns), path)


def preview(silver: DataFrame, k: int = 5) -> DataFrame:
    """Return ``k`` arbitrary rows. Spark stops scanning once it reaches the limit."""
    return silver.select(*schemas.SILVER.names).limit(k)


def render(report: DataFrame, max_rows: int = 20) -> str:
    """Format the first ``max_rows`` rows of a report as an aligned text table for logging."""
    rows = report.take(max_rows + 1)
    cells = [
        report.columns,
        *([str(value) for value in row] for row in rows[:max_rows]),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.ljust, line, widths)).rstrip() for line in cells]
    return "\n".join(lines + ["..."] * (len(rows) > max_rows))
