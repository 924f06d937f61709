"""Star schema of the scored history for BI tools: facts plus player, team and date dimensions."""

from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.functions import dates
from squadlake.operators.latest import latest_per_key
from squadlake.operators.lookup import join_lookup
from squadlake.operators.ranking import with_row_number
from squadlake.operators.snapshots import RECENCY_ORDER, get_current_players
from squadlake.plans.gold import with_metrics
from squadlake.sources import catalog, filesystem
from squadlake.sources.tables import read_table
from squadlake.workspace import pin

FACT_TABLE = "fact_player_snapshots"
PLAYERS = "dim_players"
TEAMS = "dim_teams"
DATES = "dim_dates"
DIMENSION_KEYS = {PLAYERS: "player_key", TEAMS: "team_id", DATES: "snapshot_date"}

_FACT_GRAIN = ("snapshot_date", "team_id", "player_id")
_MEASURES = ("position_group", "goals", "assists", "appearances", "transfer_value_eur")


class StarSchema(NamedTuple):
    """Fully qualified names of the fact and dimension tables."""

    facts: str
    players: str
    teams: str
    dates: str


class IntegrityError(RuntimeError):
    """Raised when joining to a dimension would drop or duplicate fact rows."""


def publish_star_schema(
    snapshots: DataFrame, teams: DataFrame, root: str, database: str
) -> StarSchema:
    """Write the star schema for ``snapshots`` under ``root`` and register its tables.

    Each fact is the latest row per player, team and UTC day. Existing players keep their surrogate
    keys, and new players get the next keys in sequence. All four tables are staged and validated
    together before they replace the previous versions, with the fact table replaced last.
    """
    spark = snapshots.sparkSession
    staged_tables: dict[str, DataFrame] = {}
    with ExitStack() as stack:
        staging_paths = {
            name: stack.enter_context(filesystem.replacing(spark, f"{root}/{name}"))
            for name in (FACT_TABLE, *DIMENSION_KEYS)
        }

        def stage_table(name: str, df: DataFrame) -> DataFrame:
            df.write.save(staging_paths[name])
            staged_tables[name] = read_table(spark, staging_paths[name], df.schema)
            return staged_tables[name]

        players = stage_table(
            PLAYERS, _build_player_dimension(snapshots, f"{root}/{PLAYERS}")
        )
        facts = stage_table(FACT_TABLE, _build_fact_table(snapshots, players))
        stage_table(
            TEAMS, teams.join(facts.select("team_id").distinct(), "team_id", "full")
        )
        stage_table(DATES, _build_date_dimension(facts))
        check_referential_integrity(staged_tables)
    return StarSchema._make(
        catalog.register_table(
            spark, database, name, f"{root}/{name}", staged_tables[name].schema
        )
        for name in staging_paths
    )


def check_referential_integrity(tables: dict[str, DataFrame]) -> None:
    """Raise unless every fact matches exactly one row in each dimension. Only keys are joined."""

    def find_violations(dimension: str) -> DataFrame:
        key = DIMENSION_KEYS[dimension]
        unique_keys = tables[dimension].groupBy(key).count().where(F.col("count") == 1)
        fact_keys = tables[FACT_TABLE].select(key).distinct()
        return fact_keys.join(unique_keys, key, "anti").select(
            F.lit(dimension).alias("dimension")
        )

    violations = (
        reduce(DataFrame.union, map(find_violations, DIMENSION_KEYS))
        .groupBy("dimension")
        .count()
    )
    if counts := dict(violations.collect()):
        raise IntegrityError(
            f"Keys of facts without exactly one row in a dimension: {counts}"
        )


def labelled_facts(spark: SparkSession, star: StarSchema) -> DataFrame:
    """Join the fact table to all of its dimensions, as a dashboard query would."""
    return spark.sql(
        """
        SELECT
            snapshot_date, team_id, player_id, player_key, season, team_name, league, name,
            nationality, position_group, transfer_value_eur, performance_score, market_tier
        FROM IDENTIFIER(:facts)
        JOIN IDENTIFIER(:dates) USING (snapshot_date)
        JOIN IDENTIFIER(:teams) USING (team_id)
        JOIN IDENTIFIER(:players) USING (player_key)
        """,
        star._asdict(),
    )


def _build_player_dimension(snapshots: DataFrame, dimension_path: str) -> DataFrame:
    spark = snapshots.sparkSession
    current_players = get_current_players(snapshots, "name", "nationality")
    if not filesystem.exists(spark, dimension_path):
        return with_row_number(current_players, ["player_id"], "player_key")
    existing_players = read_table(spark, dimension_path)
    max_key = existing_players.agg(F.zeroifnull(F.max("player_key"))).first()[0]
    combined_df = current_players.withColumn("is_new", F.lit(True)).unionByName(
        existing_players, allowMissingColumns=True
    )
    players = pin(
        latest_per_key(
            combined_df, ["player_id"], ["is_new"], player_key=F.max("player_key")
        )
    )
    new_players = with_row_number(
        players.where(F.isnull("player_key")), ["player_id"], "number"
    )
    new_players = new_players.withColumn("player_key", F.col("number") + max_key).drop(
        "number"
    )
    return (
        players.where(F.isnotnull("player_key")).unionByName(new_players).drop("is_new")
    )


def _build_fact_table(snapshots: DataFrame, players: DataFrame) -> DataFrame:
    with_date_df = snapshots.withColumn("snapshot_date", dates.utc_date("processed_at"))
    daily_latest_df = latest_per_key(
        with_date_df.select(*_FACT_GRAIN, *RECENCY_ORDER, *_MEASURES),
        _FACT_GRAIN,
        RECENCY_ORDER,
    )
    player_keys = players.select("player_id", "player_key")
    joined_df = join_lookup(
        daily_latest_df, player_keys, ["player_id"], skewed_like=snapshots
    )
    facts = with_metrics(joined_df.select(*DIMENSION_KEYS.values(), *_MEASURES))
    # Sort so that scans filtered by date can skip row groups.
    return facts.sortWithinPartitions("snapshot_date")


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    day = F.col("snapshot_date")
    date_range = facts.agg(F.sequence(F.min(day), F.max(day)).alias("days"))
    return date_range.select(F.explode("days").alias("snapshot_date")).select(
        day,
        dates.season_of_date(day).alias("season"),
        F.year(day).alias("year"),
        F.trunc(day, "month").alias("month_start"),
        F.trunc(day, "week").alias("week_start"),
    )
