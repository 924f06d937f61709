"""Current and month-end player rankings and peer comparisons."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlake import session
from squadlake.functions import dates, metrics
from squadlake.operators import quantiles
from squadlake.operators.latest import latest_per_key
from squadlake.operators.lookup import join_lookup
from squadlake.operators.ranking import dense_ranks, with_dense_rank
from squadlake.operators.skew import prune_hot_key_rows
from squadlake.operators.skyline import pareto_frontier
from squadlake.operators.snapshots import RECENCY_ORDER, get_current_players
from squadlake.operators.timeline import total_sum
from squadlake.workspace import pin

SCORE_COLUMN = "performance_score"
# Approximate size of a scored row in a sort: five 8-byte columns, a header and a pointer.
_SORTED_ROW_BYTES = 80


def compute_month_end_ranks(snapshots: DataFrame) -> DataFrame:
    """Computes each player's global month-end rank and month-over-month rank gain.

    A player's latest record is forward-filled until their next. Rows are exploded by month only
    after the last shuffle: both ranks come from a small lookup of each month's distinct scores.
    """
    month = dates.utc_month("processed_at")
    scored = snapshots.select(
        "player_id", *RECENCY_ORDER, metrics.performance_score().alias(SCORE_COLUMN)
    )
    month_keys = scored.select(
        month.alias("month"), F.xxhash64("player_id", month).alias("closing")
    )
    n_rows, n_player_months, last_month = month_keys.agg(
        F.count("*"), F.approx_count_distinct("closing"), F.unix_date(F.max("month"))
    ).first()
    # Either shuffle all rows once by player, or pre-aggregate by player and month and shuffle the
    # result twice. The approximate count is only used to pick the plan that shuffles less data.
    if n_rows < 2 * n_player_months:
        scored = _repartition_by_player(scored, n_rows)
    month_end_records = _get_month_end_records(scored)
    # A player has at most one row per month here, so this window cannot be skewed.
    window = Window.partitionBy("player_id").orderBy("seen_in")
    end_month = F.coalesce(
        F.add_months(F.lead("seen_in").over(window), -1),
        F.date_from_unix_date(F.lit(last_month)),
    )
    intervals = pin(
        month_end_records.select(
            "player_id",
            "seen_in",
            SCORE_COLUMN,
            F.months_between(end_month, "seen_in").cast("int").alias("further_months"),
            F.lag(F.struct(SCORE_COLUMN)).over(window).alias("before"),
        )
    )
    distinct_intervals = intervals.select(
        "seen_in", "further_months", SCORE_COLUMN
    ).distinct()
    ranks = dense_ranks(
        _explode_months(distinct_intervals),
        SCORE_COLUMN,
        "performance_rank",
        ["month_start"],
    )
    is_interval_start = F.col("month_start") == F.col("seen_in")
    has_previous_month = ~is_interval_start | F.isnotnull("before")
    monthly_scores = _explode_months(intervals).withColumns(
        {
            "old_month": F.when(has_previous_month, F.add_months("month_start", -1)),
            "old_score": F.when(
                is_interval_start, F.col("before")[SCORE_COLUMN]
            ).otherwise(F.col(SCORE_COLUMN)),
        }
    )
    previous_ranks = ranks.renamed(
        month_start="old_month",
        performance_score="old_score",
        performance_rank="old_rank",
    )
    ranked = join_lookup(monthly_scores, ranks, ["month_start", SCORE_COLUMN])
    ranked = join_lookup(ranked, previous_ranks, ["old_month", "old_score"])
    rank_gain = (F.col("old_rank") - F.col("performance_rank")).alias("rank_gain")
    return ranked.select(
        "month_start", "player_id", SCORE_COLUMN, "performance_rank", rank_gain
    )


def get_nationality_leaders(snapshots: DataFrame, max_rank: int = 3) -> DataFrame:
    """Returns each nationality's current players up to dense rank ``max_rank``, including ties."""
    players = _get_scored_players(snapshots, "nationality", "name", "team_id")
    keyed = players.withColumn("nationality_key", F.lower(F.trim("nationality")))
    candidates = pin(
        keyed.where((F.col("nationality_key") != "") & F.isnotnull(SCORE_COLUMN))
    )
    ranked = with_dense_rank(
        candidates, SCORE_COLUMN, "nationality_rank", ["nationality_key"]
    )
    return ranked.where(F.col("nationality_rank") <= max_rank).select(
        "player_id",
        "nationality_key",
        "nationality_rank",
        "name",
        "team_id",
        SCORE_COLUMN,
    )


def compute_score_percentiles(snapshots: DataFrame) -> DataFrame:
    """Computes each current player's percentile and z-score within their position group."""
    players = pin(_get_scored_players(snapshots, "position_group"))
    n, n_total = F.col("n"), F.col("n_total")
    deviation = F.col(SCORE_COLUMN) - F.col("score_sum") / n_total
    score_counts = (
        quantiles.cumulative_counts(
            players.dropna(subset=SCORE_COLUMN), ["position_group"], SCORE_COLUMN
        )
        .with_columns(score_sum=total_sum(n * F.col(SCORE_COLUMN).cast("double")))
        .with_columns(squares=total_sum(n * deviation * deviation))
    )
    score_stats = score_counts.rows.select(
        "position_group",
        SCORE_COLUMN,
        (F.col("n_up_to") / n_total).alias("score_percentile"),
        F.when(n < n_total, deviation / F.sqrt(F.col("squares") / n_total)).alias(
            "score_z"
        ),
    )
    return join_lookup(players, score_stats, ["position_group", SCORE_COLUMN])


def compute_pareto_frontier(snapshots: DataFrame) -> DataFrame:
    """Returns the current players on their position group's Pareto frontier.

    The frontier maximises score and minimises age and market value.
    """
    players = _get_scored_players(
        snapshots, "name", "position_group", "age", "transfer_value_eur"
    )
    is_valid = (
        F.isnotnull(SCORE_COLUMN)
        & (F.col("age") > 0)
        & (F.col("transfer_value_eur") > 0)
    )
    candidates = pin(
        players.where(is_valid).withColumn("deficit", -F.col(SCORE_COLUMN).cast("long"))
    )
    frontier = pareto_frontier(
        candidates, ["position_group"], "deficit", "age", "transfer_value_eur"
    )
    return frontier.drop("deficit")


def compute_age_curve(snapshots: DataFrame) -> DataFrame:
    """Computes goals per game and the exact median known value by position group and age."""
    keys = ["position_group", "age"]
    value = F.col("transfer_value_eur")
    players = get_current_players(
        snapshots, *keys, "goals", "appearances", "transfer_value_eur"
    )
    value_counts = quantiles.cumulative_counts(
        players.withColumn("known_value", F.when(value > 0, value)),
        keys,
        "known_value",
        n_players=F.count("*"),
        goals=F.sum("goals"),
        games=F.sum("appearances"),
    )
    return value_counts.rows.groupBy(*keys).agg(
        F.sum("n_players").alias("n_players"),
        (F.sum("goals") / F.greatest(F.sum("games"), F.lit(1))).alias("goals_per_game"),
        quantiles.median("known_value").alias("median_value_eur"),
    )


def build_summary_cube(snapshots: DataFrame) -> DataFrame:
    """Builds a summary cube of current players over position group, market tier and nationality.

    ``rolled_up`` is the ``grouping_id`` bitmask, which distinguishes subtotals from real nulls.
    """
    dimensions = ("position_group", "market_tier", "nationality")
    players = get_current_players(
        snapshots,
        "position_group",
        "nationality",
        "goals",
        "assists",
        "transfer_value_eur",
    )
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    cells = players.withColumn("market_tier", metrics.market_tier()).groupBy(
        *dimensions
    )
    cells = cells.agg(
        F.count("*").alias("n"),
        *(
            F.sum(name).alias(name)
            for name in ("goals", "assists", "transfer_value_eur")
        ),
    )
    cube = cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("n").alias("nb_joueurs"),
        F.sum("goals").alias("total_buts"),
        F.sum("assists").alias("total_passes"),
        F.round(F.sum("transfer_value_eur") / F.sum("n")).alias("valeur_moy_eur"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def _get_month_end_records(scored: DataFrame) -> DataFrame:
    """Returns the latest record per player and month."""
    with_month = scored.withColumn("seen_in", dates.utc_month("processed_at"))
    return latest_per_key(with_month, ["player_id", "seen_in"], RECENCY_ORDER)


def _repartition_by_player(scored: DataFrame, n_rows: int) -> DataFrame:
    """Repartitions by player to bound partition size, pruning hot keys to month-end records."""
    spark = scored.sparkSession
    n_partitions = math.ceil(
        n_rows * _SORTED_ROW_BYTES / session.get_max_partition_bytes(spark)
    )
    pruned = prune_hot_key_rows(
        scored,
        ["player_id"],
        lambda hot_rows: _get_month_end_records(hot_rows).drop("seen_in"),
        n_rows,
    )
    return pruned.repartition(
        max(n_partitions, session.get_default_parallelism(spark)), "player_id"
    )


def _explode_months(intervals: DataFrame) -> DataFrame:
    """Explodes each interval into one row per month."""
    exploded = intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "further_months"))
    )
    return exploded.withColumn("month_start", F.add_months("seen_in", F.col("offset")))


def _get_scored_players(snapshots: DataFrame, *columns: str) -> DataFrame:
    scored = snapshots.withColumn(SCORE_COLUMN, metrics.performance_score())
    return get_current_players(scored, *columns, SCORE_COLUMN)
