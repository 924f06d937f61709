"""Player changes between consecutive observations and across seasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlake.functions import dates
from squadlake.operators.lookup import join_lookup
from squadlake.operators.snapshots import (
    get_player_observations,
    get_season_end_records,
)
from squadlake.operators.timeline import lag
from squadlake.workspace import materialize_with_size, pin

COUNT_COLUMNS = ("goals", "assists", "appearances")


def build_player_versions(snapshots: DataFrame) -> DataFrame:
    """Builds an SCD Type 2 history of each player's team, position group and market value."""
    tracked_columns = ("team_id", "position_group", "transfer_value_eur")
    runs = get_player_observations(snapshots, *tracked_columns).runs(*tracked_columns)
    return runs.select(
        "player_id",
        F.col("run_number").cast("int").alias("version_number"),
        *tracked_columns,
        F.col("processed_at").alias("valid_from"),
        F.col("next_run.processed_at").alias("valid_to"),
        F.col("run_length").alias("n_observations"),
    )


def detect_transfers(snapshots: DataFrame) -> DataFrame:
    """Returns the observations where a player's team changed since their previous observation."""
    lagged = get_player_observations(
        snapshots, "team_id", "transfer_value_eur"
    ).with_columns(
        before=lag(F.struct("processed_at", "team_id", "transfer_value_eur"))
    )
    return lagged.rows.where(F.col("team_id") != F.col("before.team_id")).select(
        "player_id",
        F.col("processed_at").alias("seen_at"),
        F.col("before.processed_at").alias("last_seen_before"),
        F.col("before.team_id").alias("from_team_id"),
        F.col("team_id").alias("to_team_id"),
        F.col("before.transfer_value_eur").alias("value_before_eur"),
        F.col("transfer_value_eur").alias("value_after_eur"),
    )


def get_transfers_with_team_names(snapshots: DataFrame, teams: DataFrame) -> DataFrame:
    """Joins both team names to the `detect_transfers` output; unmatched teams get a null name."""
    team_names = materialize_with_size(teams.select("team_id", "team_name"))
    enriched = transfers = pin(detect_transfers(snapshots))
    for side in ("from", "to"):
        team_lookup = team_names.renamed(
            team_id=f"{side}_team_id", team_name=f"{side}_team_name"
        )
        enriched = join_lookup(
            enriched, team_lookup, [f"{side}_team_id"], skewed_like=transfers
        )
    value_columns = ("value_before_eur", "value_after_eur")
    return enriched.select(*enriched.drop(*value_columns).columns, *value_columns)


def compute_transfer_balance(snapshots: DataFrame) -> DataFrame:
    """Aggregates incoming and outgoing transfers and their known market value by team and season.

    Both teams use the post-transfer value, so each season's net values sum to zero.
    """
    team_transfers = detect_transfers(snapshots).select(
        F.expr(
            "stack(2, to_team_id, true, from_team_id, false) AS (team_id, is_arrival)"
        ),
        dates.season("seen_at").alias("season"),
        F.greatest("value_after_eur", F.lit(0.0)).alias("value"),
    )
    is_arrival = F.col("is_arrival")
    value = F.col("value")
    totals = team_transfers.groupBy("team_id", "season").agg(
        F.count_if(is_arrival).alias("moves_in"),
        F.count_if(~is_arrival).alias("moves_out"),
        F.sum(F.when(is_arrival, value).otherwise(0.0)).alias("value_in_eur"),
        F.sum(F.when(~is_arrival, value).otherwise(0.0)).alias("value_out_eur"),
    )
    return totals.withColumn(
        "net_value_eur", F.col("value_in_eur") - F.col("value_out_eur")
    )


def compute_stat_increments(snapshots: DataFrame) -> DataFrame:
    """Converts season-to-date counts to deltas, flagging decreases as corrections."""
    with_season = snapshots.withColumn("season", dates.season("processed_at"))
    lagged = get_player_observations(
        with_season, "season", *COUNT_COLUMNS
    ).with_columns(before=lag(F.struct("processed_at", "season", *COUNT_COLUMNS)))
    same_season = F.col("before.season") == F.col("season")
    deltas = {
        f"d_{name}": F.col(name).cast("long")
        - F.when(same_season, F.col("before")[name]).otherwise(0)
        for name in COUNT_COLUMNS
    }
    increments = lagged.rows.select(
        "player_id",
        "processed_at",
        "season",
        F.when(same_season, F.col("before.processed_at")).alias("previous_at"),
        *(delta.alias(name) for name, delta in deltas.items()),
    )
    has_decrease = F.least(*deltas) < 0
    has_increase = F.greatest(*deltas) > 0
    return increments.where(has_decrease | has_increase).withColumn(
        "is_correction", has_decrease
    )


def compute_season_totals(snapshots: DataFrame) -> DataFrame:
    """Returns each player's season-end stats with running career totals."""
    # A player has one row per season here, so this window cannot be skewed.
    career_window = Window.partitionBy("player_id").orderBy("season")
    return get_season_end_records(snapshots, "team_id", *COUNT_COLUMNS).withColumns(
        {f"career_{name}": F.sum(name).over(career_window) for name in COUNT_COLUMNS}
    )
