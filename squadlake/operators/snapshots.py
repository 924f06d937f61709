"""Views over the Silver history, which contains duplicate and out-of-order rows.

A *snapshot* is one team's rows from one run. An *observation* is a player's row from one run,
deduplicated by keeping the last one loaded. A player's *current* row is their latest observation.
"""

from pyspark.sql import Column, DataFrame

from squadlake.functions import dates
from squadlake.operators.latest import latest_per_key_with_ties, latest_per_key
from squadlake.operators.timeline import Timeline

SNAPSHOT_KEYS = ("team_id", "processed_at")
RECENCY_ORDER = ("processed_at", "row_id")


def newest_per_player(rows: DataFrame, **aggregations: Column) -> DataFrame:
    """Return each player's current row, with optional ``aggregations`` over all their rows."""
    return latest_per_key(rows, ["player_id"], RECENCY_ORDER, **aggregations)


def get_current_players(snapshots_df: DataFrame, *columns: str) -> DataFrame:
    """Return player_id and ``columns`` from each player's current row."""
    projected_df = snapshots_df.select(
        *dict.fromkeys(["player_id", *RECENCY_ORDER, *columns])
    )
    return newest_per_player(projected_df).select("player_id", *columns)


def get_player_observations(snapshots_df: DataFrame, *columns: str) -> Timeline:
    """Return each player's observation timeline: player_id, processed_at, row_id and ``columns``."""
    projected_df = snapshots_df.select("player_id", *RECENCY_ORDER, *columns)
    return Timeline.of(
        projected_df, ["player_id"], ["processed_at"], newest_by=["row_id"]
    )


def get_season_end_records(snapshots_df: DataFrame, *columns: str) -> DataFrame:
    """Return player_id, season and ``columns`` from the latest row per player and season."""
    season = dates.season("processed_at").alias("season")
    projected_df = snapshots_df.select("player_id", season, *RECENCY_ORDER, *columns)
    return latest_per_key(projected_df, ["player_id", "season"], RECENCY_ORDER).drop(
        *RECENCY_ORDER
    )


def get_latest_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return all rows from each team's latest snapshot."""
    return latest_per_key_with_ties(snapshots_df, ["team_id"], "processed_at")
