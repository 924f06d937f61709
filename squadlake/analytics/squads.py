"""Team and league analytics: squad membership changes and market values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.functions import metrics
from squadlake.operators.latest import latest_per_key
from squadlake.operators.lookup import join_lookup
from squadlake.operators.ranking import with_group_rank
from squadlake.operators.snapshots import (
    SNAPSHOT_KEYS,
    get_current_players,
    get_latest_snapshots,
)
from squadlake.operators.timeline import Timeline, lead, lag
from squadlake.workspace import materialize_with_size, pin


def detect_squad_changes(snapshots: DataFrame) -> DataFrame:
    """Returns the players present in only one of two consecutive snapshots of a team.

    Each row is compared twice: against the previous snapshot and against the next. A player
    present on only one side of a comparison has joined or left.
    """
    snapshot_times = materialize_with_size(snapshots.select(*SNAPSHOT_KEYS).distinct())
    timeline = Timeline.of(snapshot_times, ["team_id"], ["processed_at"]).with_columns(
        before=lag("processed_at"), after=lead("processed_at")
    )
    memberships = join_lookup(
        snapshots.select(*SNAPSHOT_KEYS, "player_id"), timeline.rows, SNAPSHOT_KEYS
    )
    comparisons = memberships.selectExpr(
        "team_id",
        "player_id",
        "stack(2, before, processed_at, true, processed_at, after, false)"
        " AS (previous_at, processed_at, is_later)",
    )
    grouped = comparisons.dropna().groupBy(*SNAPSHOT_KEYS, "player_id", "previous_at")
    presence = grouped.agg(
        F.bool_or("is_later").alias("in_later"),
        F.bool_or(~F.col("is_later")).alias("in_earlier"),
    )
    change_type = (
        F.when(F.col("in_later"), "joined").otherwise("left").alias("change_type")
    )
    return presence.where(F.col("in_later") != F.col("in_earlier")).select(
        *SNAPSHOT_KEYS, "player_id", change_type, "previous_at"
    )


def summarise_teams(snapshots: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregates the latest squad of each team in ``teams``, ranked by value within its league."""
    stat_columns = ("age", "goals", "assists", "transfer_value_eur")
    latest = get_latest_snapshots(
        snapshots.select(*SNAPSHOT_KEYS, "player_id", "row_id", *stat_columns)
    )
    players = latest_per_key(latest, ["team_id", "player_id"], ["row_id"])
    goal_contributions = F.col("goals").cast("long") + F.col("assists")
    squad_stats = players.groupBy("team_id").agg(
        F.count("*").alias("n_players"),
        F.sum("goals").alias("total_goals"),
        F.sum("assists").alias("total_assists"),
        F.sum("transfer_value_eur").alias("total_value_eur"),
        F.avg("age").alias("mean_age"),
        F.max_by(
            "player_id", F.struct(goal_contributions, F.bitwise_not("player_id"))
        ).alias("top_player_id"),
    )
    summary = teams.select("team_id", "team_name", "league").join(
        squad_stats, "team_id", "left"
    )
    summary = summary.fillna({"n_players": 0}).withColumn(
        "to_cents", F.round("total_value_eur", 2)
    )
    return with_group_rank(pin(summary), "to_cents", "league_rank", ["league"]).drop(
        "to_cents"
    )


def build_league_tier_matrix(snapshots: DataFrame, teams: DataFrame) -> DataFrame:
    """Counts current players by league and market tier, with each league's share of known value."""
    value = F.col("transfer_value_eur")
    tier_columns = {tier.lower().replace(" ", "_"): tier for tier in metrics.TIERS}
    # Pre-aggregate so that both sides of the join have one row per team.
    team_totals = (
        get_current_players(snapshots, "team_id", "transfer_value_eur")
        .withColumn("tier", metrics.market_tier())
        .groupBy("team_id")
        .agg(
            *(
                F.count_if(F.col("tier") == tier).alias(name)
                for name, tier in tier_columns.items()
            ),
            F.sum(F.greatest(value, F.lit(0.0))).alias("value"),
        )
    )
    by_league = team_totals.join(teams, "team_id", "left").groupBy("league")
    league_totals = pin(
        by_league.agg(*(F.sum(name).alias(name) for name in [*tier_columns, "value"]))
    )
    value_share = F.try_divide("value", league_totals.agg(F.sum("value")).scalar())
    return league_totals.select(
        "league", *tier_columns, value_share.alias("value_share")
    )
