"""Audits that flag Silver rows for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake import schemas
from squadlake.functions import metrics
from squadlake.operators.lookup import join_lookup, null_safe_join
from squadlake.operators.ranking import top_rows_per_group
from squadlake.operators.snapshots import get_current_players
from squadlake.workspace import pin


def find_duplicate_ids(snapshots: DataFrame) -> DataFrame:
    """Find player IDs duplicated within a run and count their rows, row IDs, teams and versions."""
    keys = ["processed_at", "player_id"]
    # Duplicates are rare, so filter to them first to avoid three distinct counts over all rows.
    duplicate_keys = (
        snapshots.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    )
    return (
        join_lookup(snapshots, duplicate_keys, keys, "semi")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("row_id").alias("n_row_ids"),
            F.count_distinct("team_id").alias("n_teams"),
            F.count_distinct(F.struct(*schemas.PLAYER.names)).alias("n_versions"),
        )
    )


def find_suspect_values(snapshots: DataFrame) -> DataFrame:
    """Find values that distort Gold scores, rates or tiers, with one row per Silver row and issue."""
    assists = F.col("assists")
    transfer_value = F.col("transfer_value_eur")
    issue_conditions = {
        "blank_name": F.trim("name") == "",
        "negative_age": F.col("age") < 0,
        "negative_assists": assists < 0,
        "negative_value": transfer_value < 0,
        "unknown_assists": assists.isNull(),
        "unknown_value": transfer_value == 0,
        "scored_without_playing": (F.col("appearances") == 0)
        & (F.greatest("goals", assists) > 0),
    }
    issue = F.explode(
        F.array(
            *(F.when(condition, name) for name, condition in issue_conditions.items())
        )
    )
    check_results = snapshots.select(
        "row_id", issue.alias("issue"), "team_id", "player_id"
    )
    return check_results.where(F.isnotnull("issue")).distinct()


def find_group_mismatches(snapshots: DataFrame) -> DataFrame:
    """Find current players whose position group is not the most common one for their position."""
    players = pin(get_current_players(snapshots, "position", "position_group").dropna())
    counts = players.groupBy("position", "position_group").count()
    frequency_order = F.struct(-F.col("count"), "position_group")
    most_common_groups = counts.groupBy("position").agg(
        F.min_by("position_group", frequency_order).alias("usual_group"),
        (F.max("count") / F.sum("count")).alias("usual_share"),
    )
    joined = join_lookup(players, most_common_groups, ["position"])
    return joined.where(F.col("position_group") != F.col("usual_group"))


def stratified_sample(
    snapshots: DataFrame, rows_per_stratum: int = 20, seed: int = 42
) -> DataFrame:
    """Sample up to ``rows_per_stratum`` rows per position group and market tier, with sampling weights.

    Rows are selected by a hash of the seed and row ID, so the sample is reproducible.
    """
    stratum_keys = ["position_group", "market_tier"]
    with_tier = snapshots.withColumn("market_tier", metrics.market_tier())
    population = with_tier.select(
        "row_id", *stratum_keys, "player_id", "name"
    ).distinct()
    hashed = population.withColumn(
        "lot", F.sha2(F.concat(F.lit(f"{seed}:"), "row_id"), 256)
    )
    sample = top_rows_per_group(hashed, stratum_keys, ["lot"], rows_per_stratum).drop(
        "lot"
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(rows_per_stratum))
    # Both sides of the join have only a few rows per stratum and reuse the deduplication shuffle.
    return null_safe_join(
        sample,
        population.groupBy(*stratum_keys).agg(weight.alias("weight")),
        stratum_keys,
        "left",
    )
