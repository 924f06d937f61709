"""Graph analytics for player entity resolution and the team transfer network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.analytics import careers
from squadlake.functions.text import normalise_name
from squadlake.operators.components import connected_components
from squadlake.operators.lookup import join_lookup
from squadlake.operators.pagerank import pagerank
from squadlake.operators.partners import count_partners
from squadlake.workspace import pin


def cluster_player_identities(snapshots: DataFrame) -> DataFrame:
    """Clusters player ids that share a team and a normalised name under one person id."""
    name_variants = snapshots.select(
        F.col("player_id").alias("node"), "team_id", "name"
    ).distinct()
    normalised = pin(name_variants.withColumn("name", normalise_name("name")))
    edges = _build_star_edges(
        normalised.where(F.col("name") != ""), ["team_id", "name"]
    )
    clusters = connected_components(normalised.select("node").distinct(), edges)
    return clusters.toDF("player_id", "person_id", "n_ids")


def find_transfer_markets(snapshots: DataFrame) -> DataFrame:
    """Finds the connected components of teams linked by shared players."""
    memberships = pin(
        snapshots.selectExpr("team_id AS node", "player_id AS group").distinct()
    )
    markets = connected_components(
        memberships.select("node").distinct(), _build_star_edges(memberships, ["group"])
    )
    joined = markets.join(count_partners(memberships), "node", "left").fillna(
        {"n_partners": 0}
    )
    return joined.toDF("team_id", "market_id", "n_teams", "n_partners")


def compute_transfer_pagerank(snapshots: DataFrame) -> DataFrame:
    """Computes each team's transfers in and out, and its PageRank in the transfer graph."""
    teams = pin(snapshots.select(F.col("team_id").alias("node")).distinct())
    pair_counts = (
        careers.detect_transfers(snapshots)
        .groupBy("from_team_id", "to_team_id")
        .count()
    )
    edges = pin(pair_counts.toDF("source", "target", "weight"))
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, n_in, n_out)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out")
    )
    ranked = pagerank(teams, edges).join(degrees, "node", "left")
    return ranked.select(
        F.col("node").alias("team_id"),
        F.zeroifnull("n_in").alias("moves_in"),
        F.zeroifnull("n_out").alias("moves_out"),
        F.col("rank").alias("pull"),
    )


def _build_star_edges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Links nodes that share ``keys`` to their minimum node id: one edge per node, not per pair."""
    node_bounds = df.groupBy(*keys).agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    shared_keys = node_bounds.where(F.col("a") < F.col("last")).drop("last")
    return join_lookup(df, shared_keys, keys, "inner").select(
        "a", F.col("node").alias("b")
    )
