"""Player similarity search and clustering by age, performance, playing time and market value."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.models import features, training
from squadlake.operators.lookup import join_lookup
from squadlake.operators.neighbours import nearest_neighbours
from squadlake.plans.reports import render
from squadlake.workspace import materialize_with_size

logger = logging.getLogger(__name__)


class Archetypes(NamedTuple):
    """Each player's archetype, and each archetype's size and mean profile."""

    players: DataFrame
    profiles: DataFrame


def find_similar_players(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Find each player's exact ``k`` nearest neighbours within the same position group."""
    players, feature_cols = features.standardise_players(snapshots)
    player_features = players.select("player_id", "position_group", *feature_cols)
    return nearest_neighbours(
        player_features, "player_id", "position_group", feature_cols, k
    )


def archetypes(snapshots: DataFrame, k: int = 6, seed: int = 1) -> Archetypes:
    """Cluster players with k-means. ``distance`` is measured to the player's cluster centroid."""
    players, feature_cols = features.standardise_players(snapshots)
    if players.isEmpty():
        assignments = players.withColumn("archetype", F.lit(0))
    else:
        player_features = training.with_features(
            players, [F.col(name) for name in feature_cols]
        )
        estimator = KMeans(
            k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="archetype"
        )
        assignments = estimator.fit(player_features).transform(player_features)

    clusters = materialize_with_size(
        assignments.groupBy("archetype").agg(
            F.count("*").alias("n_players"),
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in (*features.PROFILE_COLUMNS, *feature_cols)
            ),
        )
    )
    profiles = clusters.rows.drop(*(f"mean_{name}" for name in feature_cols)).orderBy(
        "archetype"
    )
    logger.info("Archetypes:\n%s", render(profiles))
    distance = F.sqrt(
        sum(F.pow(F.col(name) - F.col(f"mean_{name}"), 2) for name in feature_cols)
    )
    with_centroids = join_lookup(assignments, clusters, ["archetype"])
    return Archetypes(
        with_centroids.select("player_id", "archetype", distance.alias("distance")),
        profiles,
    )
