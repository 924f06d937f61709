"""Approximate maximum inner product search using forests of random-projection trees.

Rows are hash-partitioned by id, so duplicate vectors cannot skew shard sizes, and each shard builds
a forest over all its rows. Queries are batched into blocks and paired with every shard. Each task
searches one forest, reranks the candidates by exact score, and emits only ``k`` rows per query.

Tables have the columns vec_id and embedding. A row is ignored if its id is null, or its vector is
null, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Only vectors with the same number of dimensions are compared.
"""

import io
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlake.llm.projection_forest import Forest
from squadlake.operators.lookup import join_lookup
from squadlake.workspace import SizedFrame, materialize_with_size, pin, pin_as_table

# Takes a forest and a query block, and returns a function giving a query's candidates to rerank.
_SearchStrategy = Callable[[Forest, np.ndarray], Callable[[np.ndarray], np.ndarray]]
# Forests are replicated per block and blocks per shard, so equal sizes minimise shuffle volume.
_PART_BYTES = 16 << 20
# Split small searches into this many tasks, provided blocks stay large enough to amortise probing.
_MIN_TASKS, _MIN_BLOCK_ROWS = 16, 1024


class VectorIndex(NamedTuple):
    """A serialised forest per (dimensions, shard), and the number of shards per ``dimensions``."""

    forests: DataFrame
    shards: SizedFrame


def build_index(
    vectors: DataFrame,
    n_trees: int = 32,
    leaf_size: int = 64,
    shard_bytes: int = _PART_BYTES,
    seed: int = 0,
) -> VectorIndex:
    """Indexes all valid rows, with about ``shard_bytes`` of double-precision vectors per shard."""
    if n_trees < 1 or leaf_size < 2:
        raise ValueError("A forest needs a tree, and leaves of at least two points")
    valid_df = pin_as_table(_filter_valid_vectors(vectors))
    shard_counts = materialize_with_size(
        _compute_partition_counts(valid_df, shard_bytes).drop("count")
    )

    def build_forest(key: tuple, shard: pa.Table) -> pa.Table:
        dimensions, shard_id = (part.as_py() for part in key)
        rng = np.random.default_rng([seed, shard_id])
        forest = Forest.grow(
            shard["vec_id"].to_numpy(), _to_matrix(shard), n_trees, leaf_size, rng
        )
        buffer = io.BytesIO()
        np.savez(buffer, **forest._asdict())
        return pa.table(
            {
                "dimensions": [dimensions],
                "shard": [shard_id],
                "forest": [buffer.getvalue()],
            }
        )

    by_shard = _assign_hash_partitions(valid_df, shard_counts, "shard").groupBy(
        "dimensions", "shard"
    )
    forests = by_shard.applyInArrow(
        build_forest, "dimensions long, shard long, forest binary"
    )
    return VectorIndex(pin(forests), shard_counts)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    n_probes: int = 64,
    block_bytes: int = _PART_BYTES,
) -> DataFrame:
    """Returns each query's approximate top ``k`` neighbours: query_id, rank, vec_id and score.

    Self-matches are excluded, scores are exact, and ties go to the smaller id. The number of leaves
    to visit is calibrated per task: it runs ``n_probes`` of its queries by brute force, and uses as
    many leaves as those need to reach ``recall``. Clustered vectors need few leaves; unclustered
    vectors need many.
    """

    def forest_strategy(
        forest: Forest, block: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        distinct_queries = np.unique(block, axis=0)
        probes = np.random.default_rng(0).permutation(distinct_queries)[:n_probes]
        n_leaves = forest.leaves_for_recall(probes, k + 1, recall)
        return lambda query: forest.candidates(query, n_leaves, k + 1)

    return _search_top_k(index, queries, k, block_bytes, forest_strategy)


def search_exact(
    index: VectorIndex, queries: DataFrame, k: int, block_bytes: int = _PART_BYTES
) -> DataFrame:
    """Returns the exact top ``k`` neighbours by brute force, with the same schema as `search`."""

    def brute_force_strategy(
        forest: Forest, _: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        return lambda _: np.arange(len(forest.points))

    return _search_top_k(index, queries, k, block_bytes, brute_force_strategy)


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Returns the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _search_top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    block_bytes: int,
    strategy: _SearchStrategy,
) -> DataFrame:
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        forest = Forest(**np.load(io.BytesIO(shard["forest"][0].as_py())))
        query_ids = block["vec_id"].to_numpy()
        vectors = _to_matrix(block)
        get_candidates = strategy(forest, vectors)
        ids, scores = zip(*forest.rerank_all(vectors, query_ids, get_candidates, k))
        return pa.table(
            {
                "query_id": np.repeat(query_ids, list(map(len, ids))),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    valid_df = pin_as_table(_filter_valid_vectors(queries))
    with_blocks = _assign_hash_partitions(
        valid_df, _n_blocks(valid_df, index.shards, block_bytes), "block"
    )
    blocks = materialize_with_size(with_blocks.select("dimensions", "block").distinct())
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("shard")
    shard_queries = join_lookup(
        with_blocks, index.shards, ["dimensions"], "inner"
    ).select("*", shard_ids)
    forests = join_lookup(index.forests, blocks, ["dimensions"], "inner")
    group_keys = ["dimensions", "shard", "block"]
    hits = (
        forests.groupBy(group_keys)
        .cogroup(shard_queries.groupBy(group_keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    valid_df = df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    deduplicated_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return deduplicated_df.withColumn("dimensions", F.size("vector").cast("long"))


def _compute_partition_counts(df: DataFrame, partition_bytes: int) -> DataFrame:
    """Returns the vector ``count`` and required partition count ``n_parts`` per ``dimensions``."""
    parts_by_size = F.ceil(8 * F.col("dimensions") * F.col("count") / partition_bytes)
    return (
        df.groupBy("dimensions")
        .count()
        .withColumn("n_parts", F.least(parts_by_size, "count"))
    )


def _n_blocks(
    queries: DataFrame, shard_counts: SizedFrame, block_bytes: int
) -> SizedFrame:
    n_shards = shard_counts.renamed(n_parts="n_shards")
    counts = join_lookup(
        _compute_partition_counts(queries, block_bytes),
        n_shards,
        ["dimensions"],
        "inner",
    )
    min_blocks = F.ceil(
        F.least(_MIN_TASKS / F.col("n_shards"), F.col("count") / _MIN_BLOCK_ROWS)
    )
    return materialize_with_size(
        counts.select("dimensions", F.greatest("n_parts", min_blocks).alias("n_parts"))
    )


def _assign_hash_partitions(
    df: DataFrame, n_parts: SizedFrame, partition_col: str
) -> DataFrame:
    joined = join_lookup(df, n_parts, ["dimensions"], "inner")
    return joined.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), F.col("n_parts"))
    ).drop("n_parts")


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
