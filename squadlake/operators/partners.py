"""Count each node's partners: the other nodes with which it shares at least one group."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from squadlake import session
from squadlake.operators.lookup import join_lookup
from squadlake.workspace import SizedFrame, materialize_with_size, pin

_CASES_PER_BLOCK = 2048
_TILES_PER_TASK = 256


def count_partners(memberships: DataFrame, max_small_group_size: int = 16) -> DataFrame:
    """Return node and n_partners for distinct ``memberships`` (node, group).

    Nodes without partners are omitted. Partners in small groups are enumerated with a self-join.
    That is quadratic in the group size, so for large groups each node instead gets a *signature*,
    the list of large groups it belongs to, and partners are counted once per distinct signature.
    """
    group_sizes = materialize_with_size(
        memberships.groupBy("group").count().where(F.col("count") > 1)
    )
    shared_memberships = join_lookup(memberships, group_sizes, ["group"], "semi")
    large_groups = group_sizes.rows.where(F.col("count") > max_small_group_size)
    if large_groups.isEmpty():
        return (
            _listed_partners(shared_memberships)
            .groupBy("node")
            .agg(F.count("*").alias("n_partners"))
        )

    shared_memberships = pin(
        join_lookup(shared_memberships, group_sizes.bounding(large_groups), ["group"])
    )
    groups_by_size_desc = F.sort_array(
        F.collect_list(F.struct("count", "group")), asc=False
    )
    signatures = materialize_with_size(
        shared_memberships.where(F.isnotnull("count"))
        .groupBy("node")
        .agg(groups_by_size_desc["group"].alias("signature"))
    )
    pairs = pin(_listed_partners(shared_memberships.where(F.isnull("count"))))
    partner_signatures = signatures.renamed(node="partner", signature="theirs")
    pairs_with_signatures = join_lookup(
        join_lookup(pairs, signatures, ["node"]),
        partner_signatures,
        ["partner"],
        skewed_like=pairs,
    )
    small_group_only_pairs = pairs_with_signatures.where(
        ~F.coalesce(F.arrays_overlap("signature", "theirs"), F.lit(False))
    )
    counts = small_group_only_pairs.select("node", F.lit(1).alias("n")).unionByName(
        _count_large_group_partners(signatures)
    )
    return counts.groupBy("node").agg(F.sum("n").alias("n_partners"))


def _listed_partners(memberships: DataFrame) -> DataFrame:
    partners = memberships.select("group", F.col("node").alias("partner"))
    pairs = memberships.join(partners, "group").where(F.col("node") != F.col("partner"))
    return pairs.select("node", "partner").distinct()


def _count_large_group_partners(signatures: SizedFrame) -> DataFrame:
    """Return partial counts (node, n) that sum to each node's partner count in large groups.

    Each group in a signature contributes its nodes that are in none of the preceding, larger
    groups. That count depends only on this signature prefix (``wider``), and larger groups have
    fewer distinct prefixes to evaluate.
    """
    node_prefixes = signatures.rows.select(
        "*", F.posexplode("signature").alias("index", "group")
    ).select("node", "group", F.slice("signature", 1, F.col("index")).alias("wider"))
    prefix_counts = pin(node_prefixes.groupBy("group", "wider").count())
    self_count = (F.array_size("wider") == 0).cast("int")
    new_partner_counts = (
        _count_unseen_nodes(prefix_counts)
        .groupBy("group", "wider")
        .agg((F.sum("n") - self_count).alias("n"))
    )
    return join_lookup(node_prefixes, new_partner_counts, ["group", "wider"]).select(
        "node", "n"
    )


def _count_unseen_nodes(prefix_counts: DataFrame) -> DataFrame:
    """Return partial counts (group, wider, n) of the group's nodes that are in no ``wider`` group.

    A group's prefixes are hashed into blocks, and each pair of blocks is a tile of bounded work.
    Tiles are small in bytes, so the partition count is set explicitly to prevent AQE coalescing.
    """
    n_blocks = F.col("n_blocks")
    block_counts = materialize_with_size(
        prefix_counts.groupBy("group").agg(
            F.ceil(F.count("*") / _CASES_PER_BLOCK).alias("n_blocks")
        )
    )
    n_tiles = block_counts.rows.agg(F.sum(n_blocks * n_blocks)).first()[0]
    n_tasks = max(
        session.get_default_parallelism(prefix_counts.sparkSession),
        n_tiles // _TILES_PER_TASK,
    )
    prefixes = join_lookup(prefix_counts, block_counts, ["group"])
    block_id = F.pmod(F.xxhash64("wider"), n_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), n_blocks - 1))

    def group_by_tile(x: Column, y: Column) -> GroupedData:
        tile_keys = ["group", "x", "y"]
        tiled = prefixes.select("group", x.alias("x"), y.alias("y"), "wider", "count")
        return (
            tiled.toDF(*tiled.columns)
            .repartition(n_tasks, *tile_keys)
            .groupBy(tile_keys)
        )

    output_schema = prefix_counts.select(
        "group", "wider", F.col("count").alias("n")
    ).schema.toNullable()
    return (
        group_by_tile(block_id, all_block_ids)
        .cogroup(group_by_tile(all_block_ids, block_id))
        .applyInArrow(_count_tile, output_schema)
    )


def _count_tile(queries: pa.Table, theirs: pa.Table) -> pa.Table:
    """For each query, sum the counts of the rows in ``theirs`` with a disjoint ``wider`` list."""
    prefixes = pa.chunked_array(
        queries["wider"].chunks + theirs["wider"].chunks
    ).combine_chunks()
    row_indices = prefixes.value_parent_indices().to_numpy()
    group_indices = prefixes.flatten().dictionary_encode().indices.to_numpy()
    is_disjoint = np.ones((len(queries), len(theirs)), bool)
    for word in np.unique(group_indices // 64):
        bitmasks = np.zeros(len(prefixes), np.uint64)
        in_word = group_indices // 64 == word
        np.bitwise_or.at(
            bitmasks,
            row_indices[in_word],
            np.uint64(1) << (group_indices[in_word] % 64).astype(np.uint64),
        )
        is_disjoint &= (bitmasks[: len(queries), None] & bitmasks[len(queries) :]) == 0
    query_prefixes = queries["wider"].cast(pa.list_(queries["group"].type))
    return pa.table(
        {
            "group": queries["group"],
            "wider": query_prefixes,
            "n": is_disjoint @ theirs["count"].to_numpy(),
        }
    )
