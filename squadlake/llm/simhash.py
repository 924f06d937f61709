"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Identical fingerprints are deduplicated first. The distinct fingerprints are assigned to small
buckets (the ``cell`` column) so that any two within the distance threshold share a bucket. Each
bucket is self-joined using a binary trie, emitting at most one edge per fingerprint. Duplicate
groups are the connected components of the resulting graph.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake import session
from squadlake.llm.arrays import mark_run_starts, rebatch_by_key
from squadlake.llm.frames import Numbered, map_texts
from squadlake.llm.hamming_trie import find_connected_components
from squadlake.operators.components import connected_components
from squadlake.operators.lookup import join_lookup
from squadlake.workspace import materialize_with_size, pin_as_table

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_ROWS_PER_JOIN = 1 << 14


def compute_fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle is
    treated as one shingle. Null or blank text has a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text, shingle_words) for text in texts.to_pylist())
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(fingerprint_batch, text_col, pa.int64())


def with_component_id(
    fingerprints: DataFrame, max_distance: int = 3, cell_rows: int = 1024
) -> DataFrame:
    """Add ``component_id``, the minimum doc_id per component, to (doc_id, fingerprint) rows.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Rows with a
    null ID are connected like any other; a component with only null IDs gets a null
    ``component_id``. ``cell_rows`` limits the fingerprints per trie and does not affect the result.
    """
    fingerprints = pin_as_table(fingerprints)
    groups = _find_duplicate_groups(
        fingerprints.select("doc_id", "fingerprint"), max_distance, cell_rows
    )
    component_ids = groups.select(
        "fingerprint", F.col("first_id").alias("component_id")
    )
    joined = join_lookup(
        fingerprints.drop("component_id"), component_ids, ["fingerprint"]
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per component (see `with_component_id`), with its columns unchanged.

    The row with the smallest doc_id is kept, nulls last. Ties are broken by the smallest
    fingerprint, then arbitrarily.
    """
    numbered = Numbered.of(docs)
    fingerprints = pin_as_table(
        numbered.narrow(
            doc_id=F.col("doc_id"),
            fingerprint=compute_fingerprint("text", shingle_words),
        )
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint", "row"
    )
    groups = _find_duplicate_groups(
        fingerprints.withColumn("doc_id", sort_key), max_distance, cell_rows
    )
    canonical_rows = groups.select("fingerprint", F.col("first_id.row").alias("keeper"))
    duplicates = join_lookup(
        fingerprints, canonical_rows, ["fingerprint"], "inner"
    ).where("row != keeper")
    return numbered.joined(duplicates.select("row"), "anti")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(
            hashes, np.uint64, min(_SHINGLES_PER_BATCH, n_shingles - batch_start)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _find_duplicate_groups(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return (fingerprint, first_id) for fingerprints whose group has more than one row."""
    if not 0 <= max_distance < 64 or cell_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 63, and cell_rows at least 2 ** max_distance"
        )
    distinct = pin_as_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies")
        )
    )
    edges = _links(
        _bucket_fingerprints(distinct, max_distance + 1, cell_rows), max_distance
    )
    nodes = connected_components(
        distinct.withColumnRenamed("fingerprint", "node"), edges
    )
    duplicate_nodes = pin_as_table(
        nodes.where((F.col("size") > 1) | (F.col("copies") > 1))
    )
    min_ids = duplicate_nodes.groupBy("component").agg(F.min("id").alias("first_id"))
    joined = join_lookup(duplicate_nodes, min_ids, ["component"])
    return joined.select(F.col("node").alias("fingerprint"), "first_id")


def _bucket_fingerprints(
    fingerprints: DataFrame, n_blocks: int, cell_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to buckets of at most ``cell_rows``, as (cell, fingerprint).

    By the pigeonhole principle, values that differ in fewer than ``n_blocks`` bits match on at
    least one block, so one bucket is created per (block, block value). Oversized buckets, caused by
    a very large corpus or many near-duplicates, are split again on the bits that vary within them.
    """
    final_buckets = []
    pending = fingerprints.select(
        "fingerprint",
        F.lit(0).cast("long").alias("cell"),
        F.array(*map(_build_strided_mask, range(n_blocks), repeat(n_blocks))).alias(
            "blocks"
        ),
    )
    while True:
        exploded = pending.select(
            "cell", "fingerprint", F.explode("blocks").alias("block")
        )
        bucket_id = F.xxhash64(
            "cell", "block", F.col("fingerprint").bitwiseAND(F.col("block"))
        )
        bucketed = exploded.select(bucket_id.alias("cell"), "fingerprint")
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        stats = bucketed.groupBy("cell").agg(
            F.count("*").alias("n"), varying_bits.alias("varying")
        )
        oversized = stats.where(
            (F.col("n") > cell_rows) & (F.bit_count("varying") >= n_blocks)
        )
        split_masks = materialize_with_size(
            oversized.select("cell", _split_mask("varying", n_blocks).alias("blocks"))
        )
        if not split_masks.n_rows:
            return reduce(DataFrame.unionByName, final_buckets, bucketed)
        final_buckets.append(
            join_lookup(bucketed, split_masks.select("cell"), ["cell"], "anti")
        )
        pending = pin_as_table(join_lookup(bucketed, split_masks, ["cell"], "inner"))


def _build_strided_mask(first: int, step: int) -> Column:
    mask = sum(1 << bit for bit in range(first, 64, step))
    return F.lit(mask - (mask >> 63 << 64)).cast("long")


def _split_mask(mask_col: str, n_blocks: int) -> Column:
    """Distribute the set bits of ``mask_col`` round-robin across ``n_blocks`` masks."""
    single_bits = F.array(*map(_build_strided_mask, range(64), repeat(64)))
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(F.col(mask_col)) != 0)

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(
            set_bits, lambda _, index: index % n_blocks == block_index
        )
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_block_mask)


def _links(buckets: DataFrame, max_distance: int) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "cell", _ROWS_PER_JOIN):
            bucket_ids = table["cell"].to_numpy()
            values = table["fingerprint"].to_numpy()
            order = np.lexsort([values.view(np.uint64), bucket_ids])
            order = order[
                mark_run_starts(bucket_ids[order]) | mark_run_starts(values[order])
            ]
            bucket_ids = bucket_ids[order]
            values = values[order]
            roots = values[
                find_connected_components(
                    bucket_ids, values.view(np.uint64), max_distance
                )
            ]
            is_non_root = roots != values
            yield pa.record_batch({"a": roots[is_non_root], "b": values[is_non_root]})

    partitioned = buckets.repartition(
        session.get_shuffle_partitions(buckets.sparkSession), "cell"
    )
    return partitioned.sortWithinPartitions("cell").mapInArrow(
        generate_edges, "a long, b long"
    )
