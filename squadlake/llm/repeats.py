"""Exact substring deduplication: removes every long repeated passage using suffix sorting.

Two suffixes start with the same window if and only if the LCP array is at least the window length
between their rows. A single index of the whole corpus would have to fit on one machine, so the work
is partitioned by content (see `anchors`), which preserves every match:

1. Texts whose anchors each occur only once in the corpus have no repeats and are filtered out.
2. The rest are split into chunks around their anchors. Identical texts and chunks are counted and
   deduplicated, as they are known to be repeated in full.
3. Chunks are shuffled by anchor. Tasks build the Burrows-Wheeler transform and LCP array of bounded
   collections of chunks, column by column (see `collection_bwt`), and extract the repeats.
4. Chunks of a skewed anchor, one with too many chunks for a collection, go through steps 2 and 3
   again with longer anchors.

Chunks are identified by 128-bit digests. Index files are written to the shared directory, which
executors must be able to access through Arrow.
"""

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake import session
from squadlake.llm import collection_bwt
from squadlake.llm.anchors import AnchorChunker
from squadlake.llm.arrays import flatten_bytes, runs, slice_by_size, rebatch_by_key
from squadlake.llm.frames import digest, encode_utf8
from squadlake.operators.columns import unique_column_name
from squadlake.operators.lookup import join_lookup
from squadlake.sources import filesystem
from squadlake.workspace import new_scratch_path, pin_as_table

_SCREENING_ANCHOR_REACH = 256
# At a reach of 1 the anchor is the window itself, so distinct chunks never share an anchor.
_ANCHOR_REACHES = (128, 8, 1)
_CHUNKS_PER_COLLECTION = 2048
_SLICE_BYTES = 1 << 20
_CHUNK_SCHEMA = (
    "key binary, base long, start long, stop long, copies long,"
    " piece binary, length long, anchor_at long, anchor long"
)
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def with_repeats_removed(
    docs: DataFrame, window: int = 400, anchor_pieces: int = 512
) -> DataFrame:
    """Add ``removed``, the maximal (start, stop) spans of repeated bytes, and the ``kept`` bytes.

    A byte of the UTF-8 text is repeated if it is in a substring of ``window`` bytes that also
    occurs at another position, in the same text or another. All occurrences are removed, so
    duplicate rows lose their entire text unless it is shorter than a window. Ids are ignored. A
    span boundary may split a multi-byte character, so ``kept`` is binary. ``anchor_pieces`` limits
    how many chunks of one anchor are indexed together and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(encode_utf8("text").alias("data")).where(
        F.length("data") >= window
    )
    ranges = _find_repeated_ranges(
        _find_candidate_texts(texts, window), window, anchor_pieces
    )
    join_key = unique_column_name("key", docs)
    keyed = docs.drop("removed").withColumn(join_key, digest(encode_utf8("text")))
    joined = join_lookup(
        keyed,
        _merge_overlapping_ranges(ranges).withColumnRenamed("key", join_key),
        [join_key],
    ).drop(join_key)
    joined = joined.withColumn(
        "removed", F.coalesce("removed", F.array().cast(_SPANS_TYPE))
    )
    return joined.withColumn(
        "kept", _remove_spans(encode_utf8("text"), F.col("removed"))
    )


def _find_candidate_texts(texts: DataFrame, window: int) -> DataFrame:
    """Return the distinct texts that contain a repeated anchor, as (key, base, data, copies)."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = AnchorChunker(window, min(_SCREENING_ANCHOR_REACH, window))
        for batch in _split_batches(batches):
            text_indices, chunks = _chunk_texts(batch["data"].to_pylist(), chunker)
            yield pa.record_batch(
                {"owner": batch["owner"].take(text_indices), "anchor": chunks[3]}
            )

    hashed_texts = texts.withColumn("owner", F.xxhash64("data"))
    anchors = pin_as_table(
        hashed_texts.mapInArrow(extract_anchors, "owner long, anchor long")
    )
    repeated_anchors = (
        anchors.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    )
    candidate_hashes = (
        join_lookup(anchors, repeated_anchors, ["anchor"], "semi")
        .select("owner")
        .distinct()
    )
    candidates = (
        join_lookup(hashed_texts, candidate_hashes, ["owner"], "semi")
        .groupBy("data")
        .agg(F.count("*"))
    )
    return pin_as_table(
        candidates.toDF("data", "copies").withColumns(
            {"key": digest(F.col("data")), "base": F.lit(0).cast("long")}
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_pieces: int
) -> DataFrame:
    """Return (key, start, stop) ranges that together cover the repeated windows of ``texts``.

    Each row of ``texts`` holds bytes of the text identified by ``key``, from offset ``base``.
    """
    range_dfs = []
    for reach in sorted(
        {min(reach, window) for reach in _ANCHOR_REACHES}, reverse=True
    ):
        chunks = pin_as_table(_pieces(texts, window, reach))
        distinct_chunks = pin_as_table(
            chunks.groupBy("anchor", "piece", "length", "anchor_at").agg(
                F.sum("copies").alias("copies"),
                F.min(F.struct("key", "base", "start")).alias("at"),
            )
        )
        duplicates = distinct_chunks.where(F.col("copies") > 1).select("piece")
        range_dfs.append(
            join_lookup(chunks, duplicates, ["piece"], "semi").select(
                "key", "start", "stop"
            )
        )

        shared_anchors = (
            distinct_chunks.groupBy("anchor").count().where(F.col("count") > 1)
        )
        candidates = pin_as_table(
            _with_chunk_bytes(
                join_lookup(distinct_chunks, shared_anchors, ["anchor"], "inner"), texts
            )
        )
        is_skewed = (F.col("count") > anchor_pieces) & F.lit(reach > 1)
        range_dfs.append(
            _find_repeats_across_chunks(candidates.where(~is_skewed), window, reach)
        )
        texts = candidates.where(is_skewed).select(
            "key",
            F.col("start").alias("base"),
            "data",
            F.lit(1).cast("long").alias("copies"),
        )
        if texts.isEmpty():
            break
    return reduce(DataFrame.unionByName, range_dfs)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slice_by_size(batch["data"], _SLICE_BYTES):
            yield batch[: len(texts)]
            batch = batch[len(texts) :]


def _chunk_texts(
    texts: list[bytes], chunker: AnchorChunker
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each chunk's source text, and the chunks."""
    indexed_chunks = [
        (text_idx, chunks)
        for text_idx, text in enumerate(texts)
        for chunks in chunker.pieces(text)
    ]
    text_indices, arrays = zip((0, np.empty((4, 0), np.int64)), *indexed_chunks)
    return np.repeat(
        text_indices, [array.shape[1] for array in arrays]
    ), np.concatenate(arrays, axis=1)


def _pieces(texts: DataFrame, window: int, reach: int) -> DataFrame:
    """Split texts into `_CHUNK_SCHEMA` rows.

    Consecutive identical chunks, as found in periodic text, are collapsed into one row.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = AnchorChunker(window, reach)
        for batch in filter(len, _split_batches(batches)):
            data = batch["data"].to_pylist()
            text_indices, (starts, stops, anchor_offsets, anchors) = _chunk_texts(
                data, chunker
            )
            locations = zip(text_indices.tolist(), starts.tolist(), stops.tolist())
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(data[i][start:stop])
                    for i, start, stop in locations
                ]
            )
            digest_changed = pc.not_equal(digests[1:], digests[:-1]).to_numpy(
                zero_copy_only=False
            )
            run_starts = np.flatnonzero(
                np.append(
                    True, digest_changed | (text_indices[1:] != text_indices[:-1])
                )
            )
            run_lengths = np.diff(run_starts, append=len(text_indices))
            source_rows = batch.drop_columns("data").take(text_indices[run_starts])
            base_offsets = source_rows["base"].to_numpy()
            yield pa.record_batch(
                {
                    "key": source_rows["key"],
                    "base": base_offsets,
                    "start": base_offsets + starts[run_starts],
                    "stop": base_offsets + stops[run_starts + run_lengths - 1],
                    "copies": source_rows["copies"].to_numpy() * run_lengths,
                    "piece": digests.take(run_starts),
                    "length": (stops - starts)[run_starts],
                    "anchor_at": anchor_offsets[run_starts],
                    "anchor": anchors[run_starts],
                }
            )

    return texts.mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def _with_chunk_bytes(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each distinct chunk's ``data`` from the occurrence recorded in ``at``."""
    chunk_struct = F.struct("at.start", "length", "anchor", "anchor_at", "count")
    chunks_by_text = chunks.groupBy("at.key", "at.base").agg(
        F.collect_list(chunk_struct).alias("pieces")
    )
    exploded = texts.join(chunks_by_text.hint("merge"), ["key", "base"]).select(
        "*", F.inline("pieces")
    )
    data = _slice_bytes(F.col("data"), F.col("start") - F.col("base"), F.col("length"))
    return exploded.select(
        "key", "start", "anchor", "anchor_at", "count", data.alias("data")
    )


def _find_repeats_across_chunks(
    chunks: DataFrame, window: int, reach: int
) -> DataFrame:
    """Return the (key, start, stop) ranges of windows that occur in multiple distinct chunks."""
    spark = chunks.sparkSession
    scratch_uri = filesystem.to_uri(spark, new_scratch_path(spark, "bwt"))

    def index_collections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(scratch_uri)
        for collection in rebatch_by_key(batches, "anchor", _CHUNKS_PER_COLLECTION):
            index_dir = f"{root}_{uuid.uuid4().hex}"
            fs.create_dir(index_dir)
            try:
                yield _find_repeats_in_collection(
                    collection, reach, SubTreeFileSystem(index_dir, fs)
                )
            finally:
                fs.delete_dir(index_dir)

    data = F.col("data")
    anchor_offset = F.col("anchor_at")
    anchor_length = F.lit(window - reach + 1)
    split_chunks = chunks.select(
        "key",
        "start",
        "anchor",
        _slice_bytes(data, F.lit(0), anchor_offset).alias("before"),
        digest(_slice_bytes(data, anchor_offset, anchor_length)).alias("middle"),
        _slice_bytes(data, anchor_offset + anchor_length, F.length(data)).alias(
            "after"
        ),
    )
    partitioned = split_chunks.repartition(
        session.get_shuffle_partitions(spark), "anchor"
    )
    repeated_runs = partitioned.sortWithinPartitions("anchor").mapInArrow(
        index_collections, "key binary, start long, n_windows long"
    )
    stop = F.col("start") + F.col("n_windows") + window - 1
    return repeated_runs.select("key", "start", stop.alias("stop"))


def _find_repeats_in_collection(
    chunks: pa.Table, reach: int, index_fs: FileSystem
) -> pa.RecordBatch:
    """Index one collection and return its runs of repeated windows.

    Every window of a chunk contains the whole anchor, so the anchor is replaced by a short id,
    encoded in symbols outside the byte range. The shorter strings take fewer steps to index.
    """
    (batch,) = chunks.combine_chunks().to_batches()
    anchor_ids = batch["middle"].dictionary_encode().indices.to_numpy()
    digit_positions = np.arange(len(f"{anchor_ids.max():x}"))
    placeholder = pa.scalar(bytes(len(digit_positions)), batch["before"].type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(batch["before"], batch["after"], placeholder)
    )
    symbols = data.astype(np.uint16)
    anchor_offsets = offsets[:-1] + pc.binary_length(batch["before"]).to_numpy()
    symbols[anchor_offsets[:, None] + digit_positions] = 256 + (
        anchor_ids[:, None] >> 4 * digit_positions & 15
    )
    codes = np.cumsum(np.bincount(symbols) > 0)
    dense_symbols = codes.astype(np.min_scalar_type(codes[-1]))[symbols]

    index = collection_bwt.build_index(dense_symbols, np.diff(offsets), index_fs)
    match_rows = np.flatnonzero(index.lcp >= reach - 1 + len(digit_positions))
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[index.suffixes[match_rows]] = is_repeated[
        index.suffixes[match_rows - 1]
    ] = True
    run_starts, run_stops = runs(np.insert(is_repeated, offsets[1:], False))
    padded_offsets = offsets + np.arange(len(offsets))
    chunk_indices = np.searchsorted(padded_offsets, run_starts, side="right") - 1
    starts = (
        batch["start"].to_numpy()[chunk_indices]
        + run_starts
        - padded_offsets[chunk_indices]
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(chunk_indices),
            "start": starts,
            "n_windows": run_stops - run_starts,
        }
    )


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges and return them as a sorted array per key."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    grouped = flagged.withColumn("run", F.count_if("opens").over(window_spec)).groupBy(
        "key", "run"
    )
    spans = grouped.agg(F.struct(F.min("start"), F.max("stop")).alias("span"))
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).cast(_SPANS_TYPE).alias("removed")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the given byte spans removed."""
    starts = F.array_prepend(spans["stop"], F.lit(0).cast("long"))

    def concat_kept_bytes(text_bytes: Column) -> Column:
        stops = F.array_append(spans["start"], F.length(text_bytes).cast("long"))
        parts = F.zip_with(
            starts,
            stops,
            lambda start, stop: _slice_bytes(text_bytes, start, stop - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "").cast("binary")

    # Wrap `data` in an array so it is evaluated once rather than once per slice.
    return F.when(F.size(spans) == 0, data).otherwise(
        F.transform(F.array(data), concat_kept_bytes)[0]
    )


def _slice_bytes(data: Column, start: Column, length: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), length.cast("int"))
