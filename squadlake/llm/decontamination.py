"""Detect benchmark text in a training corpus with suffix arrays and drop contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. Documents are never shuffled. The
benchmark is broadcast in parts based on its measured size; a benchmark that exceeds
``spark.squadlake.broadcastBytes`` requires multiple passes.

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake import session
from squadlake.llm.arrays import (
    TokenisedTexts,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    split_words,
)
from squadlake.llm.frames import map_texts, encode_utf8, with_struct_fields
from squadlake.llm.suffix_array import SuffixArray
from squadlake.operators.columns import unique_column_name
from squadlake.workspace import materialize_with_size, pin_as_table

SHARD_BYTES = 2 << 20
_MIN_PART_BYTES = 1024
_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)


class _Items(NamedTuple):
    ids: pa.Array
    words: TokenisedTexts

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast as plain arrays so executors can deserialise them without this package."""
        return spark.sparkContext.broadcast((self.ids, *self.words))

    @classmethod
    def received(cls, part: Broadcast) -> "_Items":
        ids, *words = part.value
        return cls(ids, TokenisedTexts(*words))


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark`` (item_id, text).

    The columns are n_words, longest_match, hit_words (word positions), n_hit, item_ids (as
    strings) and contaminated.

    A window is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it
    is shorter. A word inside any occurrence of a window is a hit. A document is contaminated if it
    has hits and they make up at least ``min_percent`` of its words. Items without words match
    nothing. Item ids are deduplicated; an item with a null id produces hits but is not listed.
    ``longest_match`` is the word count of the longest exact match containing a window, or 0.
    """
    hits_df, hits_col = _with_benchmark_hits(docs, benchmark, window_words, shard_bytes)
    hits = F.col(hits_col)
    summary = F.struct(
        hits["n_words"].alias("n_words"),
        hits["longest_match"].alias("longest_match"),
        F.sort_array(hits["hit_words"]).alias("hit_words"),
        F.size(hits["hit_words"]).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact(hits["item_ids"]))).alias(
            "item_ids"
        ),
        _is_contaminated(hits, min_percent).alias("contaminated"),
    )
    return with_struct_fields(hits_df, summary).drop(hits_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that `with_contamination` flags as contaminated, keeping the input schema."""
    hits_df, hits_col = _with_benchmark_hits(docs, benchmark, window_words, shard_bytes)
    return hits_df.where(~_is_contaminated(F.col(hits_col), min_percent)).drop(hits_col)


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find each benchmark suffix's longest exact match in the corpus, with one of its locations.

    Returns item_id (as a string), item_word, n_words, doc_id and doc_word. Word positions are
    zero-based. Suffixes whose first word does not occur in the corpus are omitted.
    """
    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    schema = "item_id string, item_word long, n_words long, doc_id long, doc_word long"

    def find_part_matches(part: Broadcast) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            items = _Items.received(part)
            max_lengths = np.zeros(len(items.words.ids), np.int64)
            for batch in batches:
                doc_ids = batch["doc_id"]
                for shard in slice_by_size(batch["text"], shard_bytes):
                    yield _find_longer_matches(shard, doc_ids, items, max_lengths)
                    doc_ids = doc_ids[len(shard) :]

        best_match = F.max(F.struct("n_words", "doc_id", "doc_word")).alias("best")
        by_suffix = texts.mapInArrow(search_shards, schema).groupBy(
            "item_id", "item_word"
        )
        return pin_as_table(
            by_suffix.agg(best_match).select("item_id", "item_word", "best.*")
        )

    return reduce(
        DataFrame.unionByName,
        map(find_part_matches, _broadcast_benchmark_parts(benchmark)),
    )


def _is_contaminated(hits: Column, min_percent: int) -> Column:
    n_hit = F.size(hits["hit_words"]).cast("long")
    return (n_hit > 0) & (100 * n_hit >= min_percent * hits["n_words"])


def _broadcast_benchmark_parts(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Deduplicate and tokenise the benchmark, broadcasting one size-bounded part at a time."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    )
    items = materialize_with_size(items.distinct())
    part_bytes = max(session.get_broadcast_threshold(spark), _MIN_PART_BYTES)
    n_parts = max(1, math.ceil(items.n_bytes / part_bytes))
    for part_index in range(n_parts):
        part = items.rows.where(
            F.pmod(F.xxhash64("item_id", "text"), n_parts) == part_index
        ).toArrow()
        ids, texts = (column.combine_chunks() for column in part.columns)
        yield _Items(ids.cast(pa.string()), split_words(texts)).broadcast(spark)


def _with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Add a `_HITS_TYPE` column to ``docs`` and return the DataFrame and that column's name."""

    def build_hits_column(part: Broadcast) -> Column:
        def search_shard(shard: pa.Array) -> pa.Array:
            return _find_shard_hits(shard, _Items.received(part), window_words)

        return map_texts(search_shard, "text", _HITS_TYPE, shard_bytes)

    hits_col = unique_column_name("hits", docs)
    part_hits_col = unique_column_name("more_hits", docs)
    parts = _broadcast_benchmark_parts(benchmark)
    hits_df = docs.withColumn(hits_col, build_hits_column(next(parts)))
    for part in parts:
        longest_match = F.greatest(
            F.col(hits_col)["longest_match"], F.col(part_hits_col)["longest_match"]
        )
        merged = F.col(hits_col).withField("longest_match", longest_match)
        for field in ("hit_words", "item_ids"):
            merged = merged.withField(
                field,
                F.array_union(F.col(hits_col)[field], F.col(part_hits_col)[field]),
            )
        hits_df = pin_as_table(hits_df).withColumn(
            part_hits_col, build_hits_column(part)
        )
        hits_df = hits_df.withColumn(hits_col, merged).drop(part_hits_col)
    return hits_df, hits_col


def _find_shard_hits(shard: pa.Array, items: _Items, window_words: int) -> pa.Array:
    index = SuffixArray(split_words(shard))
    offsets = index.words.bounds
    item_by_suffix = items.words.owners
    window_sizes = np.minimum(items.words.counts, window_words)[item_by_suffix]
    # For each word in the shard, the length of the longest match that starts there and contains
    # a window.
    max_lengths = np.zeros(offsets[-1], np.int64)
    text_item_pairs = [np.empty((2, 0), np.int64)]
    for length, suffixes, first_rows, stop_rows in index.search(
        items.words, window_words + 1
    ):
        covers_window = window_sizes[suffixes] <= length
        if covers_window.any():
            # Identical matches share a row range, so deduplicate to list each occurrence once.
            starts, unique_indices, match_ids, _ = np.unique_all(
                first_rows[covers_window]
            )
            n_occurrences = stop_rows[covers_window][unique_indices] - starts
            text_indices, positions = index.locate(concat_ranges(starts, n_occurrences))
            max_lengths[offsets[text_indices] + positions] = length
            if length <= window_words:
                window_text_pairs = np.stack(
                    [np.repeat(np.arange(len(starts)), n_occurrences), text_indices]
                )
                text_item_pairs.append(
                    _join_texts_to_items(
                        window_text_pairs,
                        np.stack([match_ids, item_by_suffix[suffixes[covers_window]]]),
                    )
                )

    word_indices = np.arange(len(max_lengths))
    text_by_word = index.words.owners
    hit_words = np.flatnonzero(
        np.maximum.accumulate(word_indices + max_lengths) > word_indices
    )
    max_length_by_text = np.zeros(len(shard), np.int64)
    np.maximum.at(max_length_by_text, text_by_word[hit_words], max_lengths[hit_words])
    text_indices, hit_items = np.unique(np.concatenate(text_item_pairs, axis=1), axis=1)
    columns = [
        pa.array(index.words.counts),
        pa.array(max_length_by_text),
        _group_by_text(
            text_by_word[hit_words],
            pa.array(hit_words - offsets[text_by_word[hit_words]], pa.int32()),
            len(shard),
        ),
        _group_by_text(text_indices, items.ids.take(hit_items), len(shard)),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_HITS_TYPE))


def _group_by_text(
    text_indices: np.ndarray, values: pa.Array, n_texts: int
) -> pa.Array:
    """Group ``values`` into one list per text. They must already be sorted by text index."""
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=n_texts))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _join_texts_to_items(
    window_text_pairs: np.ndarray, window_item_pairs: np.ndarray
) -> np.ndarray:
    """Join (window, text) and (window, item) pairs on window, returning (text, item) pairs."""
    text_windows, text_indices = np.unique(window_text_pairs, axis=1)
    item_windows, item_indices = np.unique(window_item_pairs, axis=1)
    starts = np.searchsorted(text_windows, item_windows)
    counts = np.searchsorted(text_windows, item_windows, side="right") - starts
    return np.stack(
        [text_indices[concat_ranges(starts, counts)], np.repeat(item_indices, counts)]
    )


def _find_longer_matches(
    shard: pa.Array, doc_ids: pa.Array, items: _Items, max_lengths: np.ndarray
) -> pa.RecordBatch:
    """Return the shard's matches that exceed the task's ``max_lengths``, updating it in place."""
    index = SuffixArray(split_words(shard))
    rows = np.full(len(max_lengths), -1)
    for length, suffixes, first_rows, _ in index.search(items.words):
        is_longer = max_lengths[suffixes] < length
        max_lengths[suffixes[is_longer]], rows[suffixes[is_longer]] = (
            length,
            first_rows[is_longer],
        )
    suffixes = np.flatnonzero(rows >= 0)
    item_indices = items.words.owners[suffixes]
    text_indices, positions = index.locate(rows[suffixes])
    return pa.record_batch(
        {
            "item_id": items.ids.take(item_indices),
            "item_word": suffixes - items.words.bounds[item_indices],
            "n_words": max_lengths[suffixes],
            "doc_id": doc_ids.take(text_indices),
            "doc_word": positions,
        }
    )
