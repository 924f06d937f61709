"""Mixes sources to target weights in fixed-size token blocks.

Each source's documents are shuffled and packed contiguously into a *stream* of blocks. Each output
shard samples a block count per source, a pseudorandom permutation maps those samples to block
indices, and the blocks are joined to the slots by index. Tokens are words, split on ASCII
whitespace. Planning uses only token counts; text is not shuffled until a result is requested.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake import session
from squadlake.llm.frames import Numbered, uniform, with_offset
from squadlake.llm.mix_schedule import SLOT_SCHEMA, MixSchedule, allocate_capped_targets
from squadlake.operators.columns import unique_column_name
from squadlake.operators.lookup import null_safe_join
from squadlake.workspace import pin_as_table

Weights = Mapping[str | None, float]
# Bounded because weights are configured per source and targets are computed on the driver.
MAX_SOURCES = 1_000_000
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = _WORD_PATTERN + r"[\x20\x09-\x0D]*"


def word_count(text_col: str = "text") -> Column:
    """Counts the words in a text column, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text_col, F.lit(_WORD_PATTERN))).cast("long")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``pieces`` maps token spans of input rows to positions in output slots."""

    docs: Numbered
    packed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Returns every input row with its size, source_size, target and sampled token count."""
        sampled_counts = self.pieces.groupBy("row").agg(
            F.sum("n_tokens").alias("taken")
        )
        sizes = self.packed.select("row", "size", "source_size", "target")
        return self.docs.joined(
            sizes.join(sampled_counts, "row", "left").fillna({"taken": 0})
        )

    def blocks(self) -> DataFrame:
        """Returns the training sequences: shard, slot, source, tokens and contributing doc_ids."""
        spans = F.collect_list(F.struct("shard", "slot", "offset", "first", "n_tokens"))
        texts = self.docs.narrow(
            doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
        )
        sampled = texts.join(self.pieces.groupBy("row").agg(spans.alias("cuts")), "row")
        with_words = sampled.withColumn(
            "words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
        )
        tokens = F.slice("words", F.col("first") + 1, F.col("n_tokens")).alias("tokens")
        parts = with_words.select("doc_id", "source", "words", F.inline("cuts")).select(
            "shard",
            "slot",
            "source",
            F.struct("offset", "doc_id", tokens).alias("part"),
        )
        sorted_parts = F.sort_array(F.collect_list("part"))
        return parts.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_parts["tokens"]).alias("tokens"),
            sorted_parts["doc_id"].alias("doc_ids"),
        )

    def documents(self) -> DataFrame:
        """Returns the mix with the input columns, one row per sampled document per epoch.

        Fully sampled documents are unchanged. If only some of a document's blocks are sampled, it
        keeps the sampled words in their original order and spacing, and ``n_chars`` is updated if
        present.
        """
        spans_col = unique_column_name("cuts", self.docs.rows)
        sampled_spans = F.sort_array(F.collect_list(F.struct("first", "n_tokens")))
        doc_epochs = self.pieces.groupBy("row", "epoch").agg(
            F.when(F.sum("n_tokens") < F.max("size"), sampled_spans).alias(spans_col)
        )
        df = self.docs.joined(doc_epochs.drop("epoch"), "inner")

        def extract_spans(words: Column) -> Column:
            parts = F.transform(
                spans_col,
                lambda span: F.slice(words, span["first"] + 1, span["n_tokens"]),
            )
            return F.array_join(F.flatten(parts), "")

        # Wrap the words in a single-element array so the text is split once, not once per span.
        wrapped_words = F.array(
            F.regexp_extract_all("text", F.lit(_WORD_AND_SPACE_PATTERN), 0)
        )
        is_partial = F.col(spans_col).isNotNull()
        text = F.when(
            is_partial, F.transform(wrapped_words, extract_spans)[0]
        ).otherwise(F.col("text"))
        df = df.withColumn("text", text)
        if "n_chars" in df.columns:
            n_chars = F.when(is_partial, F.length("text")).otherwise(F.col("n_chars"))
            df = df.withColumn("n_chars", n_chars)
        return df.drop(spans_col)


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    scale: float = 1.0,
    max_epochs: float = 2.0,
    block_tokens: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
    size: Column | None = None,
) -> MixPlan:
    """Plans a mix of ``scale`` times the token count of ``docs`` (doc_id, source, text).

    ``weights`` maps sources to weights, or is a function that builds that mapping from the list of
    sources, sorted by code point with null last. Sources without a weight are not sampled. Each
    source is capped at ``max_epochs`` epochs, and its excess is redistributed to the others by
    weight. Each contributes its target rounded to a whole token. Pass precomputed word counts as
    ``size`` to avoid counting them from the text.

    Null is treated as a regular source. Documents without words are never sampled. Rows with null
    or duplicate ids count as separate documents. The mix is deterministic for given rows and seed.
    """
    if min(block_tokens, shard_blocks) < 1 or min(scale, max_epochs, seed) < 0:
        raise ValueError(
            "Block and shard lengths must be positive, and no setting negative"
        )
    spark = docs.sparkSession
    numbered_docs = Numbered.of(docs)
    size = word_count() if size is None else F.zeroifnull(size).cast("long")
    identity_cols = [name for name in ("doc_id", "text") if name in docs.columns]
    doc_keys = numbered_docs.narrow(
        source=F.col("source").cast("string"),
        size=size,
        identity=F.xxhash64(*identity_cols),
    )
    doc_keys = pin_as_table(doc_keys)

    sources = _compute_source_targets(doc_keys, weights, scale, max_epochs)
    with_streams = null_safe_join(
        doc_keys, F.broadcast(spark.createDataFrame(sources)), ["source"], "inner"
    )
    packed = pin_as_table(_with_stream_offsets(with_streams.drop("source"), seed))

    sizes = sources["source_size"].to_numpy()
    quotas = np.minimum(np.rint(sources["target"].to_numpy()), max_epochs * sizes)
    schedule = MixSchedule(
        sizes, quotas.astype(np.int64), block_tokens, shard_blocks, seed
    )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(schedule.slots, batch["id"].to_pylist())

    n_tasks = max(1, min(schedule.n_shards, session.get_shuffle_partitions(spark)))
    slots = spark.range(schedule.n_shards, numPartitions=n_tasks).mapInArrow(
        generate_slots, SLOT_SCHEMA
    )
    return MixPlan(numbered_docs, packed, _pieces(packed, slots, block_tokens))


def _compute_source_targets(
    doc_keys: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    scale: float,
    max_epochs: float,
) -> pa.Table:
    """Returns each source with its source_size, stream index and target token count."""
    totals = doc_keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (
        totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh up to {MAX_SOURCES:,} sources; group them first"
        )
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy()
    weights_by_name = weights(names) if callable(weights) else weights
    source_weights = np.array([weights_by_name.get(name, 0) for name in names], float)
    if not np.all(np.isfinite(source_weights) & (source_weights >= 0)):
        raise ValueError("Weights must be finite and not negative")
    targets = allocate_capped_targets(
        sizes, source_weights, scale * sizes.sum(), max_epochs
    )
    with_streams = sources.append_column("stream", pa.array(np.arange(len(names))))
    return with_streams.append_column("target", pa.array(targets))


def _with_stream_offsets(doc_keys: DataFrame, seed: int) -> DataFrame:
    """Adds each row's stream ``offset``. Duplicates are numbered so they shuffle independently."""
    hashed = doc_keys.withColumns(
        {
            "identity": F.xxhash64("stream", "identity", "size"),
            "place": uniform(seed, "row"),
        }
    )
    with_duplicate_index = with_offset(hashed, "identity", "place", ["row"], F.lit(1))
    shuffled = with_duplicate_index.withColumn(
        "place", uniform(seed, "identity", "offset")
    )
    shuffled = pin_as_table(shuffled.drop("offset", "total"))
    packed = with_offset(
        shuffled, "stream", "place", ["identity", "row"], F.col("size")
    )
    return packed.drop("identity", "place", "total")


def _pieces(packed: DataFrame, slots: DataFrame, block_tokens: int) -> DataFrame:
    """Joins slots to the rows in their blocks, giving token spans ``[first, first + n_tokens)``."""
    block_ids = F.expr(
        f"sequence(offset div {block_tokens}, (offset + size - 1) div {block_tokens})"
    )
    doc_blocks = packed.where(F.col("size") > 0).select(
        "row", "stream", "offset", "size", F.explode(block_ids).alias("block")
    )
    block_start = F.col("block") * block_tokens - F.col("offset")
    span_start = F.greatest(block_start, F.lit(0))
    n_tokens = F.least(block_start + F.col("length"), F.col("size")) - span_start
    spans = doc_blocks.join(slots.hint("merge"), ["stream", "block"]).withColumns(
        {"first": span_start.cast("int"), "n_tokens": n_tokens.cast("int")}
    )
    return spans.where(F.col("n_tokens") > 0)
