"""Runs each corpus operator, with production settings, on the tables in a corpus directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.llm import (
    decontamination,
    licences,
    main_text,
    mixing,
    neighbours,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
    tables,
)
from squadlake.llm.frames import encode_utf8
from squadlake.llm.licence_templates import BASE_NAME_TEMPLATES, DEFAULT_TEMPLATES

N_SHARDS = 8
N_NEIGHBOURS = 20
_SOURCE_WEIGHTS = (5, 2, 1)
_N_FOLDS = 5


def is_held_out() -> Column:
    """Return true for the fifth of ids held out from training, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % _N_FOLDS == 0


def quality_ranker(spark: SparkSession, data_dir: str) -> quality.QualityRanker:
    """Fit a quality ranker on the labelled documents that are not held out."""
    training_labels = tables.read_labels(spark, data_dir).where(~is_held_out())
    return quality.fit_labels(tables.documents(spark, data_dir), training_labels)


def training_mix(docs: DataFrame, size: Column | None = None) -> mixing.MixPlan:
    """Plan a mix 1.5x the corpus size, cycling source weights 5, 2, 1, capped at two epochs."""
    return mixing.plan_mix(
        docs,
        lambda sources: dict(zip(sources, cycle(_SOURCE_WEIGHTS))),
        scale=1.5,
        max_epochs=2,
        size=size,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    ranker = quality_ranker(spark, data_dir)
    rated = tables.documents(spark, data_dir).select(
        "doc_id", ranker.strength().alias("strength")
    )
    return quality.with_verdict(rated, ranker).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours by inner product of each vector whose id is divisible by 20."""
    vectors = tables.read_embeddings(spark, data_dir)
    query_vectors = vectors.where(F.col("vec_id") % 20 == 0)
    return neighbours.search(
        neighbours.build_index(vectors), query_vectors, N_NEIGHBOURS
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and where it mentions the three most common ones."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    base_template_ids = [
        DEFAULT_TEMPLATES.index(template) for template in BASE_NAME_TEMPLATES
    ]
    base_findings = F.filter(
        "licences", lambda finding: finding["template"].isin(base_template_ids)
    )
    return licences.with_licences(docs).select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings["start"]).alias("first_word"),
        F.array_max(base_findings["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_findings["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate component."""
    docs = tables.documents(spark, data_dir)
    fingerprints = docs.select(
        "doc_id", simhash.compute_fingerprint().alias("fingerprint")
    )
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return simhash.with_component_id(fingerprints).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for 400-byte substring deduplication and a digest of the rest."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return repeats.with_repeats_removed(docs, window=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for verifying the shards."""
    manifest = tables.documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(encode_utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
    )
    sharded = sharding.with_shard(
        manifest, N_SHARDS, identity=["doc_id", "size", "text_crc32"]
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = tables.documents(spark, data_dir)
    doc_sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    usage = training_mix(doc_sizes, F.col("size")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = main_text.with_main_text(tables.read_pages(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    docs = tables.documents(spark, data_dir)
    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.with_secrets(docs.select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, and a digest of the matched item ids."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return decontamination.with_contamination(
        docs, tables.read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )
