"""Builds training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)`` and preserves its input columns, including any extra
ones; the last stage adds ``shard`` and ``slot``. Null text is treated as empty, a null source is
treated as a separate source, and empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER [--work FOLDER]``.
"""

import argparse
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from squadlake.llm import decontamination, quality, queries, sharding, simhash, tables
from squadlake.session import build_session
from squadlake.sources import filesystem
from squadlake.workspace import new_scratch_path, scratch_scope

logger = logging.getLogger("corpus_pipeline")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents rejected by the quality ranker trained on the labels in ``sf_dir``."""
    return quality.filter_by_quality(docs, queries.quality_ranker(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicates within a SimHash Hamming distance of 3, keeping each group's lowest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with at least 5% of their content overlapping the benchmark in ``sf_dir``."""
    return decontamination.decontaminate(docs, tables.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats, truncates and drops documents to meet each source's target word count."""
    return queries.training_mix(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns documents to equal-sized shards that preserve the training mix's proportions."""
    return sharding.with_shard(docs, queries.N_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Runs the stages on the documents in ``sf_dir``, checkpointing each output to Parquet.

    An output is published only once complete, and the stage's scratch tables are then deleted.
    Reusing the ``work_dir`` of a failed run resumes after the last completed stage. Checkpoints
    are keyed by corpus path only, so use a new ``work_dir`` if the corpus content changes.
    """
    path_hash = hashlib.sha256(
        filesystem.qualify_path(spark, sf_dir).encode()
    ).hexdigest()[:16]
    run_dir = (
        f"{work_dir}/corpus_{path_hash}"
        if work_dir
        else new_scratch_path(spark, "corpus")
    )
    docs = tables.documents(spark, sf_dir)
    can_reuse = True
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{run_dir}/{stage_number}_{name}"
        can_reuse = can_reuse and filesystem.exists(spark, path)
        if not can_reuse:
            with scratch_scope(spark), filesystem.replacing(
                spark, path
            ) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(path)
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "%s %s: %d rows", "Reused" if can_reuse else "Ran", name, docs.count()
            )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turns a raw corpus into training shards."
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the shards; it must not exist yet")
    parser.add_argument(
        "--work", help="folder for the stages' results; repeat it to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    if filesystem.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    sharding.write_shards(run(spark, args.corpus, args.work), args.output)


if __name__ == "__main__":
    main()
