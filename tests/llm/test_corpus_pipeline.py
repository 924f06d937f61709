from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from squadlake.workspace import pin_as_table
from tests.llm.support import (
    with_passthrough_columns,
    collect_and_check_passthrough,
    make_df,
    edge_case_rows,
    read_parquet_records,
    split_tokens,
)
from tests.support.comparing import records


def run_stages(spark, docs_df, data_dir) -> list[list[dict]]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        output_df = pin_as_table(stage(spark, docs_df, data_dir))
        added_dtypes = (
            [("shard", "int"), ("slot", "bigint")] if name == "sharding" else []
        )
        assert output_df.dtypes == docs_df.dtypes + added_dtypes
        results.append(collect_and_check_passthrough(docs_df := output_df))
    return results


def test_each_stage_handles_injected_documents(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_parquet_records(sample_dir, "documents")
    }
    good_ids = [
        label["doc_id"]
        for label in read_parquet_records(sample_dir, "labels")
        if label["quality"]
    ][:60]
    longest_id = max(good_ids, key=lambda i: len(texts[i]))
    benchmark_text = " ".join(
        item["text"] for item in read_parquet_records(sample_dir, "benchmark")[:4]
    )
    # Inject low-quality text, a near-duplicate, and a benchmark-contaminated document.
    injected = {
        2001: "BUY!! NOW!! " * 90,
        2002: texts[longest_id] + " thus.",
        2003: benchmark_text,
    }
    rows = [
        (i, text, f"source {i % 4}")
        for i, text in ({i: texts[i] for i in good_ids} | injected).items()
    ]
    docs_df = with_passthrough_columns(
        make_df(spark, rows + edge_case_rows())
    ).withColumns(
        {name: F.lit(name) for name in ("strength", "fingerprint", "size", "n_words")}
    )
    results = run_stages(spark, docs_df, sample_dir)

    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row["doc_id"] for row in stage_rows) for stage_rows in results
    )
    assert {*good_ids, 2002, 2003} <= filtered.keys() and 2001 not in filtered
    assert (
        deduplicated <= filtered and 2002 not in deduplicated and 2003 in deduplicated
    )
    assert (
        decontaminated <= deduplicated
        and 2003 not in decontaminated
        and len(decontaminated) > 50
    )
    assert (
        all(count <= 2 * decontaminated[i] for i, count in mixed.items())
        and sharded == mixed
    )
    tokens_before, tokens_after = (
        sum(len(split_tokens(row["text"])) for row in stage_rows)
        for stage_rows in results[2:4]
    )
    assert abs(tokens_after - 1.5 * tokens_before) <= 3


def test_empty_input_produces_no_shards(spark, small_dir):
    assert (
        run_stages(spark, with_passthrough_columns(make_df(spark, [])), small_dir)
        == [[]] * 5
    )


def test_run_produces_eight_balanced_shards(spark, small_dir):
    sizes = Counter(
        row["shard"] for row in records(corpus_pipeline.run(spark, small_dir))
    )
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, sample_dir, tmp_path, monkeypatch
):
    started_stages = []

    def run_with_filters(data_dir: str, **conditions: str) -> int:
        def make_filter_stage(name: str):
            def stage(spark, docs_df, data_dir):
                started_stages.append(name)
                return docs_df.where(conditions[name])

            return name, stage

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_filter_stage, conditions))
        )
        return corpus_pipeline.run(spark, data_dir, str(tmp_path)).count()

    with pytest.raises(Exception, match="Made-up failure"):
        run_with_filters(
            small_dir, first="true", second="isnull(raise_error('Made-up failure'))"
        )
    assert run_with_filters(small_dir, first="true", second="true") == len(
        read_parquet_records(small_dir, "documents")
    )
    assert started_stages == ["first", "second", "second"]
    assert run_with_filters(sample_dir, first="false", second="true") == 0
