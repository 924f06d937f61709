import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from squadlake.llm import quality, queries
from squadlake.llm.quality_features import N_FEATURES, extract_text_features
from tests.llm.support import (
    with_passthrough_columns,
    collect_and_check_passthrough,
    make_df,
    edge_case_rows,
    prose,
    read_parquet_records,
)
from tests.support.comparing import records, to_sorted_tuples

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def junk(seed: int) -> str:
    """Generate deliberately low-quality text."""
    words = prose(seed, 80).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 80)][
        seed % 3
    ]


def make_labelled_rows(doc_ids: range) -> list[tuple]:
    return [(i, prose(i, 60 + i % 50) if i % 4 else junk(i), "web") for i in doc_ids]


def classify_docs(docs_df, ranker, reject_fraction=None):
    return quality.with_verdict(
        docs_df.withColumn("strength", ranker.strength()), ranker, reject_fraction
    )


@pytest.fixture(scope="module")
def ranker(spark):
    labels = [(i, int(i % 4 > 0)) for i in range(120)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (3, 7),
    ]
    docs_df = make_df(spark, make_labelled_rows(range(120)) + edge_case_rows())
    return quality.fit_labels(
        with_passthrough_columns(docs_df), make_df(spark, labels, LABELS_SCHEMA)
    )


def test_features_are_independent_of_batching():
    texts = [(text or "").encode() for _, text, _ in edge_case_rows()] + [
        b"a a",
        b"a",
        b"a b a b",
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features.shape == (len(texts), N_FEATURES)
        and 0 <= batch_features.min() <= batch_features.max() <= 1
    )
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(pa.array([text])) for text in texts]),
    )


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    scores = {
        row["doc_id"]: row for row in records(queries.quality_scores(spark, sample_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in scores.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scores.values())
    labels = read_parquet_records(sample_dir, "labels")
    held_out = [label for label in labels if scores[label["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [
                scores[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out
            ]
        )
        > 0.95
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert {
        row["doc_id"]: row
        for row in records(queries.quality_scores(spark, str(tmp_path)))
    } == scores


def test_scores_all_edge_case_rows(spark, ranker):
    rows = collect_and_check_passthrough(
        classify_docs(
            with_passthrough_columns(make_df(spark, edge_case_rows())), ranker
        )
    )
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert len({row["score"] for row in rows if not row["text"]}) == 1
    assert classify_docs(make_df(spark, []), ranker).isEmpty()


def test_scoring_uses_full_text(spark, ranker):
    text_with_junk_suffix = prose(1, 2000) + " ".join(junk(3 * i) for i in range(300))
    docs_df = make_df(
        spark, [(1, prose(1, 2000), "web"), (2, text_with_junk_suffix, "web")]
    )
    assert to_sorted_tuples(quality.filter_by_quality(docs_df, ranker), "doc_id") == [
        (1,)
    ]


def test_filter_drops_low_quality_documents_and_is_idempotent(spark, ranker):
    rows = make_labelled_rows(range(200, 260))
    filtered_df = quality.filter_by_quality(
        with_passthrough_columns(make_df(spark, rows)), ranker
    )
    assert sorted(
        row["doc_id"] for row in collect_and_check_passthrough(filtered_df)
    ) == [i for i, *_ in rows if i % 4]
    assert quality.filter_by_quality(filtered_df, ranker).count() == 45


@pytest.mark.parametrize("share, n_kept", [(0, 10), (0.2, 8), (0.3, 5), (1, 0)])
def test_threshold_is_exact_quantile_and_rejects_ties(spark, ranker, share, n_kept):
    scored_df = spark.createDataFrame(
        pa.table({"strength": [-9.0, 2, 3, 3, 3, 6, 7, 8, 9, 900]})
    )
    assert (
        quality.with_verdict(scored_df, ranker, share).where("predicted = 1").count()
        == n_kept
    )


def test_fits_ranker_from_pairwise_preferences(spark):
    pairs = pa.table(
        {
            "better": [prose(i, 80) for i in range(30)],
            "worse": [None, *map(junk, range(29))],
        }
    )
    ranker = quality.fit_preferences(spark.createDataFrame(pairs))
    filtered_df = quality.filter_by_quality(
        make_df(spark, make_labelled_rows(range(100, 140))), ranker, reject_share=0.25
    )
    assert to_sorted_tuples(filtered_df, "doc_id") == [
        (i,) for i in range(100, 140) if i % 4
    ]


def test_scores_are_neutral_without_training_labels(spark):
    docs_df = make_df(spark, make_labelled_rows(range(4)))
    ranker = quality.fit_labels(docs_df, make_df(spark, [], LABELS_SCHEMA))
    assert [
        row["score"] for row in records(classify_docs(docs_df, ranker))
    ] == pytest.approx([0.5] * 4)
