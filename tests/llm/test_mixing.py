from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from squadlake.llm import queries
from squadlake.llm.mix_schedule import MixSchedule, allocate_capped_targets, permute
from squadlake.llm.mixing import plan_mix
from tests.llm.support import (
    with_passthrough_columns,
    collect_and_check_passthrough,
    make_df,
    edge_case_rows,
    read_parquet_records,
    split_tokens,
)
from tests.support.comparing import records, to_sorted_tuples

# Each token encodes its document ID and position so it can be traced through the mix.
ROWS = [
    (
        i,
        "\n".join(f"{i}:{position}" for position in range(i % 23)),
        ("web", "code", None)[i % 3],
    )
    for i in range(150)
]
WEIGHTS = {"web": 9, "code": 2, None: 1}


def plan_small_mix(docs_df, seed=0):
    return plan_mix(
        docs_df, WEIGHTS, scale=1.3, block_tokens=8, shard_blocks=16, seed=seed
    )


@pytest.mark.parametrize(
    "sizes, weights, total, targets",
    [
        ([100, 100, 100], [5, 2, 1], 450, [200, 500 / 3, 250 / 3]),
        ([10, 50, 1000], [5, 2, 1], 320, [20, 100, 200]),
        ([0, 10, 10], [5, 1, 0], 1000, [0, 20, 0]),
    ],
)
def test_redistributes_excess_over_cap_by_weight(sizes, weights, total, targets):
    actual = allocate_capped_targets(
        np.array(sizes), np.array(weights, float), total, cap=2
    )
    assert actual.tolist() == pytest.approx(targets)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permute_returns_key_dependent_permutation(size):
    first, second = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 64 or sorted(first) != first != second


def test_shard_counts_are_multinomial_and_sum_to_quotas():
    sizes = np.array([50_003, 0, 20_000, 7])
    quotas = np.array([70_001, 0, 30_000, 14])
    schedule = MixSchedule(sizes, quotas, block_tokens=10, shard_blocks=100, seed=3)
    slots = pa.Table.from_batches(
        map(schedule.slots, range(schedule.n_shards))
    ).to_pandas()
    assert np.bincount(slots.stream, slots.length).tolist() == quotas.tolist()
    assert not slots.duplicated(["stream", "epoch", "block"]).any()
    assert sorted(100 * slots.shard + slots.slot) == list(range(len(slots)))
    counts = np.bincount(slots.shard[slots.stream == 0])[:100]
    assert counts.mean() == pytest.approx(70, abs=0.5) and 3 < counts.std() < 9


def test_source_mix_meets_token_targets(spark, sample_dir):
    rows = records(queries.source_mix(spark, sample_dir))
    token_counts = {
        doc["doc_id"]: len(split_tokens(doc["text"]))
        for doc in read_parquet_records(sample_dir, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == token_counts
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in rows)
    targets = dict(sorted({row["source"]: row["target"] for row in rows}.items()))
    assert sum(targets.values()) == pytest.approx(1.5 * sum(token_counts.values()))
    tokens_per_weight = max(
        target / (5, 2, 1)[i % 3] for i, target in enumerate(targets.values())
    )
    for i, (source, target) in enumerate(targets.items()):
        source_rows = [row for row in rows if row["source"] == source]
        assert sum(row["taken"] for row in source_rows) == round(target)
        assert target == pytest.approx(
            min(tokens_per_weight * (5, 2, 1)[i % 3], 2 * source_rows[0]["source_size"])
        )


def test_blocks_documents_and_usage_are_consistent(spark, at_any_size):
    mix = plan_small_mix(
        with_passthrough_columns(make_df(spark, ROWS)).withColumn(
            "n_chars", F.length("text")
        )
    )
    blocks = records(mix.blocks())
    documents = collect_and_check_passthrough(mix.documents())
    token_counts = Counter(token for block in blocks for token in block["tokens"])
    assert token_counts == Counter(
        token for row in documents for token in split_tokens(row["text"])
    )
    usage_by_doc = Counter(
        {
            row["doc_id"]: row["taken"]
            for row in collect_and_check_passthrough(mix.usage())
        }
    )
    assert (
        Counter(int(token.split(":")[0]) for token in token_counts.elements())
        == usage_by_doc
    )
    assert max(token_counts.values()) == 2
    assert sum(len(block["tokens"]) != 8 for block in blocks) <= 2 * len(WEIGHTS)
    assert all(
        ROWS[i][2] == block["source"] for block in blocks for i in block["doc_ids"]
    )
    assert all(row["n_chars"] == len(row["text"]) for row in documents)
    assert all(
        row["text"] == ROWS[row["doc_id"]][1]
        for row in documents
        if row["source"] == "web"
    )


def test_edge_case_mix_is_independent_of_partitioning(spark):
    rows = ROWS + ROWS[:30] + edge_case_rows()
    usage_df = plan_small_mix(make_df(spark, rows)).usage()
    assert to_sorted_tuples(
        plan_small_mix(make_df(spark, rows[::-1]).repartition(3)).usage()
    ) == to_sorted_tuples(usage_df)
    actual = records(usage_df)
    assert len(actual) == len(rows) and all(
        row["size"] == len(split_tokens(row["text"])) for row in actual
    )
    assert all(
        row["taken"] == row["target"] == 0
        for row in actual
        if row["source"] not in WEIGHTS
    )


def test_corpus_without_tokens_produces_no_blocks(spark):
    mix = plan_small_mix(make_df(spark, [(1, None, "web")]))
    assert to_sorted_tuples(mix.usage(), "size", "target", "taken") == [(0, 0, 0)]
    assert mix.blocks().collect() == []
