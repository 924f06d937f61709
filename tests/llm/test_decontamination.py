import hashlib
import os
import pickle
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from squadlake.llm import queries
from squadlake.llm.decontamination import (
    decontaminate,
    find_longest_matches,
    with_contamination,
)
from squadlake.llm.suffix_array import sort_suffixes
from tests.llm.support import (
    with_passthrough_columns,
    collect_and_check_passthrough,
    make_df,
    edge_case_rows,
    prose,
    read_parquet_records,
    words_of,
)
from tests.support.comparing import to_sorted_tuples

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def brute_force(
    texts: list[str | None], items: list[tuple]
) -> list[tuple[int, list, list]]:
    """Return the word count, matched word positions and matching item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    results = []
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        results.append(
            (len(words), sorted(hit_positions), sorted(map(str, item_ids - {None})))
        )
    return results


@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols)).tolist() == expected


def test_benchmark_contamination_matches_brute_force(spark, sample_dir):
    docs = read_parquet_records(sample_dir, "documents")
    items = [
        (item["item_id"], item["text"])
        for item in read_parquet_records(sample_dir, "benchmark")
    ]
    expected = []
    for doc, (n_words, hit_positions, item_ids) in zip(
        docs, brute_force([doc["text"] for doc in docs], items)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        expected.append(
            (
                doc["doc_id"],
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    actual = to_sorted_tuples(queries.benchmark_contamination(spark, sample_dir))
    assert [row[:-1] for row in actual] == sorted(expected)
    assert all(
        bool(n_hits) <= longest_match <= n_hits
        for _, _, n_hits, *_, longest_match in actual
    )
    assert any(row[-1] for row in expected)


def test_handles_edge_case_documents_and_items(spark, at_any_size):
    items = [(i, prose(i, 30)) for i in (2, 9, 10, 11)] + [
        (12, prose(2, 20)),
        (12, "Short ONE"),
    ]
    items += [
        (None, "nameless item"),
        (13, None),
        (14, "?!"),
        (15, "la " * 14),
        (9, prose(9, 30)),
    ]
    texts = [
        prose(2, 13),
        prose(9, 12),
        f"{prose(9, 30)} {prose(10, 30)}",
        "la " * 500,
        "a short",
    ]
    texts += [
        "one short, one",
        "a nameless item",
        prose(903, 45_000) + " " + prose(11, 20),
    ]
    docs_df = with_passthrough_columns(
        make_df(spark, [*edge_case_rows(), *enumerate(texts)])
    )
    rows = collect_and_check_passthrough(
        with_contamination(
            docs_df, make_df(spark, items, ITEMS_SCHEMA), shard_bytes=2000
        )
    )
    assert len(rows) == len(edge_case_rows()) + len(texts)
    expected = brute_force([row["text"] for row in rows], items)
    assert [
        (row["n_words"], row["hit_words"], row["item_ids"]) for row in rows
    ] == expected


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (n, f"{prose(1, 13)} {prose(2, n - 13)}", "web") for n in (13, 260, 261)
    ] + [(0, None, None)]
    clean_df = decontaminate(
        with_passthrough_columns(make_df(spark, rows)),
        make_df(spark, [(1, prose(1, 40))], ITEMS_SCHEMA),
    )
    assert [
        tuple(row.values()) for row in collect_and_check_passthrough(clean_df)
    ] == rows[2:]


def test_finds_longest_match_lengths_and_positions(spark):
    rng = random.Random(4)
    docs = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(30)]
    items = [rng.choices("abcd", [9, 9, 9, 1], k=15) for _ in range(6)] + [
        docs[3] + docs[4]
    ]
    actual = to_sorted_tuples(
        find_longest_matches(
            make_df(spark, enumerate(map(" ".join, docs))),
            make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
            shard_bytes=500,
        )
    )
    suffixes = [doc[start:] for doc in docs for start in range(len(doc))]
    expected = [
        (
            str(item_id),
            start,
            max(
                len(os.path.commonprefix([item[start:], suffix])) for suffix in suffixes
            ),
        )
        for item_id, item in enumerate(items)
        for start in range(len(item))
    ]
    assert [row[:3] for row in actual] == [row for row in expected if row[2]]
    assert all(
        items[int(i)][start:][:n] == docs[doc_id][doc_start:][:n]
        for i, start, n, doc_id, doc_start in actual
    )


def test_reports_longest_match_per_document(spark):
    rng = random.Random(6)
    docs = [rng.choices("ab", k=rng.randint(0, 25)) for _ in range(60)]
    items = [rng.choices("ab", k=30) for _ in range(3)]
    suffixes = [item[start:] for item in items for start in range(30)]
    longest_matches = [
        max(
            len(os.path.commonprefix([doc[start:], suffix]))
            for start in range(26)
            for suffix in suffixes
        )
        for doc in docs
    ]
    long_text = prose(1, 8000)
    result_df = with_contamination(
        make_df(spark, enumerate([*map(" ".join, docs), long_text])),
        make_df(spark, enumerate([*map(" ".join, items), long_text]), ITEMS_SCHEMA),
        window_words=5,
        shard_bytes=500,
    )
    expected = [*(length * (length >= 5) for length in longest_matches), 8000]
    assert to_sorted_tuples(result_df, "doc_id", "longest_match") == list(
        enumerate(expected)
    )


def test_broadcast_benchmark_does_not_require_package_on_executors(spark, monkeypatch):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    with_contamination(make_df(spark, []), make_df(spark, [(1, "item")], ITEMS_SCHEMA))
    assert broadcast_values and b"squadlake" not in pickle.dumps(broadcast_values)


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            make_df(spark, [(1, "kept")]), make_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        with_contamination(
            make_df(spark, []), make_df(spark, [(1, "item")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
