import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from squadlake.llm import queries, simhash
from squadlake.llm.hamming_trie import find_close_pairs
from tests.llm.support import (
    with_passthrough_columns,
    collect_and_check_passthrough,
    make_df,
    lower,
    edge_case_rows,
    prose,
    read_parquet_records,
    split_tokens,
)
from tests.support.comparing import assert_same_rows, to_sorted_tuples

FINGERPRINTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "fingerprint": pa.int64()})


def plain_fingerprint(text: str | None) -> int:
    words = split_tokens(lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_components(fingerprints: list[tuple]) -> list[int | None]:
    values = np.array([value % 2**64 for _, value in fingerprints], np.uint64)
    reachable = np.bitwise_count(values[:, None] ^ values) <= 3
    for _ in range(len(fingerprints).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable.astype(np.float32) > 0
    components = (
        [fingerprints[i][0] for i in np.flatnonzero(row)] for row in reachable
    )
    return [
        min((i for i in component if i is not None), default=None)
        for component in components
    ]


def make_clustered_fingerprints(n: int) -> list[int]:
    """Generate a dense cluster, a sparse cluster, random values and a chain of 3-bit flips."""
    rng = random.Random(3)

    def flip_random_bits(value: int, n_bits: int, bit_positions: range) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))

    values = [
        flip_random_bits(2**64 - 1, rng.randint(0, 6), range(1, 64, 3))
        for _ in range(n)
    ]
    values += [flip_random_bits(0, rng.randint(2, 4), range(64)) for _ in range(n)]
    values += [rng.getrandbits(64) for _ in range(n)]
    for _ in range(20):
        values.append(flip_random_bits(values[-1], 3, range(64)))
    return values


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_join_returns_each_close_pair_once(budget):
    unique_values = np.unique(np.array(make_clustered_fingerprints(400), np.uint64))
    values = np.tile(unique_values, 2)
    trie_ids = np.repeat([7, 8], len(unique_values))
    is_close = (np.bitwise_count(values[:, None] ^ values) <= budget) & (
        trie_ids[:, None] == trie_ids
    )
    actual = [
        pair
        for a, b in find_close_pairs(trie_ids, values, budget)
        for pair in zip(a, b)
    ]
    assert sorted(actual) == list(zip(*np.nonzero(np.triu(is_close, 1))))


def test_simhash_components_query_matches_brute_force(spark, small_dir):
    fingerprints = [
        (doc["doc_id"], plain_fingerprint(doc["text"]))
        for doc in read_parquet_records(small_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for (doc_id, value), component_id in zip(
            fingerprints, brute_force_components(fingerprints)
        )
    ]
    assert to_sorted_tuples(queries.simhash_components(spark, small_dir)) == sorted(
        expected
    )


def test_splitting_oversized_cells_preserves_connected_components(spark):
    signed = (
        np.array(make_clustered_fingerprints(150), np.uint64).view(np.int64).tolist()
    )
    fingerprints = [
        *enumerate(signed),
        (None, signed[-1]),
        (None, 0x0F0F0F0F0F),
        (5, signed[5]),
    ]
    result_df = simhash.with_component_id(
        make_df(spark, fingerprints, FINGERPRINTS_SCHEMA), cell_rows=32
    )
    assert_same_rows(
        result_df,
        [
            (*row, component_id)
            for row, component_id in zip(
                fingerprints, brute_force_components(fingerprints)
            )
        ],
    )


def test_edge_case_fingerprints_match_reference(spark):
    texts = [text for _, text, _ in edge_case_rows()] + [
        "One",
        "one\x0btwo",
        "a b c d",
        "a\x1cb\x85c É",
    ]
    actual = (
        make_df(spark, [(0, text) for text in texts])
        .select(simhash.compute_fingerprint())
        .collect()
    )
    assert [value % 2**64 for value, in actual] == list(map(plain_fingerprint, texts))


def test_drop_near_duplicates_keeps_one_row_per_component(spark, at_any_size):
    original = prose(1, 3000)
    rows = edge_case_rows() + [
        (3, original, "a"),
        (2, original + " more", "b"),
        (None, original, "c"),
    ]
    rows += [(i, prose(2, 50), "copies") for i in range(10, 40)]
    deduplicated = collect_and_check_passthrough(
        simhash.drop_near_duplicates(with_passthrough_columns(make_df(spark, rows)))
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [2, 10, 900, 903, 904, 905, 906, 906, None]
    )
    assert all(tuple(row.values()) in rows for row in deduplicated)


def test_empty_input_has_no_components(spark):
    assert (
        simhash.with_component_id(make_df(spark, [], FINGERPRINTS_SCHEMA)).collect()
        == []
    )
