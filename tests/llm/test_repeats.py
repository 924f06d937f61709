import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from squadlake.llm import collection_bwt, queries
from squadlake.llm.anchors import AnchorChunker
from squadlake.llm.repeats import with_repeats_removed
from tests.llm.support import (
    with_passthrough_columns,
    collect_and_check_passthrough,
    make_df,
    edge_case_rows,
    prose,
    read_parquet_records,
)
from tests.support.comparing import to_sorted_tuples


def brute_force(
    texts: list[str | None], window: int
) -> dict[str | None, tuple[list[dict], bytes]]:
    """Map each text to its repeated byte spans and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                removed_mask[i : i + window] = True
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[text] = [
            {"start": run[0], "stop": run[-1] + 1} for run in spans
        ], kept_bytes
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    expected = brute_force([row[1] for row in rows], window)
    actual = collect_and_check_passthrough(
        with_repeats_removed(
            with_passthrough_columns(make_df(spark, rows)), window, **options
        )
    )
    assert Counter(row["text"] for row in actual) == Counter(row[1] for row in rows)
    for row in actual:
        assert (row["removed"], row["kept"]) == expected[row["text"]], row["doc_id"]


@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 3, 255]), max_size=9), min_size=1, max_size=7
    ),
    st.sampled_from([1, 3, 7, 1000]),
)
def test_bwt_index_matches_naive_suffix_sort(tmp_path_factory, strings, block_rows):
    filesystem = SubTreeFileSystem(
        str(tmp_path_factory.mktemp("bwt")), LocalFileSystem()
    )
    lengths = np.array(list(map(len, strings)))
    index = collection_bwt.build_index(
        np.array(sum(strings, []), np.uint8), lengths, filesystem, block_rows
    )
    rows = sorted(
        (
            string[offset:],
            string_index,
            ([0] + string)[offset],
            lengths[:string_index].sum() + offset,
        )
        for string_index, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    suffixes, _, expected_bwt, expected_suffix_array = map(list, zip(*rows))
    assert (index.bwt.tolist(), index.suffixes.tolist()) == (
        expected_bwt,
        expected_suffix_array,
    )
    assert index.lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


@pytest.mark.parametrize("window, reach", [(12, 1), (12, 5), (12, 12)])
def test_each_window_is_in_one_chunk_and_equal_windows_share_an_anchor(window, reach):
    text = bytes(random.Random(1).choices(b"ab", k=70_000))
    window_starts, anchor_by_window = [], {}
    for start, stop, anchor_offset, anchor in np.hstack(
        list(AnchorChunker(window, reach).pieces(text))
    ).T:
        for pos in range(start, stop - window + 1):
            window_starts.append(pos)
            window_anchor = anchor, start + anchor_offset - pos
            assert (
                anchor_by_window.setdefault(text[pos : pos + window], window_anchor)
                == window_anchor
                and 0 <= window_anchor[1] < reach
            )
    assert window_starts == list(range(len(text) - window + 1))


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    docs = read_parquet_records(small_dir, "documents")
    results = brute_force([doc["text"] for doc in docs], 400)
    expected = []
    for doc in docs:
        (spans, kept_bytes), n_bytes = results[doc["text"]], len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert to_sorted_tuples(queries.repeated_passages(spark, small_dir)) == sorted(
        expected
    )


def test_boundary_periodic_and_frequent_passages_match_brute_force(spark):
    def random_ascii_text(seed: int, length: int) -> str:
        return "".join(random.Random(seed).choices("abcdefgh ", k=length))

    texts = [
        f"{delimiter}{random_ascii_text(n, n)}{delimiter}"
        for n in (399, 400, 401)
        for delimiter in "XY"
    ]
    texts += ["z" * 400, "y" * 401, "ab" * 40_000, prose(1, 90) + "X" + prose(1, 90)]
    # The last characters of these two texts share their first UTF-8 byte.
    texts += [random_ascii_text(2, 399) + "é", random_ascii_text(2, 399) + "è"]
    shared_passage = random_ascii_text(3, 700)
    texts += [
        prose(i, 30) + shared_passage[i : 400 + 3 * i] + prose(-i - 500, 30)
        for i in range(60)
    ]
    texts += [
        shared_passage[:i] + "#" + shared_passage[i + 1 :] for i in range(0, 700, 23)
    ]
    assert_matches_brute_force(
        spark, [*edge_case_rows(), *enumerate(texts)], 400, anchor_pieces=8
    )


def test_short_windows_over_binary_alphabet_match_brute_force(spark, as_if_huge):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices("ab", k=rng.randint(0, 120)))) for i in range(40)]
    assert_matches_brute_force(spark, rows, 14)


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(make_df(spark, [])).collect() == []
