from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from squadlake.llm.arrays import slice_by_size, split_words, rebatch_by_key
from tests.llm.support import words_of


@given(st.lists(st.none() | st.text("aZ9 _\x00\x7fÉ😀@`{/:", max_size=12), min_size=1))
def test_split_words_matches_regex_tokenizer(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    assert [decoded[start:stop] for start, stop in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )


def test_slice_by_size_does_not_split_texts():
    texts = [b"x" * length for length in (0, 900, 10, 5000, 0, 300, 300)]
    slices = [chunk.to_pylist() for chunk in slice_by_size(pa.array(texts), 1000)]
    assert sum(slices, []) == texts
    assert (
        all(sum(map(len, chunk[:-1])) <= 1000 for chunk in slices) and len(slices) > 1
    )


@given(st.lists(st.integers(-3, 6)), st.integers(1, 5), st.integers(1, 5))
def test_rebatch_by_key_keeps_each_key_in_one_table(keys, batch_size, target_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    tables = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_rows)
    ]
    assert sum(tables, []) == sorted(keys)
    assert all(previous[-1] < current[0] for previous, current in pairwise(tables))
    assert all(table.index(table[-1]) < target_rows for table in tables)
