import pytest
from hypothesis import given
from hypothesis import strategies as st

from squadlake.llm import queries
from squadlake.llm.licence_templates import NOTICES, LicenceTemplate
from squadlake.llm.licences import NAME_MATCH_SCORE, with_licences
from squadlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    with_passthrough_columns,
    collect_and_check_passthrough,
    make_df,
    edge_case_rows,
    prose,
    read_parquet_records,
    words_of,
)
from tests.support.comparing import records, to_sorted_tuples

TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=9)


def scan_licences(spark, texts: list[str], **kwargs) -> list[dict]:
    docs_df = make_df(spark, [(i, text, "code") for i, text in enumerate(texts)])
    return sorted(
        records(with_licences(docs_df, **kwargs)), key=lambda row: row["doc_id"]
    )


def get_notices(row: dict) -> list[dict]:
    return [
        finding
        for finding in row["licences"]
        if finding["stop"] - finding["start"] > 10
    ]


@given(
    st.lists(TOKENS, min_size=1, max_size=4), st.lists(st.integers(0, 3), max_size=20)
)
def test_matching_statistics_returns_longest_matching_suffixes(sequences, text):
    def find_end_positions(pattern: list[int]) -> set[tuple[int, int]]:
        return {
            (seq_id, stop)
            for seq_id, sequence in enumerate(sequences)
            for stop in range(len(pattern), len(sequence) + 1)
            if sequence[stop - len(pattern) : stop] == pattern
        }

    automaton = SuffixAutomaton(sequences)
    for stop, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            n for n in range(stop + 1) if find_end_positions(text[stop - n : stop])
        )
        assert not length or set(automaton.ends[state]) == find_end_positions(
            text[stop - length : stop]
        )
        full_matches = {
            seq_id
            for seq_id in automaton.wholes[state]
            if len(sequences[seq_id]) <= length
        }
        assert full_matches == {
            seq_id
            for seq_id, seq in enumerate(sequences)
            if text[:stop][-len(seq) :] == seq
        }


def test_licence_findings_reports_all_base_name_occurrences(spark, sample_dir):
    labels_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    expected = []
    for doc in read_parquet_records(sample_dir, "documents"):
        words = words_of(doc["text"])
        matches = {
            start: label
            for start in range(len(words))
            for length in (2, 3)
            if (label := labels_by_name.get(" ".join(words[start : start + length])))
        }
        first_start = min(matches, default=None)
        last_start = max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (doc["doc_id"], len(words), len(matches), first_start, last_start, labels)
        )
    actual = to_sorted_tuples(queries.licence_findings(spark, sample_dir))
    assert [row[:6] for row in actual] == sorted(expected) and any(
        row[2] for row in actual
    )
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) for row in actual
    )


def test_matches_full_notices_and_distinguishes_similar_licences(spark):
    rows = scan_licences(
        spark, [f"{prose(1, 50)} {text} {prose(2, 50)}" for text in NOTICES.values()]
    )
    for (label, text), row in zip(NOTICES.items(), rows):
        actual = [
            (notice["label"], notice["start"], notice["stop"], notice["score"])
            for notice in get_notices(row)
        ]
        assert actual == [(label, 50, 50 + len(words_of(text)), 1.0)]


def test_match_chaining_tolerates_edits_but_not_reordering_or_large_gaps(spark):
    words = words_of(NOTICES["mit"])
    edited_words = [
        "zorp" if position % 11 == 5 else word for position, word in enumerate(words)
    ]
    chunks = [" ".join(words[start : start + 12]) for start in range(0, len(words), 12)]
    texts = [
        "\n * ".join(edited_words),
        " ".join(words * 2),
        " ".join(chunks[::-1]),
        (" zorp" * 40 + " ").join(chunks),
    ]
    edited_row, repeated_row, reversed_row, gapped_row = scan_licences(spark, texts)
    assert edited_row["labels"] == ["mit"] and 0.85 < edited_row["score"] < 1
    assert [finding["start"] for finding in repeated_row["licences"]] == [0, len(words)]
    assert reversed_row["licences"] == gapped_row["licences"] == []


def test_name_matches_can_overlap_but_do_not_span_documents(spark):
    templates = [LicenceTemplate("echo", "ko ko", is_name=True)]
    rows = scan_licences(spark, ["KO-ko_ko", "ko", "ko koko"], templates=templates)
    assert [[finding["start"] for finding in row["licences"]] for row in rows] == [
        [0, 1],
        [],
        [],
    ]
    with pytest.raises(ValueError):
        scan_licences(spark, [], templates=[LicenceTemplate("short", "ko")])


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows() + [(1, prose(1, 300_000) + " MIT\nLicense", None)]
    actual = collect_and_check_passthrough(
        with_licences(with_passthrough_columns(make_df(spark, rows)))
    )
    assert [row["n_words"] for row in actual] == [
        len(words_of(text)) for _, text, _ in rows
    ]
    assert [(row["labels"], row["score"]) for row in actual] == [([], 0)] * 11 + [
        (["mit"], NAME_MATCH_SCORE)
    ]
    assert with_licences(make_df(spark, [])).collect() == []
