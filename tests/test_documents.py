"""Tests for document parsing, validation, metadata and flattening. Malformed inputs are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from squadlake.functions import documents
from squadlake.operators import members
from squadlake.operators.parsing import repartition_for_parsing, with_document
from squadlake.plans import ingestion, silver
from squadlake.quality import structure
from tests.support.builders import (
    day,
    make_document,
    create_df,
    make_group,
    make_member,
)
from tests.support.comparing import records, to_sorted_tuples


def parse_payloads(spark, *payloads):
    texts = [text if isinstance(text, str) else json.dumps(text) for text in payloads]
    return with_document(
        create_df(spark, enumerate(texts), "number int, content string"), "content"
    )


def test_parser_requires_exactly_one_strict_json_value(spark):
    valid_texts = ["{}", ' \r\n{"a": [1]}\t', "[1]", "null", '"x"', "1.5"]
    invalid_texts = ["", " ", "{} x", "{}{}", "{},{}", "{}]", "{}, 1]", '{"a": 1']
    invalid_texts += ['{"a": 1,}', "{'a': 1}", "{a: 1}"]
    invalid_texts += [
        '{"a": NaN}',
        '{"a": 01}',
        "{/**/}",
        '{"a": "\t"}',
        '{"a": "\\x"}',
        "\ufeff{}",
    ]
    valid_df = parse_payloads(spark, *valid_texts, *invalid_texts).where(
        F.isnotnull("document")
    )
    assert {text for (text,) in to_sorted_tuples(valid_df, "content")} == set(
        valid_texts
    )


def test_parser_matches_python_json_on_fuzzed_input(spark):
    def is_json(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    rng = Random(7)
    valid_json = r'{"first": [1, -2.5e3, true, null], "other": {"inner": "é\n\u00e9"}}'
    mutation_chars = [*'{}[],:"\\-+.e0 \t\n\f\x00\xa0/', ""]
    texts = set()
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        suffix = valid_json[start + rng.choice([0, 1, 2, len(valid_json)]) :]
        texts.add(valid_json[:start] + rng.choice(mutation_chars) + suffix)
    valid_df = parse_payloads(spark, *texts).where(F.isnotnull("document"))
    assert {text for (text,) in to_sorted_tuples(valid_df, "content")} == set(
        filter(is_json, texts)
    )


def test_shape_report_validates_only_first_group(spark):
    cases = [
        (make_document(make_group(make_member(), None), make_group(5)), None, 2, 2, 3),
        (
            make_document(
                {"type": "Staff"}, {"members": None}, 7, make_group(make_member())
            ),
            None,
            4,
            0,
            1,
        ),
        (
            make_document({"members": None}, make_group(make_member())),
            "bad_members",
            None,
            None,
            1,
        ),
        (make_document({"members": "[]"}), "bad_members", None, None, 0),
        (
            make_document(None, make_group(make_member())),
            "bad_first_group",
            None,
            None,
            1,
        ),
        (make_document(), "no_groups", None, None, 0),
        ({"response": {"list": {"squad": None}}}, "no_groups", None, None, 0),
        ({"response": {"list": {"Squad": [{}]}}}, "missing_path", None, None, 0),
        ({"response": None}, "missing_path", None, None, 0),
        ([make_document(make_group())], "missing_path", None, None, 0),
        ("<html>", "malformed_json", None, None, 0),
    ]
    report_df = ingestion.build_shape_report(
        parse_payloads(spark, *(case[0] for case in cases))
    )
    actual = to_sorted_tuples(
        report_df, "number", "reason", "n_groups", "n_first_members", "n_members"
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_add_ingestion_metadata_preserves_payload_and_existing_metadata(spark):
    payloads = [
        {},
        {"name": "Zoë 😀", "none": None, "id": 2**62 + 1, "deep": [{"line": "a\nb"}]},
        {"_ingestion_metadata": None},
        {"_ingestion_metadata": {"team_id": 1}},
    ]
    texts = [
        json.dumps(payload, indent=indent)
        for payload in payloads
        for indent in (None, 2)
    ]
    metadata_col = documents.build_ingestion_metadata(
        F.lit(day(0)), F.lit("here"), F.lit(9)
    )
    text_col = documents.add_ingestion_metadata(
        F.col("content"),
        documents.has_ingestion_metadata(F.col("document")),
        metadata_col,
    )
    expected_metadata = {
        "ingested_at": "2024-08-01T00:00:00Z",
        "source": "here",
        "team_id": 9,
    }
    for row in records(
        parse_payloads(spark, *texts).select("content", text_col.alias("text"))
    ):
        payload = json.loads(row["content"])
        assert json.loads(row["text"]) == {
            "_ingestion_metadata": expected_metadata,
            **payload,
        }
        assert "\n" not in row["text"] and "\\u" not in row["text"]


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        ([{"id": None}, {"id": "abc"}, {"id": 2**63, "name": None}], "no_id"),
        ([{"name": None}], "no_name"),
        ([{"stats": None}, {"stats": [1]}], "no_stats"),
        (
            [{"goals": -1}, {"goals": None}, {"goals": 2**31}, {"stats": {}}],
            "bad_goals",
        ),
        ([{"appearances": -1}, {"appearances": False}], "bad_appearances"),
    ],
)
def test_silver_quarantines_invalid_members(spark, changes, reason):
    docs_df = parse_payloads(
        spark,
        make_document(make_group(*(make_member(**overrides) for overrides in changes))),
    )
    assert silver.silver_rows(docs_df).isEmpty()
    assert to_sorted_tuples(silver.get_quarantined_rows(docs_df), "reason") == [
        (reason,)
    ] * len(changes)


def test_silver_accepts_valid_edge_case_members(spark):
    edge_case_members = [
        make_member(2**40, name="", age="n/a", assists=None, transfer_value=None),
        make_member(1, age=-1, assists=-6, goals="7", transfer_value=-1),
        make_member(1, goals=12.7, transfer_value="n/a"),
    ]
    valid_df = members.extract_valid_members(
        parse_payloads(
            spark, make_document(make_group("stray", *edge_case_members, type=None))
        )
    )
    columns = ("player_id", "name", "age", "goals", "assists", "transfer_value_eur")
    assert to_sorted_tuples(valid_df, "member_index", *columns) == [
        (1, 2**40, "", None, 4, None, 0.0),
        (2, 1, "Player 1", -1, 7, -6, -1.0),
        (3, 1, "Player 1", 25, 12, 2, 0.0),
    ]


def test_profiles_deeply_nested_json_paths(spark):
    nested = "leaf"
    for _ in range(12):
        nested = {"k": [nested, None]}
    texts = [json.dumps(nested), json.dumps(nested), '{"k": []}', "[1]"]
    files_df = create_df(spark, enumerate(texts), "file_id long, content string")
    actual = to_sorted_tuples(structure.profile_json_paths(files_df))
    assert ("k", "array", 3, 3) in actual
    assert (".".join(["k[]"] * 12), "string", 2, 2) in actual
    assert sum(n_values for _, _, n_values, _ in actual) == 2 * 12 * 3 + 1


def test_repartitions_only_underpartitioned_input(spark, tmp_path):
    def is_repartitioned(n_rows: int, n_files: int) -> bool:
        path = str(tmp_path / f"{n_rows}_{n_files}")
        spark.range(n_rows, numPartitions=n_files).write.parquet(path)
        df = spark.read.parquet(path)
        return repartition_for_parsing(df) is not df

    cores = spark.sparkContext.defaultParallelism
    assert is_repartitioned(5000, 1) == (cores > 2)
    assert not is_repartitioned(5000, cores) and not is_repartitioned(50, 1)
