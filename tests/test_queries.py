"""Compare each query's output with its reference SQL."""

import json
import sys
from collections import Counter
from importlib.resources import files

import pytest

from squadlake import schemas
from squadlake.cli import discover_queries
from squadlake.expected import load_expected_sql
from squadlake.sources import datasets
from tests.support.comparing import assert_matches_sql, to_sorted_tuples

QUERIES = discover_queries()
# Queries whose reference SQL is named differently: (SQL name, any column it cannot reproduce).
PARTIAL_SQL_CHECKS = {
    "bi_star_schema": ("labelled_facts",),
    "silver_build": ("silver_players", "processed_at"),
    "stamp_provenance": ("payload_stamps", "document"),
}


def get_query_module(name: str):
    return sys.modules[QUERIES[name].__module__]


def has_reference_sql(name: str) -> bool:
    sql_path = files(get_query_module(name).__package__) / "sql" / f"{name}.sql"
    return name in PARTIAL_SQL_CHECKS or sql_path.is_file()


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    sql_name, *excluded_columns = PARTIAL_SQL_CHECKS.get(name, [name])
    result_df = QUERIES[name](spark, data_dir)
    result_df = result_df.select(
        *(column for column in result_df.columns if column not in excluded_columns)
    )
    assert_matches_sql(
        result_df, load_expected_sql(get_query_module(name), sql_name), data_dir
    )


QUERIES_WITH_SQL = [name for name in QUERIES if has_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_hot_keys(
    spark, odd_dir, as_if_huge, name
):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).count() == (
            name == "approx_distinct_players"
        )


def test_archived_documents_preserve_full_payload(spark, data_dir):
    bodies = dict(
        to_sorted_tuples(datasets.api_responses(spark, data_dir), "request_id", "body")
    )
    archived_df = QUERIES["stamp_provenance"](spark, data_dir)
    for request_id, was_stamped, raw_json in to_sorted_tuples(
        archived_df, "request_id", "was_stamped", "document"
    ):
        document = json.loads(raw_json)
        if not was_stamped:
            del document["_ingestion_metadata"]
        assert document == json.loads(bodies[request_id])


def test_silver_preview_returns_five_unmodified_rows(spark, data_dir):
    source_rows = to_sorted_tuples(
        datasets.player_snapshots(spark, data_dir), *schemas.SILVER.names
    )
    preview_rows = to_sorted_tuples(QUERIES["silver_preview"](spark, data_dir))
    assert len(preview_rows) == 5 and Counter(preview_rows) <= Counter(source_rows)
