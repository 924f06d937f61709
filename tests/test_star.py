"""Test the star schema's stable player surrogate keys and pre-publish integrity checks."""

import pytest

from squadlake import schemas
from squadlake.incremental import star
from squadlake.sources import catalog
from tests.support.builders import (
    day,
    create_df,
    make_snapshot_row,
    create_snapshots_df,
)
from tests.support.comparing import to_sorted_tuples
from tests.support.files import get_data_file_mtimes

TEAMS = [
    {"team_id": 1, "team_name": "Rovers"},
    {"team_id": 3, "team_name": "Never fetched"},
]


@pytest.fixture
def publish(spark, tmp_path):
    database = catalog.create_scratch_database(spark, "star")

    def _publish(rows: list[dict], teams: list[dict] = TEAMS) -> star.StarSchema:
        teams_df = create_df(spark, teams, schemas.TEAMS)
        return star.publish_star_schema(
            create_snapshots_df(spark, rows), teams_df, str(tmp_path), database
        )

    return _publish


def test_surrogate_keys_are_stable_even_for_absent_players(spark, publish, at_any_size):
    publish([make_snapshot_row(1, 50), make_snapshot_row(2, 70)])
    updated_row = make_snapshot_row(3, 70, 1, name="Anew", nationality=None)
    players_df = spark.table(
        publish([updated_row, make_snapshot_row(4, 10, 1)]).players
    )
    assert to_sorted_tuples(
        players_df, "player_key", "player_id", "name", "nationality"
    ) == [
        (1, 50, "Player 50", "Norland"),
        (2, 70, "Anew", None),
        (3, 10, "Player 10", "Norland"),
    ]


def test_dimensions_are_complete_and_facts_exclude_dimension_attributes(spark, publish):
    same_day_rows = [make_snapshot_row(1, 10, 0.5, goals=3), make_snapshot_row(2, 10)]
    tables = publish([*same_day_rows, make_snapshot_row(3, 10, 3, team_id=2)])
    facts_df = spark.table(tables.facts)
    assert to_sorted_tuples(facts_df, "team_id", "performance_score") == [
        (1, 3),
        (2, 0),
    ]
    assert not {"player_id", "name", "nationality", "team_name", "season"} & set(
        facts_df.columns
    )
    assert to_sorted_tuples(spark.table(tables.teams), "team_id") == [(1,), (2,), (3,)]
    expected_dates = [(day(offset).date(),) for offset in range(4)]
    assert (
        to_sorted_tuples(spark.table(tables.dates), "snapshot_date") == expected_dates
    )


def test_duplicate_dimension_keys_abort_publish_without_changes(
    spark, tmp_path, publish
):
    tables = publish([make_snapshot_row(1, 10)])
    mtimes_before = get_data_file_mtimes(tmp_path)
    with pytest.raises(star.IntegrityError, match=star.TEAMS):
        publish([make_snapshot_row(2, 11)], teams=TEAMS * 2)
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert to_sorted_tuples(
        star.labelled_facts(spark, tables), "player_id", "team_name"
    ) == [(10, "Rovers")]
