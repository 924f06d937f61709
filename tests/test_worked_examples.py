"""Tests reports on small inputs against hand-calculated results. Day 0 is 1 August 2024."""

from datetime import date

import pytest

from squadlake import schemas
from squadlake.analytics import careers, squads, standings
from squadlake.monitoring import arrivals, health
from tests.support.builders import (
    day,
    create_df,
    make_snapshot_row,
    create_snapshots_df,
)
from tests.support.comparing import to_sorted_tuples

TEAMS = [(1, "Rovers", "North"), (2, "United", "North"), (3, "Idle", "North")]


def call_log(spark, *calls):
    """Build a call log DataFrame from (request_id, team_id, day_offset, succeeded) tuples."""
    rows = [
        dict(
            request_id=request_id,
            team_id=team_id,
            requested_at=day(day_offset),
            status_code=200,
            body="{}" * succeeded,
        )
        for request_id, team_id, day_offset, succeeded in calls
    ]
    return create_df(spark, rows, schemas.CALL_LOG)


def test_ranks_are_forward_filled_for_months_without_rows(spark):
    rows = [make_snapshot_row(1, 1, 0, goals=2), make_snapshot_row(2, 2, 1, goals=1)]
    rows += [
        make_snapshot_row(3, 2, 70, goals=5),
        make_snapshot_row(4, 3, 70, assists=None),
    ]
    august, september, october = (date(2024, month, 1) for month in (8, 9, 10))
    assert to_sorted_tuples(
        standings.compute_month_end_ranks(create_snapshots_df(spark, rows))
    ) == [
        (august, 1, 2, 1, None),
        (august, 2, 1, 2, None),
        (september, 1, 2, 1, 0),
        (september, 2, 1, 2, 0),
        (october, 1, 2, 2, -1),
        (october, 2, 5, 1, 1),
        (october, 3, None, 3, None),
    ]


@pytest.mark.parametrize("n_copies", [1, 5])
def test_edge_case_ranks_are_unaffected_by_duplicates(spark, at_any_size, n_copies):
    # Synthetic edge cases: timestamp and ID ties, null keys, and a score that overflows.
    rows = [
        make_snapshot_row(1, 1, 0, goals=9),
        make_snapshot_row(2, 1, 0, goals=3),
        make_snapshot_row(2, 1, 0, goals=4),
        make_snapshot_row(None, 1, 0, goals=8),
        make_snapshot_row(3, None, 1, goals=2),
        make_snapshot_row(4, None, 40, goals=6),
        make_snapshot_row(5, 2, processed_at=None, goals=7),
        make_snapshot_row(6, 3, 40, goals=2**31 - 1, assists=1),
    ]
    august = date(2024, 8, 1)
    september = date(2024, 9, 1)
    assert to_sorted_tuples(
        standings.compute_month_end_ranks(create_snapshots_df(spark, rows * n_copies))
    ) == [
        (august, None, 2, 2, None),
        (august, 1, 4, 1, None),
        (september, None, 6, 1, 1),
        (september, 1, 4, 2, -1),
        (september, 3, None, 3, None),
    ]


@pytest.mark.parametrize("rows", [[], [make_snapshot_row(1, 1, processed_at=None)]])
def test_history_without_timestamps_has_no_ranks(spark, rows):
    assert (
        to_sorted_tuples(
            standings.compute_month_end_ranks(create_snapshots_df(spark, rows))
        )
        == []
    )


def test_player_missing_from_one_snapshot_produces_left_and_joined_events(spark):
    player_days = [(1, 0), (2, 0), (1, 7), (1, 7), (1, 14), (2, 14)]
    rows = [
        make_snapshot_row(row_id, player_id, day_offset)
        for row_id, (player_id, day_offset) in enumerate(player_days)
    ]
    assert to_sorted_tuples(
        squads.detect_squad_changes(create_snapshots_df(spark, rows))
    ) == [
        (1, day(7), 2, "left", day(0)),
        (1, day(14), 2, "joined", day(7)),
    ]


def test_team_summary_uses_latest_squad_snapshot(spark):
    rows = [
        make_snapshot_row(1, 9, 0, goals=50),
        make_snapshot_row(2, 1, 7, goals=9),
        make_snapshot_row(3, 1, 7, goals=1, age=20),
        make_snapshot_row(4, 2, 7, goals=4, assists=None, age=None),
        make_snapshot_row(5, 3, 0, team_id=2, transfer_value_eur=9e7),
        make_snapshot_row(6, 4, 0, team_id=99),
    ]
    assert to_sorted_tuples(
        squads.summarise_teams(
            create_snapshots_df(spark, rows), create_df(spark, TEAMS, schemas.TEAMS)
        )
    ) == [
        (1, "Rovers", "North", 2, 5, 0, 4e7, 20.0, 1, 2),
        (2, "United", "North", 1, 0, 0, 9e7, 25.0, 3, 1),
        (3, "Idle", "North", 0, None, None, None, None, None, 3),
    ]


def test_increments_reset_each_season_and_flag_corrections(spark):
    rows = [
        make_snapshot_row(day_offset, 1, day_offset, goals=goals)
        for day_offset, goals in [(0, 3), (7, 3), (14, 2), (340, 1)]
    ]
    assert to_sorted_tuples(
        careers.compute_stat_increments(create_snapshots_df(spark, rows))
    ) == [
        (1, day(0), 2024, None, 3, 0, 10, False),
        (1, day(14), 2024, day(7), -1, 0, 0, True),
        (1, day(340), 2025, None, 1, 0, 10, False),
    ]


def test_transfer_counts_for_both_teams_at_new_valuation(spark):
    team_history = [(0, 1, 1e6), (7, 2, 5e6), (14, 3, -1.0)]
    rows = [
        make_snapshot_row(
            day_offset, 1, day_offset, team_id=team_id, transfer_value_eur=value
        )
        for day_offset, team_id, value in team_history
    ]
    assert to_sorted_tuples(
        careers.compute_transfer_balance(create_snapshots_df(spark, rows))
    ) == [
        (1, 2024, 0, 1, 0.0, 5e6, -5e6),
        (2, 2024, 1, 1, 5e6, 0.0, 5e6),
        (3, 2024, 1, 0, 0.0, 0.0, 0.0),
    ]


def test_outage_ends_only_on_successful_call(spark):
    failures = [
        (1, 1, 0, False),
        (2, 1, 90, False),
        (2, 1, 90, False),
        (4, 1, 92, False),
    ]
    assert to_sorted_tuples(
        health.find_outages(call_log(spark, *failures, (3, 1, 91, True)))
    ) == [
        (1, 1, day(0), day(90), 2, day(91)),
        (4, 1, day(92), day(92), 1, None),
    ]


def test_team_is_stale_after_more_than_180_days(spark):
    call_log_df = call_log(
        spark, (1, 1, 20, True), (2, 2, 19, True), (3, 2, 19, False), (4, 2, 200, False)
    )
    assert to_sorted_tuples(
        health.find_stale_teams(call_log_df, create_df(spark, TEAMS, schemas.TEAMS))
    ) == [
        (2, "United", day(19), day(200), 1),
        (3, "Idle", None, None, 0),
    ]


def test_load_delays_round_up_to_whole_hours(spark):
    rows = [
        make_snapshot_row(n, n, loaded_at=day(delay_days))
        for n, delay_days in enumerate([0, 1, 1.01, 10])
    ]
    actual = to_sorted_tuples(
        arrivals.get_monthly_load_delays(create_snapshots_df(spark, rows))
    )
    assert actual == [(date(2024, 8, 1), 4, 2, 24, 240, 240, 240)]


def test_reloaded_snapshots_count_players_duplicated_in_gold(spark):
    loads = [(1, 0), (1, 2), (2, 0), (2, 0), (3, 2)]
    rows = [
        make_snapshot_row(row_id, player_id, loaded_at=day(day_offset))
        for row_id, (player_id, day_offset) in enumerate(loads)
    ]
    actual = to_sorted_tuples(
        arrivals.find_reloaded_snapshots(
            create_snapshots_df(spark, [*rows, make_snapshot_row(9, 1, 7)])
        )
    )
    assert actual == [(1, day(0), day(0), day(2), 3, 2)]
