"""Tests that incremental merges are idempotent and independent of batch order."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from squadlake import schemas, session
from squadlake.incremental import bronze, gold, silver
from squadlake.operators.snapshots import newest_per_player
from squadlake.plans.gold import to_gold
from squadlake.sources.keyed import KeyedTable
from squadlake.workspace import pin
from tests.support.builders import day, make_snapshot_row, create_snapshots_df
from tests.support.comparing import assert_same_rows, to_sorted_tuples
from tests.support.files import get_data_file_mtimes

BATCHES = [
    [
        make_snapshot_row(1, 10, 5),
        make_snapshot_row(2, 11, 5),
        make_snapshot_row(3, 20, 5, team_id=2),
    ],
    [
        make_snapshot_row(4, 10, 9, assists=None),
        make_snapshot_row(4, 10, 9, assists=None),
    ],
    [make_snapshot_row(5, 10, 1, goals=9), make_snapshot_row(6, 12, 9)],
]
BATCH_ORDERS = [(0, 1, 2, 2), (2, 1, 0, 1)]


@pytest.fixture
def table(tmp_path) -> KeyedTable:
    return KeyedTable(str(tmp_path))


@pytest.mark.parametrize("order", BATCH_ORDERS)
def test_upsert_keeps_latest_row_and_earliest_timestamp(spark, table, order):
    for batch_index in order:
        silver.upsert_players(table, create_snapshots_df(spark, BATCHES[batch_index]))
    assert to_sorted_tuples(
        table.read(spark), "player_id", "row_id", "assists", "first_processed_at"
    ) == [
        (10, 4, None, day(1)),
        (11, 2, 0, day(5)),
        (12, 6, 0, day(9)),
        (20, 3, 0, day(5)),
    ]


@pytest.mark.parametrize("order", BATCH_ORDERS)
def test_newer_snapshot_replaces_squad_when_split_across_batches(spark, table, order):
    for batch_index in order:
        silver.replace_squads(table, create_snapshots_df(spark, BATCHES[batch_index]))
    assert to_sorted_tuples(table.read(spark), "team_id", "row_id") == [
        (1, 4),
        (1, 6),
        (2, 3),
    ]


def test_backfill_writes_only_to_affected_month_partitions(spark, tmp_path):
    august, september, late = (
        make_snapshot_row(n, 1, offset) for n, offset in enumerate([0, 40, 41])
    )
    silver.append_to_history(
        create_snapshots_df(spark, [august, september, august]), str(tmp_path)
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    batch_df = create_snapshots_df(spark, [august, september, late, late])
    assert silver.append_to_history(batch_df, str(tmp_path)).n_written == 1
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    assert {
        file.parent.name for file in mtimes_after.keys() - mtimes_before.keys()
    } == {"month_start=2024-09-01"}

    replay = silver.append_to_history(batch_df, str(tmp_path))
    assert (replay.n_written, replay.rows.count(), get_data_file_mtimes(tmp_path)) == (
        0,
        3,
        mtimes_after,
    )


def test_backfill_deduplicates_edge_case_rows_by_id(spark, tmp_path, at_any_size):
    def append_rows(*rows):
        batch_df = create_snapshots_df(spark, rows).withColumn("_file", F.lit("own"))
        return silver.append_to_history(batch_df, str(tmp_path / "history"))

    # Synthetic edge cases: IDs duplicated across two months, null IDs, and a null timestamp.
    cross_month_rows = [
        make_snapshot_row(row_id, 1, offset)
        for row_id in (1, None)
        for offset in (0, 40)
    ]
    null_ts_row = make_snapshot_row(2, 2, processed_at=None, name=None)
    assert append_rows().n_written == 0
    assert (
        append_rows(
            *cross_month_rows,
            null_ts_row,
            null_ts_row,
            *[make_snapshot_row(-3, 3, 40)] * 30,
        ).n_written
        == 4
    )
    assert append_rows().n_written == 0

    result = append_rows(
        make_snapshot_row(1, 1, 40),
        make_snapshot_row(4, 4, 1),
        make_snapshot_row(None, 5, 2),
    )
    assert to_sorted_tuples(result.rows, "row_id", "name", "processed_at", "_file") == [
        (None, "Player 1", day(0), "own"),
        (None, "Player 5", day(2), "own"),
        (-3, "Player 3", day(40), "own"),
        (1, "Player 1", day(0), "own"),
        (2, None, None, "own"),
        (4, "Player 4", day(1), "own"),
    ]


def test_backfill_splits_only_large_partitions_into_multiple_files(spark, tmp_path):
    processed_at = F.when(F.col("id") % 100 == 0, day(0)).otherwise(day(40))
    batch_df = spark.range(40_000).select(
        F.col("id").alias("row_id"), processed_at.alias("processed_at")
    )
    with session.overridden(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        assert silver.append_to_history(batch_df, str(tmp_path)).n_written == 40_000
    n_files = Counter(file.parent.name for file in get_data_file_mtimes(tmp_path))
    assert n_files == {"month_start=2024-08-01": 1, "month_start=2024-09-01": 4}


def test_gold_refresh_matches_full_rebuild_and_diff_reports_changes(spark, table):
    first_batch = [
        make_snapshot_row(n, n, goals=goals) for n, goals in enumerate([9, 5, 3, 1])
    ]
    second_batch = [
        make_snapshot_row(10, 4, 1, goals=4),
        make_snapshot_row(11, 3, 1, goals=1, assists=None),
        make_snapshot_row(12, 1, 1, goals=5, name="Renamed"),
        make_snapshot_row(13, 0, -1, goals=0),
    ]
    previous_df = pin(gold.refresh(table, create_snapshots_df(spark, first_batch)))
    current_df = gold.refresh(table, create_snapshots_df(spark, second_batch))
    rebuilt_df = to_gold(
        newest_per_player(create_snapshots_df(spark, first_batch + second_batch))
    )
    assert_same_rows(
        current_df.select(*schemas.GOLD.names), to_sorted_tuples(rebuilt_df)
    )
    assert to_sorted_tuples(gold.diff_versions(previous_df, current_df)) == [
        (2, "rerank", 3, 3, 3, 4),
        (3, "update", 1, 4, None, 5),
        (4, "insert", None, None, 4, 3),
    ]


def test_bronze_history_is_append_only_and_loads_each_file_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    history_dir = tmp_path / "bronze"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_bytes(b"{}\r\n")
    (landing_dir / "empty.json").touch()
    bronze.append_new_files(spark, str(landing_dir), str(history_dir), run_number=1)
    mtimes_before = get_data_file_mtimes(history_dir)
    (landing_dir / "a.json").write_text("changed since")
    (landing_dir / "b.json").write_text("é")
    bronze.append_new_files(spark, str(landing_dir), str(history_dir), run_number=2)
    replay = bronze.append_new_files(
        spark, str(landing_dir), str(history_dir), run_number=3
    )
    assert (
        replay.n_written == 0
        and mtimes_before.items() < get_data_file_mtimes(history_dir).items()
    )
    assert to_sorted_tuples(replay.rows, "source_file", "run_number", "raw_text") == [
        ("a.json", 1, "{}\r\n"),
        ("b.json", 2, "é"),
        ("empty.json", 1, ""),
    ]


@pytest.mark.parametrize(
    "merge", [silver.upsert_players, silver.replace_squads, gold.refresh]
)
def test_small_batch_rewrites_one_bucket_and_replay_is_noop(
    spark, table, tmp_path, merge
):
    merge(
        table,
        create_snapshots_df(
            spark, [make_snapshot_row(n, n, team_id=n, goals=n % 5) for n in range(99)]
        ),
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    batch_df = create_snapshots_df(
        spark, [make_snapshot_row(100, 7, 1, team_id=7, goals=4)]
    )
    assert to_sorted_tuples(merge(table, batch_df).where("player_id = 7"), "goals") == [
        (4,)
    ]
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert len({file.parent for file in mtimes_before}) == table.n_buckets
    assert (
        len({file.parent for file, _ in mtimes_before.items() ^ mtimes_after.items()})
        == 1
    )
    assert (
        merge(table, batch_df).count() == 99
        and get_data_file_mtimes(tmp_path) == mtimes_after
    )


def test_failed_update_leaves_table_unchanged(spark, table):
    assert table.read(spark) is None
    table.update(spark.range(4).withColumn("note", F.lit("sound")), "id")
    failing_expr = F.when(F.col("id") < 8, "new").otherwise(
        F.raise_error("Made-up failure")
    )
    with pytest.raises(PySparkException):
        table.update(
            spark.range(9).withColumn("note", failing_expr), "id", compared=["id"]
        )
    assert to_sorted_tuples(table.read(spark)) == [(n, "sound") for n in range(4)]
    assert to_sorted_tuples(
        table.update(table.read(spark).where("id > 2"), "id"), "id"
    ) == [(3,)]
    with pytest.raises(ValueError, match="buckets"):
        KeyedTable(table.path, n_buckets=3).read(spark)


def test_merge_writes_one_file_per_bucket(spark, table, tmp_path):
    batch_df = create_snapshots_df(
        spark, [make_snapshot_row(n, n) for n in range(400)]
    ).repartition(2)
    with session.overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        silver.upsert_players(table, batch_df)
    assert len(get_data_file_mtimes(tmp_path)) == table.n_buckets
