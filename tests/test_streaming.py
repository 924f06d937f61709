"""Tests that streaming jobs produce correct output after each batch, across restarts and replays."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from squadlake import schemas
from squadlake.sources.keyed import KeyedTable
from squadlake.sources.landing import stream_files
from squadlake.sources.tables import read_table
from squadlake.streaming import fetch_windows, layers, tier_changes
from squadlake.streaming.runner import Schedule, stream_table
from tests.support.builders import (
    day,
    make_document,
    create_df,
    make_group,
    make_member,
    make_snapshot_row,
    create_snapshots_df,
)
from tests.support.comparing import to_sorted_tuples
from tests.support.data_folders import generate_edge_case_tables


class RowStreamHarness:
    """Manages the source directory and checkpoint for a streaming job under test."""

    def __init__(self, spark, root: Path, schema):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.schedule = Schedule(str(root / "progress"))

    def deliver(self, rows, job, *sinks) -> None:
        """Append rows to the source, restart the job and wait for it to process all input."""
        create_df(self.spark, rows, self.schema).write.save(
            str(self.root / "feed"), mode="append"
        )
        stream_df = stream_table(self.spark, str(self.root / "feed"), self.schema)
        job(stream_df, *sinks, self.schedule).awaitTermination()

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after the batch was written."""
        commits_dir = self.root / "progress" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class BronzeStreamHarness(RowStreamHarness):
    """Runs the Bronze ingestion job against a landing directory."""

    def land(self, files: dict[str, str]) -> list[str]:
        """Write and ingest the files, then return the source file name of every Bronze row."""
        landing_dir = self.root / "landing"
        bronze_path = str(self.root / "bronze")
        for name, content in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_text(content)
        stream_df = stream_files(self.spark, str(landing_dir))
        layers.append_bronze(stream_df, bronze_path, self.schedule).awaitTermination()
        return [
            name
            for (name,) in to_sorted_tuples(
                read_table(self.spark, bronze_path), "source_file"
            )
        ]


@pytest.fixture
def watched(spark, tmp_path) -> BronzeStreamHarness:
    return BronzeStreamHarness(spark, tmp_path, schema=None)


@pytest.fixture
def silver_feed(spark, tmp_path) -> RowStreamHarness:
    return RowStreamHarness(spark, tmp_path, schemas.PLAYER_SNAPSHOTS)


@pytest.fixture
def table(tmp_path) -> KeyedTable:
    return KeyedTable(str(tmp_path / "table"))


def test_landing_files_load_into_bronze_and_silver_exactly_once(spark, tmp_path):
    landing_dir, bronze_path, silver_path = (
        tmp_path / name for name in ("landing", "bronze", "silver")
    )
    landing_dir.mkdir()
    payloads = [
        json.dumps(
            make_document(make_group(make_member(n), make_member(None))), indent=2
        )
        for n in (1, 2)
    ]
    # The second set of files includes a synthetic corrupt file and a blank one.
    for new_files in [
        {"a": payloads[0]},
        {"b": payloads[1], "c": payloads[1], "d": "<html>", "e": " "},
    ]:
        for name, content in new_files.items():
            (landing_dir / name).write_text(content)
        files_df = stream_files(spark, str(landing_dir), maxFilesPerTrigger=2)
        layers.append_bronze(
            files_df, str(bronze_path), Schedule(f"{bronze_path}_progress")
        ).awaitTermination()
        documents_df = stream_table(
            spark, str(bronze_path), read_table(spark, str(bronze_path)).schema
        )
        schedule = Schedule(f"{silver_path}_progress")
        layers.append_silver(
            documents_df, str(silver_path), schedule, ["source_file"]
        ).awaitTermination()
    bronze_rows = to_sorted_tuples(
        read_table(spark, str(bronze_path)), "source_file", "is_corrupt"
    )
    assert bronze_rows == [("a", False), ("b", False), ("c", False), ("d", True)]
    players_df = read_table(spark, str(silver_path))
    assert to_sorted_tuples(players_df, "source_file", "player_id") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]
    assert len(set(to_sorted_tuples(players_df, "processed_at"))) == 2


def test_nested_file_names_are_tracked_only_in_executor_state(watched):
    expected_files = [
        "1/2/3/4/5/squad",
        "1/2/3/squad",
        "1/squad",
        "a b+%20/squad",
        "squad",
    ]
    ignored_files = [
        "_squad",
        ".hidden/squad",
        "1/2/3/4/_temporary/squad",
        "squad._COPYING_",
    ]
    assert (
        watched.land(dict.fromkeys(expected_files + ignored_files, "{}"))
        == expected_files
    )
    checkpoint_dir = Path(watched.schedule.checkpoint)
    metadata_logs = set(filter(Path.is_file, checkpoint_dir.rglob("*"))) - set(
        checkpoint_dir.glob("state/**/*")
    )
    assert metadata_logs and not [
        log for log in metadata_logs if b"1/squad" in log.read_bytes()
    ]


def test_files_are_ingested_exactly_once_after_replay_and_failure(watched):
    assert watched.land({"a": "{}", "b": ""}) == ["a"]
    watched.forget_last_commit()
    assert watched.land({"b": "{}", "c": "{}"}) == ["a", "b", "c"]
    new_files = [f"d/{i:02}" for i in range(20)]
    # A synthetic envelope that makes the batch fail.
    envelope = '{"request_id":1,"team_id":1,"was_stamped":true,"document":{}}'
    with pytest.raises(StreamingQueryException, match="holds envelopes"):
        watched.land({**dict.fromkeys(new_files, "{}"), "e": envelope})
    expected_files = ["a", "b", "c", *new_files, "e", "f"]
    assert watched.land({"e": "{}", "f": "{}"}) == expected_files
    watched.forget_last_commit()
    assert watched.land({}) == expected_files


def test_silver_append_is_idempotent_on_batch_replay(spark, tmp_path):
    harness = RowStreamHarness(spark, tmp_path, schemas.DOCUMENT)
    silver_path = str(tmp_path / "silver")
    harness.deliver(
        [make_document(make_group(make_member(1)))], layers.append_silver, silver_path
    )
    harness.forget_last_commit()
    harness.deliver(
        [make_document(make_group(make_member(2)))], layers.append_silver, silver_path
    )
    assert to_sorted_tuples(read_table(spark, silver_path), "player_id") == [(1,), (2,)]


def test_streaming_gold_reranks_all_players_and_ignores_stale_rows(
    spark, silver_feed, table
):
    def ingest_and_get_ranks(*rows):
        silver_feed.deliver(rows, layers.maintain_gold, table)
        return to_sorted_tuples(table.read(spark), "player_id", "performance_rank")

    assert ingest_and_get_ranks(
        make_snapshot_row(1, 1, goals=5), make_snapshot_row(2, 2, goals=3)
    ) == [(1, 1), (2, 2)]
    silver_feed.forget_last_commit()
    late_row = make_snapshot_row(3, 2, -9, goals=50)
    top_scorer_row = make_snapshot_row(4, 3, goals=8)
    assert ingest_and_get_ranks(late_row, top_scorer_row) == [(1, 2), (2, 3), (3, 1)]


def test_newer_row_retracts_previous_row_from_group_summary(
    spark, silver_feed, table, tmp_path
):
    def ingest_and_get_summary(*rows):
        players_table = KeyedTable(str(tmp_path / "players"))
        silver_feed.deliver(rows, layers.maintain_group_summary, players_table, table)
        return to_sorted_tuples(
            table.read(spark), "position_group", "nb_joueurs", "total_buts"
        )

    null_group_row = make_snapshot_row(1, 1, position_group=None, goals=2)
    assert ingest_and_get_summary(null_group_row, make_snapshot_row(2, 2)) == [
        (None, 1, 2),
        ("Midfield", 1, 0),
    ]
    silver_feed.forget_last_commit()
    assert ingest_and_get_summary(
        make_snapshot_row(3, 1, 1, goals=3), null_group_row
    ) == [("Midfield", 2, 3)]


def test_late_rows_add_and_retract_tier_changes(spark, silver_feed, table, tmp_path):
    def ingest_and_get_changes(*valuations):
        rows = [
            make_snapshot_row(row_id, 1, day_offset, transfer_value_eur=value)
            for row_id, day_offset, value in valuations
        ]
        silver_feed.deliver(
            rows, tier_changes.maintain_tier_changes, f"{tmp_path}/values", table
        )
        return to_sorted_tuples(
            tier_changes.read_changes(spark, table),
            "changed_at",
            "old_tier",
            "new_tier",
        )

    assert ingest_and_get_changes((1, 0, 2e7), (2, 5, 0.0), (3, 9, 6e7)) == [
        (day(9), "Standard", "Haut Niveau")
    ]
    silver_feed.forget_last_commit()
    assert ingest_and_get_changes((4, 3, 7e7)) == [(day(3), "Standard", "Haut Niveau")]
    assert ingest_and_get_changes((5, 0, 0.0)) == []
    assert ingest_and_get_changes((6, 20, 1.0)) == [
        (day(20), "Haut Niveau", "Rotation")
    ]


def test_tier_changes_are_independent_of_batch_boundaries(spark, table, tmp_path):
    rows = generate_edge_case_tables()["player_snapshots"]
    for batch in (rows[:500], [], rows[500:503], rows[503:], rows[400:600]):
        result_df = tier_changes.apply_batch(
            create_snapshots_df(spark, batch), f"{tmp_path}/values", table
        )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        tier_changes.find_tier_entries(create_snapshots_df(spark, rows))
    )


def test_late_and_duplicate_calls_count_once_in_their_event_time_window(
    spark, table, tmp_path
):
    harness = RowStreamHarness(spark, tmp_path, schemas.CALL_LOG)

    def ingest_and_get_windows(*calls):
        rows = [
            dict(request_id=request_id, requested_at=day(day_offset), status_code=code)
            for request_id, day_offset, code in calls
        ]
        harness.deliver(
            rows, fetch_windows.maintain_windows, f"{tmp_path}/calls", table
        )
        return to_sorted_tuples(table.read(spark).drop("max_elapsed_ms"))

    assert ingest_and_get_windows((1, 0, 200), (1, 0, 200), (2, 400, None)) == [
        (day(0), 1, 0, 0, 0),
        (day(400), 1, 1, 0, 0),
    ]
    harness.forget_last_commit()
    assert ingest_and_get_windows((1, 0, 200), (3, 0.01, 403)) == [
        (day(0), 2, 0, 1, 1),
        (day(400), 1, 1, 0, 0),
    ]
    assert not (tmp_path / "progress" / "state").exists()
