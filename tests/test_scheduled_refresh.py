"""Test that the scheduled refresh processes only new files and recovers from failed runs."""

import json
from pathlib import Path

import pytest

from squadlake import schemas
from squadlake.incremental import scheduled
from squadlake.plans import gold, silver
from squadlake.plans.medallion import TABLE_NAMES, Layers
from squadlake.sources import catalog, filesystem
from tests.support.builders import make_document, make_group, make_member
from tests.support.comparing import to_sorted_tuples
from tests.support.files import get_data_file_mtimes


class RefreshHarness:
    def __init__(self, spark, root: Path) -> None:
        self.spark = spark
        self.root = root / "lake"
        self.landing = root / "landing"
        self.database = catalog.create_scratch_database(spark, "lake")
        self.tables = TABLE_NAMES.within(self.database)
        self.landing.mkdir()

    def land(self, filename: str, team_id, ingestion_day: int, *members: dict) -> None:
        metadata = {
            "team_id": team_id,
            "ingested_at": f"2024-02-{ingestion_day:02}T00:00:00Z",
        }
        content = {
            "_ingestion_metadata": metadata,
            **make_document(make_group(*members)),
        }
        (self.landing / filename).write_text(json.dumps(content, indent=2))

    def refresh(self) -> tuple[int, int, int]:
        layers = Layers.under(str(self.root))
        return scheduled.refresh(self.spark, str(self.landing), layers, self.database)[
            1:
        ]

    def gold(self) -> list[tuple]:
        gold_df = self.spark.table(self.tables.gold)
        return to_sorted_tuples(gold_df, "team_id", "player_id", "performance_rank")


@pytest.fixture
def lake(spark, tmp_path) -> RefreshHarness:
    harness = RefreshHarness(spark, tmp_path)
    harness.land("a", 1, 10, make_member(10), make_member(11, goals=9))
    harness.land("b", 2, 10, make_member(20))
    assert harness.refresh() == (2, 0, 2)
    return harness


def test_squad_is_replaced_only_by_newer_valid_file(spark, lake):
    lake.land("late", 2, 9, make_member(21))
    lake.land("same_time_greater_name", 1, 10, make_member(12, goals=0))
    lake.land("no_kept_member", 2, 11, make_member(22, goals=-1))
    lake.land("no_real_day", 2, 31, make_member(23))
    lake.land("team_as_text", "2", 11, make_member(24))
    (lake.landing / "empty").touch()
    assert lake.refresh() == (6, 4, 1)
    assert lake.gold() == [(1, 12, 2), (2, 20, 1)]
    assert set(schemas.GOLD.names) <= set(spark.table(lake.tables.gold).columns)
    landed_files = sorted(
        (file.name, file.read_text()) for file in lake.landing.iterdir()
    )
    assert (
        to_sorted_tuples(spark.table(lake.tables.bronze), "source_file", "raw_text")
        == landed_files
    )


def test_refresh_does_not_reprocess_or_rewrite_existing_files(lake):
    mtimes_before = get_data_file_mtimes(lake.root)
    lake.land("a", 1, 20, make_member(99))
    assert lake.refresh() == (0, 0, 0)
    assert get_data_file_mtimes(lake.root) == mtimes_before
    lake.land("late", 2, 9, make_member(21))
    assert lake.refresh() == (1, 0, 0)
    assert get_data_file_mtimes(lake.root).items() > mtimes_before.items()
    assert lake.gold() == [(1, 10, 2), (1, 11, 1), (2, 20, 2)]


@pytest.mark.parametrize(
    "step",
    [(silver, "silver_rows"), (gold, "store_gold"), (filesystem, "create_marker")],
)
def test_refresh_recovers_from_failed_run(spark, lake, monkeypatch, step):
    def raise_storage_error(*_):
        raise OSError("Storage is away")

    lake.land("c", 2, 11, make_member(21))
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(*step, raise_storage_error)
        lake.refresh()
    lake.land("d", 3, 11, make_member(30))
    assert lake.refresh()[:2] == (2, 0)
    assert lake.gold() == [(1, 10, 2), (1, 11, 1), (2, 21, 2), (3, 30, 2)]
    assert spark.table(lake.tables.silver).count() == 5


def test_rejects_layers_written_by_full_refresh(spark, tmp_path):
    harness = RefreshHarness(spark, tmp_path)
    spark.range(1).write.save(str(harness.root / "bronze"))
    with pytest.raises(ValueError, match="not laid out by load"):
        harness.refresh()
