"""Tests that compaction merges data files without changing their rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from squadlake.functions import dates
from squadlake.incremental import compaction
from tests.support.builders import make_snapshot_row, create_snapshots_df
from tests.support.comparing import to_sorted_tuples
from tests.support.files import get_data_file_mtimes

AUGUST, SEPTEMBER, OCTOBER = (date(2024, month, 1) for month in (8, 9, 10))


@pytest.fixture
def history(spark, tmp_path) -> str:
    """Write two monthly partitions of four files each, with duplicate rows, and return the path."""
    rows = [make_snapshot_row(i % 90, 1, i % 2 * 40, assists=None) for i in range(100)]
    snapshots_df = create_snapshots_df(spark, rows).withColumn(
        "month_start", dates.utc_month("processed_at")
    )
    snapshots_df.repartition(4, "row_id").write.save(
        f"{tmp_path}/history", partitionBy="month_start"
    )
    return f"{tmp_path}/history"


def test_compacts_past_months_once_and_preserves_rows(spark, tmp_path, history):
    rows = to_sorted_tuples(spark.read.load(history))
    current_month_dir = tmp_path / f"history/month_start={SEPTEMBER}"
    current_month_mtimes = get_data_file_mtimes(current_month_dir)
    assert compaction.compact(spark, history, date(2024, 9, 30)) == [AUGUST]
    file_stats_df = compaction.get_monthly_file_stats(spark, history)
    assert to_sorted_tuples(file_stats_df, "month_start", "n_files") == [
        (AUGUST, 1),
        (SEPTEMBER, 4),
    ]
    assert to_sorted_tuples(spark.read.load(history)) == rows
    assert get_data_file_mtimes(current_month_dir) == current_month_mtimes

    compacted_mtimes = get_data_file_mtimes(tmp_path)
    assert compaction.compact(spark, history, SEPTEMBER) == []
    assert get_data_file_mtimes(tmp_path) == compacted_mtimes


def test_target_size_determines_file_count(spark, history):
    n_bytes = dict(
        to_sorted_tuples(
            compaction.get_monthly_file_stats(spark, history), "month_start", "n_bytes"
        )
    )[AUGUST]
    assert compaction.compact(spark, history, SEPTEMBER, n_bytes // 4) == []
    assert compaction.compact(spark, history, SEPTEMBER, n_bytes - 1) == [AUGUST]
    assert to_sorted_tuples(
        compaction.get_monthly_file_stats(spark, history), "n_files"
    ) == [(2,), (4,)]


def test_preserves_columns_added_by_schema_evolution(spark, history):
    evolved_df = create_snapshots_df(spark, [make_snapshot_row(500, 2)]).withColumn(
        "shirt", F.lit(7)
    )
    evolved_df.write.save(f"{history}/month_start={AUGUST}", mode="append")
    compaction.compact(spark, history, OCTOBER)
    compacted_df = spark.read.load(history, mergeSchema=True)
    assert to_sorted_tuples(
        compacted_df.where(F.isnotnull("shirt")), "row_id", "shirt"
    ) == [(500, 7)]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.distinct(), "differ from the old"),
        (lambda df: df.fillna(0), "differ from the old"),
        (
            lambda df: df.where("assert_true(row_id < 80, 'Disk full') IS NULL"),
            "Disk full",
        ),
    ],
)
def test_failed_rewrite_leaves_original_files_intact(
    spark, tmp_path, history, monkeypatch, damage, complaint
):
    original_write = compaction._write_merged
    original_mtimes = get_data_file_mtimes(tmp_path)
    monkeypatch.setattr(
        compaction, "_write_merged", lambda df, *args: original_write(damage(df), *args)
    )
    with pytest.raises(Exception, match=complaint):
        compaction.compact(spark, history, OCTOBER)
    assert get_data_file_mtimes(tmp_path) == original_mtimes
