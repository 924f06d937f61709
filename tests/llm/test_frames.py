import pytest
from pyspark.sql import functions as F

from squadlake import session
from squadlake.llm.frames import Numbered, uniform, with_offset
from tests.support.comparing import to_sorted_tuples


@pytest.mark.parametrize("n_copies", [1, 2])
def test_row_ids_are_unique_and_file_scans_are_not_copied(spark, tmp_path, n_copies):
    duplicates_df = spark.range(90, numPartitions=3).selectExpr(
        "1 AS row", "2 AS _metadata"
    )
    duplicates_df.write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    numbered = Numbered.of(df if n_copies == 1 else df.union(df))
    assert (set(numbered.rows.inputFiles()) == set(df.inputFiles())) == (n_copies == 1)
    flags_df = numbered.narrow(found=F.lit(True))
    assert (
        to_sorted_tuples(numbered.joined(flags_df, "inner"))
        == [(1, 2, True)] * 90 * n_copies
    )


@pytest.mark.parametrize("again", ["", "/*.parquet"])
def test_row_ids_are_unique_when_file_is_listed_twice(spark, tmp_path, again):
    path = str(tmp_path / "rows")
    spark.range(3, numPartitions=1).write.parquet(path)
    numbered = Numbered.of(spark.read.parquet(path, path + again))
    flags_df = numbered.narrow(found=F.lit(True))
    assert to_sorted_tuples(numbered.joined(flags_df)) == sorted(
        [(0, True), (1, True), (2, True)] * 2
    )


def test_offsets_are_contiguous_and_skewed_group_spans_partitions(spark):
    df = spark.range(9000).select(
        "id",
        F.least(F.col("id") % 30, F.lit(10)).alias("group"),
        uniform(0, "id").alias("place"),
    )
    settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": "false",
    }
    with session.overridden(spark, settings):
        offsets_df = with_offset(df, "group", "place", ["id"], F.lit(2)).where(
            "group = 10"
        )
        actual = to_sorted_tuples(
            offsets_df.select("offset", "total", F.spark_partition_id())
        )
    assert [row[:2] for row in actual] == [(2 * n, 12_000) for n in range(6000)]
    partition_ids = [row[2] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 5
