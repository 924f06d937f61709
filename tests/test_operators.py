"""Compare the shared operators with brute-force results on small- and large-table code paths."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from squadlake import session
from squadlake.operators import quantiles, ranking, timeline
from squadlake.operators.latest import latest_per_key_with_ties, latest_per_key
from squadlake.operators.lookup import join_lookup
from squadlake.operators.skew import detect_hot_keys
from squadlake.operators.skyline import pareto_frontier
from squadlake.operators.timeline import Timeline
from tests.support.builders import create_df
from tests.support.comparing import assert_same_rows, to_sorted_tuples

_rng = Random(3)
EVENTS = [
    (
        _rng.choice(["hot"] * 30 + [None] * 15 + [f"k{n}" for n in range(45)]),
        time,
        _rng.choice([None, -(2**31), -2, 0, 0, 1, 1, 5, 2**31 - 1]),
    )
    for time in range(400)
]


@pytest.fixture
def events(spark):
    return create_df(spark, EVENTS, "key string, time int, value int")


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_timeline_scans_match_native_window_functions(events, at_any_size):
    result = Timeline.of(events, ["key"], ["time"]).with_columns(
        before=timeline.lag("value"),
        after=timeline.lead("value"),
        number=timeline.running_count(),
        so_far=timeline.running_sum("value"),
        least=timeline.running_min("value"),
        overall=timeline.total_sum("value"),
    )
    window = Window.partitionBy("key").orderBy("time")
    functions = [
        F.lag("value"),
        F.lead("value"),
        F.row_number(),
        F.sum("value"),
        F.min("value"),
    ]
    expected_df = events.select(
        "*",
        *(function.over(window) for function in functions),
        F.sum("value").over(Window.partitionBy("key")),
    )
    assert_same_rows(result.rows, to_sorted_tuples(expected_df))


def test_runs_span_slice_boundaries(events, at_any_size):
    expected = []
    for key, rows in group_by_key(EVENTS).items():
        runs = [
            list(run)
            for _, run in groupby(rows, lambda row: row[1] if row[0] > 200 else None)
        ]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], None]), start=1
        ):
            expected.append(
                (key, run[0][0], run_number, len(run), next_run and next_run[0][0])
            )
    masked_df = events.withColumn("value", F.when(F.col("time") > 200, F.col("value")))
    runs = Timeline.of(masked_df, ["key"], ["time"]).runs("value")
    columns = ("key", "time", "run_number", "run_length", "next_run.time AS until")
    assert_same_rows(runs.selectExpr(*columns), expected)


def test_timeline_keeps_latest_row_per_sort_key(events, at_any_size):
    latest_times = {(key, time // 5): time for key, time, _ in EVENTS}
    expected = [
        (key, time, prev_time)
        for key, times in group_by_key(
            (key, time) for (key, _), time in latest_times.items()
        ).items()
        for (prev_time,), (time,) in pairwise([(None,), *times])
    ]
    duplicated_df = events.union(events).withColumn(
        "period", F.floor(F.col("time") / 5)
    )
    deduplicated = Timeline.of(duplicated_df, ["key"], ["period"], newest_by=["time"])
    actual_df = deduplicated.with_columns(before=timeline.lag("time")).rows
    assert_same_rows(actual_df.select("key", "time", "before"), expected)


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), "id"
    )
    settings = {
        session.MIN_SLICE_ROWS: 100,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session.overridden(spark, settings):
        assert df.where(detect_hot_keys(df, ["key"]).matches).count() == 10_000
        assert detect_hot_keys(df, ["id"]) is None
        result_df = (
            Timeline.of(df, ["key"], ["id"])
            .with_columns(n=timeline.running_count())
            .rows
        )
        rows = to_sorted_tuples(result_df.select("key", "n", F.spark_partition_id()))
    hot_rows_per_partition = Counter(
        partition_id for key, _, partition_id in rows if key is None
    )
    assert max(hot_rows_per_partition.values()) < 5_000


def test_detects_hot_key_at_end_of_partition_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(300_000, numPartitions=1).select(
        F.least("id", F.lit(200_000)).alias("key")
    )
    hot_keys = detect_hot_keys(df.mapInArrow(count_rows, df.schema), ["key"])
    assert rows_read.value == 300_000
    assert (
        df.where(hot_keys.matches).count() == 100_000 and 8 <= hot_keys.n_slices <= 12
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_lookup_is_null_safe(spark, events, at_any_size, how):
    labels = {"hot": 1, None: 2, "k3": 3, "unused": 4}
    expected = {
        "left": [(*row, labels.get(row[0])) for row in EVENTS],
        "inner": [(*row, labels[row[0]]) for row in EVENTS if row[0] in labels],
        "semi": [row for row in EVENTS if row[0] in labels],
        "anti": [row for row in EVENTS if row[0] not in labels],
    }
    lookup_df = create_df(spark, labels.items(), "key string, label int")
    assert_same_rows(join_lookup(events, lookup_df, ["key"], how), expected[how])


def compute_dense_rank(value, values) -> int:
    return 1 + len(
        {other for other in values - {None} if value is None or other > value}
    )


def test_dense_rank_puts_nulls_last(events, at_any_size):
    values = {value for *_, value in EVENTS}
    expected = [(*row, compute_dense_rank(row[2], values)) for row in EVENTS]
    assert_same_rows(ranking.with_dense_rank(events, "value", "rank"), expected)


@pytest.mark.parametrize("rank", [ranking.with_dense_rank, ranking.with_group_rank])
def test_ranks_within_groups(events, at_any_size, rank):
    values_by_key = {
        key: {value for _, value in rows} for key, rows in group_by_key(EVENTS).items()
    }
    expected = [
        (*row, compute_dense_rank(row[2], values_by_key[row[0]])) for row in EVENTS
    ]
    assert_same_rows(rank(events, "value", "rank", ["key"]), expected)


@pytest.mark.parametrize("max_ranges", [2, 100])
def test_row_numbers_follow_partition_order(
    events, as_if_huge, monkeypatch, max_ranges
):
    monkeypatch.setattr(ranking, "MAX_RANGES", max_ranges)
    numbered_rows = ranking.with_row_number(
        events, ["value", "time"], "place"
    ).collect()
    sorted_events = sorted(EVENTS, key=lambda row: (row[2] is not None, row[2], row[1]))
    assert [tuple(row) for row in numbered_rows] == [
        (*row, n) for n, row in enumerate(sorted_events, 1)
    ]


def test_latest_per_key_preserves_nulls(spark):
    rows = [(1, 1, "a"), (1, 2, None), (1, 2, None), (2, 1, "b")]
    df = create_df(spark, rows, "key int, time int, value string")
    latest_df = latest_per_key(df, ["key"], ["time"], n=F.count("*"))
    assert to_sorted_tuples(latest_df) == [(1, 2, None, 3), (2, 1, "b", 1)]
    assert to_sorted_tuples(latest_per_key_with_ties(df, ["key"], "time")) == rows[1:]


def test_quantiles_are_exact(events, at_any_size):
    expected = []
    for key, rows in group_by_key(EVENTS).items():
        values = sorted(value for _, value in rows if value is not None)
        p95 = values[math.ceil(len(values) * 95 / 100) - 1] if values else None
        expected.append(
            (key, p95, float(statistics.median(values)) if values else None)
        )
    grouped_counts = quantiles.cumulative_counts(events, ["key"], "value").rows.groupBy(
        "key"
    )
    actual_df = grouped_counts.agg(
        quantiles.percentile("value", 95), quantiles.median("value")
    )
    assert_same_rows(actual_df, expected)


def test_pareto_frontier_matches_pairwise_comparison(spark, at_any_size):
    rng = Random(5)
    costs = [
        (rng.randrange(-6, 6), rng.choice([*range(20), 2**31 - 1])) for _ in range(300)
    ]
    rows = [
        (rng.choice(["a", None]), x, y, rng.randrange(4) - x - y // 2) for x, y in costs
    ]

    def dominates(left, right) -> bool:
        is_no_worse = all(a <= b for a, b in zip(left[1:], right[1:]))
        return left[0] == right[0] and left != right and is_no_worse

    expected = [row for row in rows if not any(dominates(other, row) for other in rows)]
    actual_df = pareto_frontier(
        create_df(spark, rows, "g string, x int, y int, z long"), ["g"], "x", "y", "z"
    )
    assert 20 < len(expected) < len(rows)
    assert_same_rows(actual_df, expected)


def test_join_lookup_preserves_columns_colliding_with_internal_aliases(spark):
    df = spark.range(2).withColumn("_right_id", F.lit("left"))
    lookup_df = spark.range(1).withColumn("__RIGHT_id", F.lit("right"))
    assert to_sorted_tuples(join_lookup(df, lookup_df, ["id"])) == [
        (0, "left", "right"),
        (1, "left", None),
    ]
