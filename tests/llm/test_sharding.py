import zlib
from collections import Counter

import pyarrow.parquet as pq

from squadlake import session
from squadlake.llm import queries
from squadlake.llm.sharding import with_shard, write_shards
from tests.llm.support import (
    with_passthrough_columns,
    collect_and_check_passthrough,
    make_df,
    edge_case_rows,
    read_parquet_records,
)
from tests.support.comparing import records, to_sorted_tuples

ROWS = [
    (i, f"text {i}", "hot" if i % 3 == 0 else f"source {i % 7}") for i in range(600)
]


def assert_even_and_stratified(rows: list[dict], n_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(n_shards)
    ]
    sizes = list(map(len, slots_by_shard))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    source_shard_counts = Counter((row["source"], row["shard"]) for row in rows)
    for source, count in Counter(row["source"] for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - count / n_shards) < 3
            for shard in range(n_shards)
        )


def test_query_assigns_all_documents_to_balanced_stratified_shards(spark, sample_dir):
    rows = records(queries.stratified_shards(spark, sample_dir))
    assert_even_and_stratified(rows, 8)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_parquet_records(sample_dir, "documents")
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected


def test_shards_stay_balanced_with_edge_cases_and_duplicates(spark, as_if_huge):
    rows = ROWS + edge_case_rows() + [(7, "copy", "hot")] * 300
    actual = collect_and_check_passthrough(
        with_shard(with_passthrough_columns(make_df(spark, rows)), 5)
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in actual
    ) == Counter(rows)
    assert_even_and_stratified(actual, 5)
    assert (
        min(
            Counter(row["shard"] for row in actual if row["text"] == "copy")[i]
            for i in range(5)
        )
        > 40
    )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    rows = ROWS + ROWS[:50]
    baseline = to_sorted_tuples(with_shard(make_df(spark, rows), 4))
    with session.overridden(spark, {"spark.sql.shuffle.partitions": 7}):
        assert (
            to_sorted_tuples(with_shard(make_df(spark, rows[::-1]).repartition(5), 4))
            == baseline
        )
    assert to_sorted_tuples(with_shard(make_df(spark, rows), 4, seed=1)) != baseline


def test_fewer_rows_than_shards(spark):
    assert_even_and_stratified(records(with_shard(make_df(spark, ROWS[:3]), 8)), 8)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(with_shard(make_df(spark, ROWS), 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(200))
