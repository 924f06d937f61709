"""Test the physical plan properties that job performance depends on."""

import contextlib
import io
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from squadlake import session, workspace
from squadlake.analytics import careers, standings
from squadlake.incremental import silver as merges
from squadlake.operators import members, pagerank
from squadlake.operators.lookup import join_lookup
from squadlake.operators.parsing import parse_json_objects
from squadlake.operators.ranking import top_rows_per_group
from squadlake.plans import gold, queries, silver
from squadlake.sources import datasets
from squadlake.sources.tables import append_to_table
from tests.support.builders import make_snapshot_row, create_snapshots_df


def get_query_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


@pytest.fixture
def history(spark, data_root):
    return datasets.player_snapshots(spark, f"{data_root}/sf0.001")


@pytest.fixture
def appended_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every append to a Silver history table."""
    plans = []

    def append_spy(df, *args):
        plans.append(get_query_plan(df))
        return append_to_table(df, *args)

    monkeypatch.setattr(merges, "append_to_table", append_spy)
    return plans


@pytest.fixture
def ranking_plans(monkeypatch) -> list[str]:
    """Capture the query plan of the per-player monthly aggregation in each month-end ranking."""
    plans = []

    def pin_spy(df):
        plans.append(get_query_plan(df))
        return workspace.pin(df)

    monkeypatch.setattr(standings, "pin", pin_spy)
    return plans


def test_silver_has_no_shuffle_or_python_udfs(spark, sample_dir):
    plan = get_query_plan(
        silver.silver_rows(datasets.squad_documents(spark, sample_dir))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_json_is_parsed_once(spark, sample_dir):
    documents_df = parse_json_objects(
        datasets.landed_files(spark, sample_dir), "content"
    )
    assert (
        get_query_plan(members.extract_valid_members(documents_df), "formatted").count(
            "parseJson"
        )
        == 1
    )


def test_gold_shuffles_only_distinct_scores(history):
    stream_side, broadcast_side = get_query_plan(gold.to_gold(history)).split(
        "BroadcastExchange"
    )
    assert "FileScan" in stream_side and "Exchange" not in stream_side
    assert "Window" in broadcast_side and "FileScan" not in broadcast_side


def test_read_group_prunes_partitions(spark, history, tmp_path):
    gold.store_gold(history, str(tmp_path))
    plan = get_query_plan(gold.read_group(spark, str(tmp_path), "Attack"), "formatted")
    (filters,) = (
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert "= Attack" in filters


def test_top_performers_avoids_global_sort_and_prunes_columns(spark, sample_dir):
    plan = get_query_plan(queries.top_performers(spark, sample_dir), "formatted")
    assert (
        "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
        and "nationality" not in plan
    )


def test_classify_responses_does_not_shuffle_body_column(spark, sample_dir):
    plan = get_query_plan(queries.classify_responses(spark, sample_dir))
    assert "body#" not in plan[: plan.index("HashAggregate", plan.index("Exchange"))]


def test_build_player_versions_shuffles_once(history):
    assert get_query_plan(careers.build_player_versions(history)).count("Exchange") == 1


def test_backfill_shuffles_full_rows_once_and_skips_shuffle_on_retry(
    history, tmp_path, appended_plans
):
    for batch_df in (history.where("row_id % 2 = 0"), history, history):
        merges.append_to_history(batch_df, str(tmp_path / "history"))
    assert [plan.count("Exchange") for plan in appended_plans] == [1, 1, 0]


def test_backfill_deduplicates_hot_keys_before_shuffle(
    spark, tmp_path, appended_plans, as_if_huge
):
    merges.append_to_history(
        create_snapshots_df(spark, [make_snapshot_row(1, 1)] * 50), str(tmp_path)
    )
    (plan,) = appended_plans
    assert "partial_first" in plan[plan.index("Exchange") :]


def test_month_end_ranks_shuffle_sparse_history_once(spark, ranking_plans):
    monthly_rows = [make_snapshot_row(n, n % 20, 31 * (n // 20)) for n in range(60)]
    standings.compute_month_end_ranks(create_snapshots_df(spark, monthly_rows))
    (plan,) = ranking_plans
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_month_end_ranks_preaggregate_dense_history_before_shuffle(
    spark, ranking_plans
):
    daily_rows = [make_snapshot_row(n, n % 2, n // 2) for n in range(60)]
    standings.compute_month_end_ranks(create_snapshots_df(spark, daily_rows))
    (plan,) = ranking_plans
    assert "partial_max" in plan.split("Exchange")[-1]


def test_month_end_ranks_preaggregate_hot_player_keys(spark, as_if_huge):
    df = create_snapshots_df(
        spark, [make_snapshot_row(n, n if n % 3 else -1, n % 40) for n in range(300)]
    )
    repartitioned_df = standings._repartition_by_player(df, 300)
    assert (
        repartitioned_df.where("player_id = -1").count(),
        repartitioned_df.count(),
    ) == (2, 202)


def test_month_end_ranks_scale_partitions_with_row_count(spark, history):
    with session.overridden(spark, {"spark.sql.files.maxPartitionBytes": 80_000}):
        for n_rows, n_partitions in [(10**6, 1000), (10**7, 10_000)]:
            assert f", {n_partitions})" in get_query_plan(
                standings._repartition_by_player(history, n_rows)
            )


def test_group_limit_is_applied_before_shuffle(history):
    plan = get_query_plan(top_rows_per_group(history, ["team_id"], ["row_id"], 3))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_oversized_lookup_is_not_broadcast(history, as_if_huge):
    lookup_df = history.select("row_id", "name").distinct()
    assert "Broadcast" not in get_query_plan(
        join_lookup(history.select("row_id"), lookup_df, ["row_id"])
    )


def test_pagerank_iterations_do_not_broadcast_edges_or_ranks(spark, monkeypatch):
    iteration_dfs = []
    monkeypatch.setattr(
        pagerank, "pin", lambda df: iteration_dfs.append(df) or workspace.pin(df)
    )
    edges_df = spark.range(9).selectExpr(
        "id AS source", "id + 1 AS target", "1L AS weight"
    )
    assert pagerank.pagerank(spark.range(10).toDF("node"), edges_df).count() == 10
    assert len(iteration_dfs) > 1
    assert not any("Broadcast" in get_query_plan(df) for df in iteration_dfs)


def test_checkpoints_are_stored_in_shared_folder(spark):
    workspace.pin(spark.range(3))
    checkpoint_dir = Path(urlsplit(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(
        urlsplit(workspace.get_shared_folder(spark)).path
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
