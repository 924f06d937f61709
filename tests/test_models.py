"""Test model accuracy on holdout players and compare approximations with exact results."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from squadlake.expected import prepend_shared_definitions
from squadlake.functions import dates
from squadlake.models import likeness, predictors, queries
from squadlake.models.anomalies import detect_anomalies
from squadlake.models.value_effects import RESULTS, fit_value_effects
from squadlake.quality import queries as quality
from squadlake.sources import datasets
from tests.support.builders import make_snapshot_row, create_snapshots_df
from tests.support.comparing import (
    run_duckdb_query,
    assert_same_rows,
    records,
    to_sorted_tuples,
)

FEATURE_COLUMNS = ["age", "goals", "assists", "appearances", "log_value"]


def query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_duckdb_query(prepend_shared_definitions(sql), data_dir)
    return pd.DataFrame(rows, columns=columns)


def load_valid_players(data_dir: str) -> pd.DataFrame:
    players = query_to_pandas(
        """
        SELECT player_id, coalesce('=' || position_group, 'none') AS label, age, goals, assists,
            appearances, ln(transfer_value_eur) AS log_value
        FROM current_players
        WHERE age BETWEEN 15 AND 50 AND assists >= 0 AND transfer_value_eur > 0
        """,
        data_dir,
    )
    return players.set_index("player_id").sort_index()


def standardize_features(players: pd.DataFrame) -> pd.DataFrame:
    return (players[FEATURE_COLUMNS] - players[FEATURE_COLUMNS].mean()) / players[
        FEATURE_COLUMNS
    ].std(ddof=0)


@pytest.fixture
def history(spark, sample_dir):
    return datasets.player_snapshots(spark, sample_dir)


def compute_holdout_metrics(
    predictions: pd.DataFrame, y_true: pd.Series, y_pred: pd.Series
) -> dict:
    is_test = predictions.split == "test"
    baseline = y_true[predictions.split == "train"].mean()
    return {
        "n_test": is_test.sum(),
        "test_error": np.sqrt(((y_pred - y_true)[is_test] ** 2).mean()),
        "constant_error": np.sqrt(((baseline - y_true)[is_test] ** 2).mean()),
    }


def test_value_model_beats_constant_baseline(history):
    result = predictors.estimate_values(history)
    predictions = result.predictions.where("split != 'unknown'").toPandas()
    y_true = np.log(predictions.transfer_value_eur)
    y_pred = np.log(predictions.predicted_value_eur)
    metrics = compute_holdout_metrics(predictions, y_true, y_pred)
    assert (
        metrics["n_test"] >= 200
        and metrics["test_error"] <= 0.9 * metrics["constant_error"]
    )
    assert result.metrics == pytest.approx(metrics)


def test_holdout_values_do_not_leak_into_value_model(history):
    value = F.col("transfer_value_eur")
    perturbed_df = history.withColumn(
        "transfer_value_eur",
        F.when(F.col("player_id") % 5 == 0, value * 50).otherwise(value),
    )
    expected_df, actual_df = (
        predictors.estimate_values(df).predictions for df in (history, perturbed_df)
    )
    assert_same_rows(
        actual_df.drop("transfer_value_eur"),
        to_sorted_tuples(expected_df.drop("transfer_value_eur")),
    )


def test_position_group_classifier_meets_accuracy_threshold(history):
    result = predictors.classify_groups(history)
    holdout = result.predictions.where("split = 'test'").toPandas()
    accuracy = (holdout.predicted_group == holdout.position_group).mean()
    assert len(holdout) >= 200 and accuracy >= 0.85
    assert result.metrics["test_accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize("n_positions", [64, 1001])
def test_classifier_handles_high_cardinality_positions(spark, n_positions):
    groups = Random(1).choices(predictors.POSITION_GROUPS, k=n_positions)
    rows = [
        make_snapshot_row(
            n, n, position=f"P{n % n_positions}", position_group=groups[n % n_positions]
        )
        for n in range(5000)
    ]
    assert (
        predictors.classify_groups(create_snapshots_df(spark, rows)).metrics[
            "test_accuracy"
        ]
        > 0.99
    )


def test_holdout_labels_do_not_leak_into_classifier(history):
    perturbed_group = F.when(F.col("player_id") % 5 == 0, "Keepers").otherwise(
        F.col("position_group")
    )
    expected_df, actual_df = (
        predictors.classify_groups(df).predictions.drop("split", "position_group")
        for df in (history, history.withColumn("position_group", perturbed_group))
    )
    assert_same_rows(actual_df, to_sorted_tuples(expected_df))


def test_holdout_seasons_do_not_leak_into_forecast(history):
    is_future = (F.col("player_id") % 5 == 0) & (dates.season("processed_at") == 2024)
    perturbed_goals = F.when(is_future, 77).otherwise(F.col("goals"))
    expected_df, actual_df = (
        predictors.forecast_rates(df)
        .predictions.where("season = 2023")
        .drop("next_rate")
        for df in (history, history.withColumn("goals", perturbed_goals))
    )
    assert_same_rows(actual_df, to_sorted_tuples(expected_df))


def test_outlier_inflates_baseline_error_but_not_forecast_error(spark):
    rows = [
        make_snapshot_row(2 * n + year, n, 365 * year, goals=n % 9)
        for n in range(300)
        for year in (0, 1)
    ]
    rows[3]["goals"] = 1_000_000
    result = predictors.forecast_rates(create_snapshots_df(spark, rows))
    predictions = result.predictions.toPandas()
    assert result.metrics == pytest.approx(
        compute_holdout_metrics(
            predictions, predictions.next_rate, predictions.predicted_rate
        )
    )
    assert (
        result.metrics["test_error"] < 0.01 and result.metrics["constant_error"] > 100
    )


def test_rate_forecast_beats_constant_baseline(history):
    result = predictors.forecast_rates(history)
    predictions = result.predictions.toPandas()
    metrics = compute_holdout_metrics(
        predictions, predictions.next_rate, predictions.predicted_rate
    )
    assert (
        metrics["n_test"] >= 200
        and metrics["test_error"] <= 0.6 * metrics["constant_error"]
    )
    assert result.metrics == pytest.approx(metrics)


@pytest.mark.parametrize(
    ("query", "is_usable"),
    [
        (queries.transfer_value_model, "predicted_value_eur BETWEEN 1 AND 1e12"),
        (queries.next_season_forecast, "abs(predicted_rate) < 100"),
        (
            queries.position_group_classifier,
            f"predicted_group IN {predictors.POSITION_GROUPS} AND confidence BETWEEN 0 AND 1",
        ),
    ],
)
def test_predictions_are_valid_on_edge_case_data(spark, odd_dir, query, is_usable):
    assert set(to_sorted_tuples(query(spark, odd_dir).selectExpr(is_usable))) == {
        (True,)
    }


@pytest.mark.parametrize(
    "model",
    [predictors.estimate_values, predictors.classify_groups, likeness.archetypes],
)
def test_models_handle_zero_variance_features(spark, model):
    assert (
        model(create_snapshots_df(spark, [make_snapshot_row(n, n) for n in range(7)]))[
            0
        ].count()
        == 7
    )


def test_archetypes_form_compact_clusters(spark, data_dir):
    result = likeness.archetypes(datasets.player_snapshots(spark, data_dir))
    assignments = result.players.toPandas().set_index("player_id").sort_index()
    features = standardize_features(load_valid_players(data_dir))
    assert assignments.index.equals(features.index)
    centroids = features.groupby(assignments.archetype).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(features)), assignments.archetype]
    assert list(centroids.index) == list(range(6)) and np.allclose(
        assignments.distance, assigned_distances
    )
    assert (distances.argmin(axis=1) == assignments.archetype).mean() >= 0.95
    assert (assigned_distances**2).sum() <= (features.to_numpy() ** 2).sum() / 2
    cluster_sizes = sorted(assignments.archetype.value_counts().items())
    assert to_sorted_tuples(result.profiles, "archetype", "n_players") == cluster_sizes


def test_similar_players_match_brute_force_nearest_neighbours(spark, data_dir):
    neighbours = queries.similar_players(spark, data_dir).toPandas()
    neighbours = neighbours.sort_values(["player_id", "neighbour_rank"])
    players = load_valid_players(data_dir)
    features = standardize_features(players)
    expected = {}
    for _, group in features.groupby(players.label):
        distances = np.linalg.norm(group.to_numpy()[:, None] - group.to_numpy(), axis=2)
        expected.update(zip(group.index, np.sort(distances)[:, 1:6]))
    assert np.allclose(
        neighbours.distance, np.concatenate([expected[key] for key in sorted(expected)])
    )
    deltas = (
        features.loc[neighbours.player_id].to_numpy()
        - features.loc[neighbours.neighbour_id].to_numpy()
    )
    assert np.allclose(neighbours.distance, np.linalg.norm(deltas, axis=1))
    assert list(players.label[neighbours.player_id]) == list(
        players.label[neighbours.neighbour_id]
    )


def test_value_effects_match_least_squares(spark):
    rng = Random(6)

    def make_player(player_id: int, position_group: str | None, **overrides) -> dict:
        fields = {
            name: rng.randrange(30) for name in ("goals", "assists", "appearances")
        }
        fields.update(age=rng.randrange(17, 38), position_group=position_group)
        fields["transfer_value_eur"] = rng.uniform(1e6, 2e6) * 1.1 ** fields["goals"]
        return make_snapshot_row(player_id, player_id, **{**fields, **overrides})

    valid_rows = [make_player(n, None) for n in range(60)]
    edge_case_rows = [
        *(make_player(100 + n, "no goals", goals=0) for n in range(30)),
        *(make_player(200 + n, "two ages", age=20 + n % 2) for n in range(30)),
        *(make_player(300 + n, "one value", transfer_value_eur=3e6) for n in range(30)),
        *(make_player(400 + n, "too few") for n in range(29)),
        make_player(500, None, age=14),
        make_player(501, None, assists=None),
    ]
    rows = records(
        fit_value_effects(create_snapshots_df(spark, valid_rows + edge_case_rows))
    )
    actual = {row["position_group"]: [row[name] for name in RESULTS] for row in rows}

    training_data = pd.DataFrame(valid_rows).assign(
        one=1, square=lambda pdf: pdf.age**2
    )
    design_matrix = training_data[
        ["one", "age", "square", "goals", "assists", "appearances"]
    ]
    target = np.log(training_data.transfer_value_eur)
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(
        design_matrix, target, rcond=None
    )
    r_squared = 1 - residual_ss / (target.var(ddof=0) * len(target))
    assert actual.pop(None) == pytest.approx([*coefficients, r_squared])
    assert actual == dict.fromkeys(
        ["no goals", "two ages", "one value"], [None] * len(RESULTS)
    )


def test_flags_only_injected_anomalies(spark):
    rows = {
        (player_id, week): make_snapshot_row(
            10 * player_id + week,
            player_id,
            7 * week,
            age=20 + player_id % 12,
            appearances=3 * week,
        )
        | {
            "goals": week * (player_id % 3) // 2,
            "assists": None if player_id == 9 else week // 2,
        }
        for player_id in range(100)
        for week in range(1, 8)
    }
    # Synthetic anomalies; the last two are normal for the position but outliers for the player.
    anomalies = {
        (1, 4): ("goals", 900),
        (2, 7): ("age", 140),
        (3, 1): ("transfer_value_eur", -5.0),
        (12, 4): ("age", 30),
        (5, 5): ("appearances", 1),
    }
    for key, (column, value) in anomalies.items():
        rows[key][column] = value
    # This anomalous row is superseded by a valid row loaded later in the same run.
    rows["hidden"], anomalies["hidden"] = rows[20, 4] | {"row_id": -1, "age": 36}, (
        "age",
        36,
    )
    flagged = to_sorted_tuples(
        detect_anomalies(create_snapshots_df(spark, rows.values())), "row_id", "figure"
    )
    assert set(flagged) == {
        (rows[key]["row_id"], column) for key, (column, _) in anomalies.items()
    }


def test_detects_anomalies_injected_into_sample_data(history):
    # Inflate a count, an age and a transfer value, each in about 1 in 150 rows.
    corruptions = {
        "goals": "goals + 200",
        "age": "age + 30",
        "transfer_value_eur": "transfer_value_eur * 1000",
    }
    is_valid = "goals < 100 AND age BETWEEN 15 AND 50 AND transfer_value_eur > 0"
    corrupted_df, injected = history, set()
    for bucket, (column, expression) in enumerate(corruptions.items()):
        is_sampled = F.expr(f"pmod(xxhash64(row_id), 150) = {bucket} AND {is_valid}")
        corrupted_df = corrupted_df.withColumn(
            column, F.when(is_sampled, F.expr(expression)).otherwise(F.col(column))
        )
        injected |= {
            (row_id, column)
            for (row_id,) in to_sorted_tuples(history.where(is_sampled), "row_id")
        }
    before, after = (
        set(to_sorted_tuples(detect_anomalies(df), "row_id", "figure"))
        for df in (history, corrupted_df)
    )
    recall = len(after & injected) / len(injected)
    precision = len((after - before) & injected) / len(after - before)
    assert len(injected) > 300 and recall > 0.9 and precision > 0.9
    assert len({row_id for row_id, _ in before}) < 0.1 * history.count()


def test_anomalies_are_unaffected_by_duplicates_and_key_splitting(
    spark, odd_dir, request
):
    df = datasets.player_snapshots(spark, odd_dir)
    expected = to_sorted_tuples(detect_anomalies(df.distinct()))
    request.getfixturevalue("as_if_huge")
    assert expected
    assert_same_rows(detect_anomalies(df), expected)


def test_approx_distinct_players_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT ['month_group', 'month', 'group', 'all'][grouping(month, position_group) + 1],
            month, position_group, count(*), count(DISTINCT player_id)
        FROM (SELECT *, date_trunc('month', processed_at)::DATE AS month FROM snapshots)
        GROUP BY CUBE (month, position_group)
    """
    exact = {
        row[:4]: row[4]
        for row in run_duckdb_query(prepend_shared_definitions(sql), data_dir)[1]
    }
    estimated = to_sorted_tuples(quality.approx_distinct_players(spark, data_dir))
    assert {row[:4]: row[4] for row in estimated} == pytest.approx(exact, rel=0.05)


def test_approx_value_quantiles_are_within_half_a_percentile(spark, data_dir):
    sql = """
        SELECT position_group, list(transfer_value_eur) FROM player_snapshots
        WHERE transfer_value_eur > 0 GROUP BY position_group
    """
    values_by_group = {
        group: np.array(values) for group, values in run_duckdb_query(sql, data_dir)[1]
    }
    estimated = to_sorted_tuples(quality.approx_value_quantiles(spark, data_dir))
    assert len(estimated) == 6 * len(values_by_group)
    for group, percentile, n_values, value in estimated:
        assert (
            n_values == len(values_by_group[group]) and value in values_by_group[group]
        )
        assert 100 * (values_by_group[group] < value).mean() <= percentile + 0.5
        assert 100 * (values_by_group[group] <= value).mean() >= percentile - 0.5
