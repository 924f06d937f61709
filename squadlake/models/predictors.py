"""Predict market values, position groups and next-season performance."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlake.functions.numbers import signed_log
from squadlake.models import features, training
from squadlake.models.training import FitResult
from squadlake.operators.snapshots import get_current_players, get_season_end_records
from squadlake.workspace import pin

POSITION_GROUPS = ("Keepers", "Defence", "Midfield", "Attack")
MIN_GAMES_FOR_RATE = 10
_ORDINARY_RATES = 3
_PLAYER_COLUMNS = (
    "position",
    "position_group",
    "age",
    "goals",
    "assists",
    "appearances",
    "transfer_value_eur",
)


def estimate_values(snapshots: DataFrame) -> FitResult:
    """Estimate each current player's market value. Error metrics are on the log scale."""
    value = F.col("transfer_value_eur")
    players = get_current_players(snapshots, *_PLAYER_COLUMNS)
    players = pin(players.withColumn("split", training.split(value > 0, "unknown")))
    train = training.filter_split(players, "train")
    players, encoded_cols = features.with_target_encoding(
        players, train, ["position", "position_group"], [F.log(value)]
    )
    feature_cols = [
        *features.build_age_features(),
        *features.build_count_features(),
        *encoded_cols,
    ]
    result = training.fit_regression(
        players, feature_cols, F.log(value), "Log market value"
    )
    estimate = F.exp("prediction").alias("predicted_value_eur")
    return result._replace(
        predictions=result.predictions.select("player_id", "split", value, estimate)
    )


def classify_groups(snapshots: DataFrame) -> FitResult:
    """Classify each current player into one of four position groups using logistic regression."""
    groups = F.lit(list(POSITION_GROUPS))
    label = (F.array_position(groups, F.col("position_group")) - 1).cast("double")
    players = pin(
        get_current_players(snapshots, *_PLAYER_COLUMNS).withColumns(
            {"label": label, "split": training.split(label >= 0, "unlabelled")}
        )
    )
    train = training.filter_split(players, "train")
    if train.isEmpty():
        scored = players.withColumns(
            {"prediction": F.lit(0.0), "confidence": F.lit(1 / len(POSITION_GROUPS))}
        )
    else:
        one_hot_labels = [
            (F.col("label") == i).cast("double") for i in range(len(POSITION_GROUPS))
        ]
        players, encoded_cols = features.with_target_encoding(
            players, train, ["position"], one_hot_labels
        )
        feature_cols = [
            *encoded_cols,
            *features.build_age_features(),
            *features.build_count_features(),
            *features.build_value_features(),
        ]
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=30, tol=1e-4
        )
        model = estimator.fit(
            training.with_features(
                training.filter_split(players, "train"), feature_cols
            )
        )
        scored = model.transform(
            training.with_features(players, feature_cols)
        ).withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))
    predicted_group = F.get(groups, F.col("prediction").cast("int")).alias(
        "predicted_group"
    )
    predictions = scored.select(
        "player_id", "split", "position_group", predicted_group, "confidence"
    )
    is_correct = F.col("predicted_group") == F.col("position_group")
    test_metrics = training.filter_split(predictions, "test").agg(
        F.count("*").alias("n_test"),
        F.avg(is_correct.cast("int")).alias("test_accuracy"),
    )
    return training.log_fit_result("Position group", predictions, test_metrics)


def forecast_rates(snapshots: DataFrame) -> FitResult:
    """Forecast next-season goals plus assists per game for each player and season."""
    games, rate = F.col("appearances"), F.col("rate")
    season_ends = get_season_end_records(snapshots, *_PLAYER_COLUMNS)
    season_rates = season_ends.where(
        (games >= MIN_GAMES_FOR_RATE) & F.isnotnull("assists")
    ).withColumn("rate", (F.col("goals").cast("long") + F.col("assists")) / games)
    next_season_window = (
        Window.partitionBy("player_id").orderBy("season").rangeBetween(1, 1)
    )
    labelled = season_rates.withColumn(
        "next_rate", F.max(rate).over(next_season_window)
    )
    seasons = pin(
        labelled.withColumn("split", training.split(F.isnotnull("next_rate"), "open"))
    )

    # Keep a few extreme outliers from dominating the fit: log-compress rates above the typical
    # range, and downweight season pairs as the gap between their rates grows.
    compressed_rate = _ORDINARY_RATES * signed_log(rate / _ORDINARY_RATES)
    next_rate = F.col("next_rate")
    weight = 1 / (1 + F.pow(next_rate - compressed_rate, 4))
    seasons, encoded_cols = features.with_target_encoding(
        seasons,
        training.filter_split(seasons, "train"),
        ["position"],
        [signed_log(next_rate)],
    )
    feature_cols = [
        compressed_rate,
        compressed_rate * MIN_GAMES_FOR_RATE / games,
        *features.build_age_features(),
        *features.build_value_features(),
        *encoded_cols,
    ]
    result = training.fit_regression(
        seasons, feature_cols, next_rate, "Next season's rate", weight
    )
    forecast = F.col("prediction").alias("predicted_rate")
    columns = ("player_id", "season", "split", "rate", "next_rate", forecast)
    return result._replace(predictions=result.predictions.select(*columns))
