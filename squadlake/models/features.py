"""Feature engineering shared by the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.numbers import signed_log
from squadlake.operators.lookup import join_lookup
from squadlake.operators.snapshots import get_current_players
from squadlake.workspace import pin

YOUNGEST, OLDEST = 15, 50
PROFILE_COLUMNS = ("age", "goals", "assists", "appearances", "log_value")
_DEFAULT_AGE = 26
# Target encoding smoothing: each category gets this many pseudo-observations at the global mean.
_PRIOR_ROWS = 3


def get_valid_players(snapshots: DataFrame) -> DataFrame:
    """Return current players with valid age, assists and value, including `PROFILE_COLUMNS`."""
    value = F.col("transfer_value_eur")
    players = get_current_players(
        snapshots, "position_group", *PROFILE_COLUMNS[:-1], "transfer_value_eur"
    )
    is_valid = (
        F.col("age").between(YOUNGEST, OLDEST) & (F.col("assists") >= 0) & (value > 0)
    )
    return players.where(is_valid).withColumn("log_value", F.log(value))


def standardise_players(snapshots: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return valid players with a z-score per profile column, and the z-score column names."""
    players = pin(get_valid_players(snapshots))
    moments = players.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in PROFILE_COLUMNS)
    ).first()
    z_scores = {
        f"z_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_COLUMNS, moments)
    }
    return players.withColumns(z_scores), list(z_scores)


def with_target_encoding(
    df: DataFrame,
    train: DataFrame,
    categorical_cols: Sequence[str],
    targets: Sequence[Column],
) -> tuple[DataFrame, list[Column]]:
    """Target-encode categorical columns as smoothed offsets from each target's training mean.

    Every category, including null, gets its own encoding regardless of cardinality. Categories
    unseen in training encode to zero. Returns the DataFrame with the encodings joined on, and the
    feature expressions that read them.
    """
    means = [mean or 0.0 for mean in train.agg(*map(F.avg, targets)).first()]
    encodings = [
        F.sum(target - mean) / (F.count("*") + _PRIOR_ROWS)
        for target, mean in zip(targets, means)
    ]
    feature_cols = []
    for column in categorical_cols:
        encoded_names = [f"{column}_effect_{index}" for index in range(len(targets))]
        lookup = train.groupBy(column).agg(*encodings).toDF(column, *encoded_names)
        df = join_lookup(df, lookup, [column])
        feature_cols += map(F.zeroifnull, encoded_names)
    return df, feature_cols


def build_age_features() -> list[Column]:
    """Build quadratic age features. Null or invalid ages are flagged and imputed with a default."""
    centred_age = F.when(
        F.col("age").between(YOUNGEST, OLDEST), F.col("age") - _DEFAULT_AGE
    )
    return [
        F.zeroifnull(centred_age),
        F.zeroifnull(centred_age * centred_age),
        centred_age.isNull(),
    ]


def build_count_features() -> list[Column]:
    """Build signed-log features for goals, assists, appearances and per-game rates."""
    goals, assists, games = (
        F.zeroifnull(name) for name in ("goals", "assists", "appearances")
    )
    rates = [count / (games + 2.0) for count in (goals, assists)]
    return [signed_log(term) for term in (goals, assists, games, *rates)]


def build_value_features() -> list[Column]:
    """Build the log of market value in millions and a missing-value indicator."""
    value = F.col("transfer_value_eur")
    return [F.zeroifnull(F.log(value) - F.log(F.lit(1e6))), value <= 0]
