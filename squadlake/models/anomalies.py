"""Detect observations that are likely data provider errors.

Each metric is checked twice: against other players in the same position, and against the player's
own previous and next observations. The normal range for each check is estimated per position from
percentiles, which are robust to the outliers being detected.

A *signal* is the statistic a check computes for a metric. It is scaled so that one unit is the
minimum assumed spread, which avoids flagging small differences in positions with low variance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions import dates
from squadlake.functions.numbers import clamp, signed_log
from squadlake.operators.lookup import join_lookup
from squadlake.operators.snapshots import get_player_observations
from squadlake.operators.timeline import lead, lag
from squadlake.workspace import pin

_VALUE_COLUMN = "transfer_value_eur"
_COUNT_COLUMNS = ("goals", "assists", "appearances")
METRIC_COLUMNS = ("age", *_COUNT_COLUMNS, _VALUE_COLUMN)
CHECKS = [
    (metric, baseline)
    for baseline in ("position", "history")
    for metric in METRIC_COLUMNS
]

_ID_COLUMNS = ("row_id", "player_id", "team_id", "processed_at")
_PERCENTILES = [0.05, 0.5, 0.95]
_BINS_PER_UNIT = 50


def detect_anomalies(snapshots: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return one row per distinct input row, anomalous metric and check that flagged it.

    ``score`` is the signal's distance from the position's median, divided by the distance from the
    median to the 5th or 95th percentile on the same side (floored at 1).
    """
    observations = pin(_with_signals(snapshots))
    joined = join_lookup(
        observations, _compute_signal_percentiles(observations), ["position"]
    )
    checks = joined.select("*", F.posexplode("signals").alias("check", "signal"))

    signal = F.col("signal")
    p5, median, p95 = (F.get(F.col("norms")[F.col("check")], i) for i in range(3))
    spread = F.when(signal > median, p95 - median).otherwise(median - p5)
    score = F.abs(signal - median) / F.greatest(spread, F.lit(1.0))
    metrics, baselines = zip(*CHECKS)
    return checks.where(score > threshold).select(
        *_ID_COLUMNS,
        F.get(F.lit(list(metrics)), "check").alias("figure"),
        F.get(F.array(*metrics), "check").alias("value"),
        F.get(F.lit(list(baselines)), "check").alias("compared_with"),
        score.alias("score"),
    )


def _with_signals(snapshots: DataFrame) -> DataFrame:
    """Return distinct rows with a ``signals`` array holding one signal per entry in `CHECKS`.

    Multiple rows for a player in one run are all compared with the same adjacent observations.
    """
    with_season = snapshots.withColumn("season", dates.season("processed_at"))
    transformed = F.struct(
        "season",
        *(_transform_metric(metric).alias(metric) for metric in METRIC_COLUMNS),
    )
    deviations = F.struct(
        *(
            _compute_neighbour_deviation(metric).alias(metric)
            for metric in METRIC_COLUMNS
        )
    )
    timeline = (
        get_player_observations(with_season, "season", *METRIC_COLUMNS)
        .with_columns(before=lag(transformed), after=lead(transformed))
        .with_values(strays=deviations)
        .with_columns(strays_before=lag("strays"), strays_after=lead("strays"))
    )
    signals = F.array(
        *map(_compute_position_signal, METRIC_COLUMNS),
        *map(_compute_history_signal, METRIC_COLUMNS),
    )
    join_keys = ["player_id", "processed_at"]
    neighbours = timeline.rows.select(
        *join_keys, "before", "after", "strays_before", "strays_after"
    )
    distinct_rows = with_season.select(
        *_ID_COLUMNS, "position", "season", *METRIC_COLUMNS
    ).distinct()
    joined = distinct_rows.join(neighbours.hint("merge"), join_keys).withColumn(
        "strays", deviations
    )
    return joined.select(
        *_ID_COLUMNS, "position", *METRIC_COLUMNS, signals.alias("signals")
    )


def _transform_metric(figure: str) -> Column:
    """Convert a metric to a stable scale: implied birth date for age, logarithm for value."""
    if figure == "age":
        return F.unix_date(dates.utc_date("processed_at")) / 365.25 - F.col("age")
    return (
        F.log(_VALUE_COLUMN)
        if figure == _VALUE_COLUMN
        else F.col(figure).cast("double")
    )


def _get_adjacent_value(neighbour_col: str, figure: str) -> Column:
    """Return the transformed metric from ``before`` or ``after`` (same season only for counts)."""
    value = F.col(neighbour_col)[figure]
    return (
        F.when(F.col(neighbour_col)["season"] == F.col("season"), value)
        if figure in _COUNT_COLUMNS
        else value
    )


def _compute_neighbour_deviation(figure: str) -> Column:
    """Compute how far a metric falls outside the range spanned by its adjacent observations."""
    current = _transform_metric(figure)
    before = _get_adjacent_value("before", figure)
    after = _get_adjacent_value("after", figure)
    # Halve the deviation when there is only one neighbour, since either value could be wrong.
    weight = F.when(before.isNull() | after.isNull(), 0.5).otherwise(1.0)
    if figure in _COUNT_COLUMNS:
        # Counts reset to zero each season and have no upper bound after the last observation.
        before = F.zeroifnull(before)
        after = F.coalesce(after, F.lit(float("inf")))
    return weight * F.abs(
        current - clamp(current, F.least(before, after), F.greatest(before, after))
    )


def _compute_history_signal(figure: str) -> Column:
    """Return the scaled deviation if it is a local maximum, and zero otherwise.

    A bad value also inflates its neighbours' deviations, so only the largest is kept.
    """
    deviation = F.col("strays")[figure]
    neighbour_max = F.greatest(
        F.col("strays_before")[figure], F.col("strays_after")[figure]
    )
    return F.when(deviation <= neighbour_max, 0.0).otherwise(deviation) / (
        0.3 if figure in _COUNT_COLUMNS else 0.5
    )


def _compute_position_signal(figure: str) -> Column:
    value = F.col(figure)
    if figure == _VALUE_COLUMN:
        return F.when(value != 0, F.log1p(F.greatest(value, F.lit(0.0))))
    if figure in ("goals", "assists"):
        # Smooth the rate with a pseudocount of games so that one early goal is not an outlier.
        smoothed_games = (
            F.greatest("appearances", _get_adjacent_value("before", "appearances"))
            + 3.0
        )
        return value / smoothed_games / 0.15
    return value / (2 if figure == "age" else 10)


def _compute_signal_percentiles(observations: DataFrame) -> DataFrame:
    """Compute a map from check index to signal percentiles for each position.

    Percentiles are estimated from a log-binned histogram, which stays small at any player count.
    """
    signals = observations.select(
        "position", F.posexplode("signals").alias("check", "signal")
    )
    binned = F.sinh(
        F.rint(signed_log(F.col("signal")) * _BINS_PER_UNIT) / _BINS_PER_UNIT
    )
    return (
        signals.dropna(subset="signal")
        .groupBy("position", "check", binned.alias("bin"))
        .count()
        .groupBy("position", "check")
        .agg(F.percentile("bin", _PERCENTILES, F.col("count")).alias("percentiles"))
        .groupBy("position")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("check", "percentiles"))).alias(
                "norms"
            )
        )
    )
