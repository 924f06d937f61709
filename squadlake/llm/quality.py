"""Ranks documents by quality with a Bradley-Terry model and filters them at a quantile cutoff.

A text's *strength* is a weighted sum of its features. One text is preferred over another with
probability sigmoid(strength difference), so the weights minimise a logistic loss on the feature
differences of preference pairs. Only training uses a sample; the quantile covers every document.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.llm.frames import map_texts
from squadlake.llm.quality_features import N_FEATURES, extract_text_features
from squadlake.operators.columns import unique_column_name
from squadlake.workspace import pin_as_table

PASS_THRESHOLD = 0.3
_PASS_LOGIT = math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
# Quantisation step for strengths. Features are bounded, so the number of distinct strengths is too.
_RESOLUTION = 2.0**-10
_MIN_SLOPE = 1e-3


class QualityRanker(NamedTuple):
    """Feature weights, plus calibration parameters estimated from labels.

    ``slope`` and ``intercept`` convert a strength to the log-odds that a text is good.
    ``poor_flagged`` and ``good_flagged`` are the fractions of each class below `pass_strength`,
    i.e. the true and false positive rates for detecting poor texts.
    """

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    poor_flagged: float = 1.0
    good_flagged: float = 0.0

    @property
    def pass_strength(self) -> float:
        """The strength at which a text is good with probability `PASS_THRESHOLD`."""
        return (_PASS_LOGIT - self.intercept) / self.slope

    def poor_share(self, flagged_share: float) -> float:
        """Estimate a corpus's fraction of poor texts from the fraction below `pass_strength`."""
        rate_diff = self.poor_flagged - self.good_flagged
        adjusted = (
            (flagged_share - self.good_flagged) / rate_diff
            if rate_diff > 0
            else flagged_share
        )
        return float(np.clip(adjusted, 0, 1))

    def strength(self, text_col: str = "text") -> Column:
        """Return the strength of each text, treating null as empty."""
        weights = self.weights

        def compute_strengths(texts: pa.Array) -> pa.Array:
            weighted_sums = (extract_text_features(texts) * weights).sum(axis=1)
            return pa.array(np.round(weighted_sums / _RESOLUTION) * _RESOLUTION)

        return map_texts(compute_strengths, text_col, pa.float64())


def fit_preferences(
    pairs: DataFrame, max_pairs: int = 50_000, seed: int = 0
) -> QualityRanker:
    """Fit a ranker on up to ``max_pairs`` (better, worse) text pairs, sampled by hash.

    Preferences give no absolute quality threshold, so pass a ``reject_share`` to `with_verdict`.
    """
    sample_key = F.xxhash64(F.lit(seed), "better", "worse").alias("lot")
    pair_features = pairs.select(
        sample_key,
        *(_extract_features(side).alias(side) for side in ("better", "worse")),
    )
    sample = pair_features.orderBy("lot").limit(max_pairs).toArrow()
    return QualityRanker(
        _fit_bradley_terry(_to_matrix(sample["better"]) - _to_matrix(sample["worse"]))
    )


def fit_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    pairs_per_example: int = 8,
    seed: int = 0,
) -> QualityRanker:
    """Fit a ranker on ``labels`` (doc_id, quality), preferring any text labelled 1 to any 0.

    Training draws random pairs from up to ``max_examples`` labelled texts, sampled by hash. Null
    ids and other label values are ignored; duplicate labels or rows count once. If either class is
    missing, no pairs can be formed and every text gets the smoothed prior odds of the labels.
    """
    sample_key = F.xxhash64(
        F.lit(seed), F.col("doc_id").cast("string"), F.col("quality") == 1
    )
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.select("doc_id", "quality")
        .distinct()
        .orderBy(sample_key)
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = labelled.select(
        sample_key.alias("lot"), "quality", _extract_features("text").alias("features")
    )
    sample = (
        examples.distinct().orderBy("lot", "features").limit(max_examples).toArrow()
    )

    features = _to_matrix(sample["features"])
    is_good = sample["quality"].to_numpy() == 1
    good, poor = features[is_good], features[~is_good]
    if not len(good) or not len(poor):
        return QualityRanker(
            np.zeros(N_FEATURES), intercept=math.log((len(good) + 1) / (len(poor) + 1))
        )
    rng = np.random.default_rng(seed)
    n_pairs = pairs_per_example * len(features)
    weights = _fit_bradley_terry(rng.choice(good, n_pairs) - rng.choice(poor, n_pairs))

    # Platt scaling: smoothed targets keep the slope finite when the classes are separable.
    targets = np.where(is_good, (len(good) + 1) / (len(good) + 2), 1 / (len(poor) + 2))
    inputs = np.column_stack([features @ weights, np.ones(len(features))])
    slope, intercept = _fit_logistic_regression(inputs, targets, penalty=1e-6)
    ranker = QualityRanker(weights, max(float(slope), _MIN_SLOPE), float(intercept))
    is_flagged = features @ weights < ranker.pass_strength
    return ranker._replace(
        poor_flagged=is_flagged[~is_good].mean(),
        good_flagged=is_flagged[is_good].mean(),
    )


def with_verdict(
    rated: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 to keep) to rows that have a ``strength``.

    Rows at or below the ``reject_share`` quantile of all strengths are rejected, including ties.
    Scores increase with strength and equal `PASS_THRESHOLD` at the cutoff. ``reject_share``
    defaults to the corpus's `QualityRanker.poor_share`, so no rows of a clean corpus are rejected.
    """
    rated = pin_as_table(rated)
    cutoff = _compute_cutoff(rated, "strength", ranker, reject_share)
    logit = ranker.slope * (F.col("strength") - cutoff) + _PASS_LOGIT
    scored = rated.withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored.withColumn(
        "predicted", (F.col("score") >= PASS_THRESHOLD).cast("int")
    )


def filter_by_quality(
    docs: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that `with_verdict` would keep, with the schema unchanged."""
    strength_col = unique_column_name("strength", docs)
    rated = pin_as_table(docs.withColumn(strength_col, ranker.strength()))
    return rated.where(
        F.col(strength_col) > _compute_cutoff(rated, strength_col, ranker, reject_share)
    ).drop(strength_col)


def _compute_cutoff(
    rated: DataFrame,
    strength_col: str,
    ranker: QualityRanker,
    reject_share: float | None,
) -> float:
    """Return `pass_strength`, clipped to lie between the exact quantile and the next strength."""
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be between 0 and 1")
    histogram = rated.groupBy(strength_col).count().toArrow().sort_by(strength_col)
    values = np.concatenate([[-np.inf], histogram[strength_col].to_numpy(), [np.inf]])
    cumulative_counts = np.concatenate([[0], np.cumsum(histogram["count"].to_numpy())])
    cdf = cumulative_counts / max(cumulative_counts[-1], 1)
    calibrated_cutoff = ranker.pass_strength
    if reject_share is None:
        reject_share = ranker.poor_share(
            cdf[np.searchsorted(values, calibrated_cutoff) - 1]
        )
    quantile_idx = min(np.searchsorted(cdf, reject_share), len(cdf) - 1)
    margin = _RESOLUTION / 2
    return float(
        np.clip(
            calibrated_cutoff,
            values[quantile_idx] + margin,
            values[quantile_idx + 1] - margin,
        )
    )


def _extract_features(text_col: str) -> Column:
    def to_feature_lists(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * N_FEATURES
        return pa.ListArray.from_arrays(
            offsets, extract_text_features(texts).ravel().astype(np.float32)
        )

    return map_texts(to_feature_lists, text_col, pa.list_(pa.float32()))


def _to_matrix(feature_lists: pa.ChunkedArray) -> np.ndarray:
    return (
        feature_lists.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
        .astype(float)
    )


def _fit_bradley_terry(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit Bradley-Terry weights to pairwise feature differences (better minus worse)."""
    return _fit_logistic_regression(
        feature_diffs, np.ones(len(feature_diffs)), penalty=0.1
    )


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise L2-regularised logistic loss using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (probs - targets) + penalty * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
