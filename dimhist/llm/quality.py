"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, NeurIPS 2007) approximate a Gaussian kernel, which makes
the regression linear. Each partition of the examples computes partial sums of the normal equations,
and only those small matrices are collected to the driver. The sums are kept per fold, so the same
pass also yields the cross-validation models. The classifier is calibrated by isotonic regression on
their out-of-fold scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    floor,
    isnotnull,
    lit,
    pmod,
    posexplode,
    rlike,
    stddev_pop,
    when,
    xxhash64,
)

from dimhist.llm.arrays import to_list_array, to_matrix
from dimhist.llm.text_statistics import compute_text_statistics
from dimhist.llm.words import encode_utf8
from dimhist.sources.scratch import materialize_counted, scratch_scope

_NUM_FOLDS = 4
_PARTS_PER_FOLD = 2
# Floor the standard deviation so that near-constant statistics do not amplify small differences.
_MIN_STDDEV = 0.05
# Ridge scores are grouped into bins of this width before calibration.
_SCORE_STEP = 1 / 256


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel, plus a bias term."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, widths: np.ndarray, count: int, seed: int
    ) -> FourierFeatures:
        """Sample ``count`` features for the kernel ``exp(-|(x - y) / widths|**2 / 2)``."""
        rng = np.random.RandomState(seed)
        frequencies = rng.normal(size=(len(centre), count)) / widths[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, count))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of ``statistics`` into a feature vector."""
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``knots`` and ``chances`` map its ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def accepting_all(cls) -> QualityModel:
        """Return a constant model that gives a score of 1 to any text containing words."""
        num_stats = compute_text_statistics(pa.array([b""])).shape[1]
        features = FourierFeatures.draw(
            np.zeros(num_stats), np.ones(num_stats), count=1, seed=0
        )
        return cls(features, np.zeros(2), np.zeros(1), np.ones(1))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality, or 0 if null or blank."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            ridge_scores = (
                self.features.of(compute_text_statistics(texts)) @ self.weights
            )
            return pa.array(np.interp(ridge_scores, self.knots, self.chances).round(9))

        return when(_has_words(text), quality(encode_utf8(text))).otherwise(0.0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 50_000,
    features: int = 256,
    bandwidth: float = 1.5,
    penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a classifier on ``docs`` labelled good (1) or bad (0), using only text features.

    Null ids, other label values and blank texts are ignored. Rows with the same id are merged into
    one example with their mean label. If there are no examples, the model accepts every text.

    Args:
        max_examples: Maximum number of labels to use, sampled by a hash of their id. This bounds
            the size of the broadcast that avoids shuffling the text.
        features: The number of random features.
        bandwidth: The kernel width, as a multiple of an example's typical distance from the mean.
        penalty: The ridge regularisation strength.
    """
    with scratch_scope(docs.sparkSession):
        texts = docs.select(id, text).toDF("id", "text")
        labels_df = labels.select(id, label)
        examples, count = materialize_counted(
            _build_examples(texts, labels_df, max_examples, seed)
        )
        if not count:
            return QualityModel.accepting_all()
        means, stddevs = _compute_moments(examples)
        widths = np.maximum(stddevs, _MIN_STDDEV) * bandwidth * np.sqrt(len(means))
        feature_map = FourierFeatures.draw(means, widths, features, seed)
        fold_sums = _normal_equations(examples, feature_map)
        total_sums = fold_sums.sum(axis=0)
        cv_weights = np.array(
            [_solve_ridge(total_sums - fold, penalty) for fold in fold_sums]
        )
        calibration = _fit_calibration(examples, feature_map, cv_weights)
        return QualityModel(
            feature_map, _solve_ridge(total_sums, penalty), *calibration
        )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing sequence to ``values`` by pooling adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights, strict=True):
        size = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((mean, weight, size))
    return np.array([mean for mean, _, size in pools for _ in range(size)])


def _has_words(text: Column | str) -> Column:
    return rlike(text, lit(r"\S"))


def _build_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Compute each example's ``statistics``, ``label`` and ``fold``. Duplicates share a fold."""

    @arrow_udf("array<double>")
    def compute_stats(texts: pa.Array) -> pa.Array:
        stats = compute_text_statistics(texts)
        return to_list_array(stats.ravel(), np.arange(len(stats) + 1) * stats.shape[1])

    labels_df = labels.toDF("id", "label").withColumn(
        "label", col("label").cast("double")
    )
    sampled_labels = (
        labels_df.filter(isnotnull("id") & col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64(lit(seed), "id"), "id")
        .limit(max_examples)
    )
    return (
        texts.filter(_has_words("text"))
        .join(broadcast(sampled_labels), "id")
        .select("id", "label", compute_stats(encode_utf8("text")).alias("statistics"))
        .groupBy("id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .withColumn("fold", pmod(xxhash64("statistics"), _NUM_FOLDS))
    )


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Compute the mean and standard deviation of each text statistic."""
    exploded = examples.select(posexplode("statistics").alias("position", "value"))
    moments = exploded.groupBy("position").agg(avg("value"), stddev_pop("value"))
    return np.array(sorted(moments.collect())).T[1:]


def _normal_equations(examples: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix ``X.T @ X``, with ``X.T @ y`` appended as the last column."""

    def sum_part(part: pa.Table) -> pa.Table:
        features = feature_map.of(to_matrix(part["statistics"]))
        sums = features.T @ np.column_stack([features, part["label"].to_numpy()])
        return pa.table({"fold": part["fold"][:1], "sums": [sums.tobytes()]})

    parts = examples.withColumn("part", pmod(xxhash64("id"), _PARTS_PER_FOLD))
    partial_sums = parts.groupBy("fold", "part").applyInArrow(
        sum_part, "fold long, sums binary"
    )
    num_features = len(feature_map.phases) + 1
    fold_sums = np.zeros((_NUM_FOLDS, num_features, num_features + 1))
    for fold, sums in partial_sums.collect():
        fold_sums[fold] += np.frombuffer(sums).reshape(num_features, num_features + 1)
    return fold_sums


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    gram, rhs = equations[:, :-1], equations[:, -1]
    return np.linalg.solve(gram + penalty * np.eye(len(gram)), rhs)


def _fit_calibration(
    examples: DataFrame, feature_map: FourierFeatures, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending out-of-fold ridge scores and the isotonic fit of their positive rates."""

    @arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        weighted = feature_map.of(to_matrix(statistics)) * cv_weights[folds.to_numpy()]
        return pa.array(weighted.sum(axis=1).clip(-1, 2))

    scored = examples.select(
        "label", score_out_of_fold("statistics", "fold").alias("score")
    )
    bins = scored.groupBy(floor(col("score") / _SCORE_STEP))
    bin_stats = bins.agg(avg("score"), avg("label"), F.count("*")).collect()
    _, knots, positive_rates, counts = np.array(sorted(bin_stats)).T
    return knots, isotonic_regression(positive_rates, counts)
