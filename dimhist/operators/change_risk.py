"""Predict from a dimension's history which keys are likely to get a new version soon."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    floor,
    lit,
    log1p,
    struct,
    timestamp_add,
)
from pyspark.sql.types import TimestampNTZType

from dimhist.functions.times import (
    MICROS_PER_DAY,
    Time,
    column_to_micros,
    time_literal,
    to_micros,
)
from dimhist.sources.scratch import materialize
from dimhist.spec import Layout

# Per-key features as of a cutoff. All are small integers, so many keys share a feature vector.
_FEATURES = ("__versions", "__recent_versions", "__age_weeks")
_REGULARISATION = 1e-3


def predict_change_risk(
    dimension: DataFrame, layout: Layout, cutoff: Time, months: int = 3
) -> DataFrame:
    """Score each key known at ``cutoff`` with the probability of a new version within ``months``.

    ``score`` is the prediction and ``changed`` is the observed outcome, for evaluation. The model
    is a logistic regression trained on features as of ``months`` before the cutoff, labelled by
    whether the key changed between then and the cutoff. It only uses start times before the cutoff.
    """
    starts = dimension.select(
        *layout.keys, column_to_micros(dimension, layout.start).alias("__start")
    )
    boundaries = [_add_months(cutoff, offset * months) for offset in (-2, -1, 0, 1)]
    key_features = materialize(
        starts.distinct()
        .groupBy(*layout.keys)
        .agg(
            _build_features_and_label(*boundaries[:3]).alias("__then"),
            _build_features_and_label(*boundaries[1:]).alias("__now"),
        )
    )
    has_history = col("__versions") > 0
    score = _fit_score_model(key_features.select("__then.*").filter(has_history))
    scoring_df = key_features.select(*layout.keys, "__now.*").filter(has_history)
    return scoring_df.select(*layout.keys, "changed", score.alias("score"))


def _add_months(time: Time, months: int) -> Column:
    ntz_type = TimestampNTZType()
    shifted = timestamp_add("MONTH", lit(months), time_literal(time, ntz_type))
    return to_micros(shifted, ntz_type)


def _build_features_and_label(
    lookback_start: Column, cutoff: Column, horizon: Column
) -> Column:
    """Aggregate a key's features at ``cutoff`` and whether it changed between then and ``horizon``."""
    start = col("__start")
    before_cutoff = start < cutoff
    return struct(
        count_if(before_cutoff).alias("__versions"),
        count_if(before_cutoff & (start >= lookback_start)).alias("__recent_versions"),
        floor((cutoff - F.min(start)) / (7 * MICROS_PER_DAY)).alias("__age_weeks"),
        (count_if(~before_cutoff & (start < horizon)) > 0).alias("changed"),
    )


def _fit_score_model(examples: DataFrame) -> Column:
    """Fit on one weighted row per distinct example, and return the model as a column expression."""
    features = [log1p(name) for name in _FEATURES]
    weighted_examples = materialize(examples.groupBy(*_FEATURES, "changed").count())
    label_counts = dict(
        weighted_examples.groupBy("changed").agg(F.sum("count")).collect()
    )
    if len(label_counts) < 2:
        # Training needs both classes: fall back to the smoothed base odds times the version count.
        odds = (
            col("__versions")
            * (label_counts.get(True, 0) + 1)
            / (label_counts.get(False, 0) + 1)
        )
        return odds / (1 + odds)

    training_df = weighted_examples.select(
        array_to_vector(array(*features)).alias("features"),
        col("changed").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=_REGULARISATION).fit(
        training_df
    )
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    log_odds = sum(
        (weight * feature for weight, feature in terms), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))
