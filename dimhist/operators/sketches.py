"""Estimates for sizing merges and profiling histories. Sketches are shuffled instead of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from dimhist.functions.text import coalesce_unknown
from dimhist.functions.times import MICROS_PER_DAY, column_to_micros
from dimhist.operators.timeline import aggregate_before, with_window_columns
from dimhist.spec import Layout

# Distinct counts use HyperLogLog sketches with 2 ** 14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14

# Each scan task sends one sketch per group to the task that merges them, so tables with very many
# splits are coalesced into fewer, longer tasks.
_MAX_SKETCHES_PER_GROUP = 16_384


def estimate_key_counts(
    feed: DataFrame, keys: Sequence[str], batch_col: str
) -> DataFrame:
    """Return exact ``source_rows`` and estimated ``batch_keys`` and ``keys_so_far`` per batch."""
    # Hash first so the sketch accepts any key, including empty strings, which it would ignore.
    sketch = hll_sketch_agg(xxhash64(*keys), _SKETCH_BITS).alias("__keys")
    batches = _coalesce_and_group(feed, batch_col).agg(
        count("*").alias("source_rows"), sketch
    )
    preceding_union = aggregate_before(col("__keys"), hll_union_agg, _union_sketches)
    return with_window_columns(
        batches, [batch_col], {"__earlier": preceding_union}
    ).select(
        batch_col,
        "source_rows",
        hll_sketch_estimate("__keys").alias("batch_keys"),
        hll_sketch_estimate(_union_sketches(col("__keys"), col("__earlier"))).alias(
            "keys_so_far"
        ),
    )


def find_heavy_hitters(
    feed: DataFrame, key_col: str, batch_col: str, share: float = 0.01
) -> DataFrame:
    """Return keys with at least ``share`` of a batch's rows, with ``batch_rows`` and ``est_rows``.

    The per-batch frequent-items sketch has an error below a tenth of ``share``, so all such keys
    are found and none below half of ``share`` is reported.
    """
    report_threshold = 0.75 * share
    top_k = call_function(
        "approx_top_k", col(key_col), lit(ceil(2 / share)), lit(ceil(40 / share))
    )
    return (
        _coalesce_and_group(feed, batch_col)
        .agg(count("*").alias("batch_rows"), top_k.alias("__top"))
        .select(batch_col, inline("__top").alias(key_col, "est_rows"), "batch_rows")
        .filter(col("est_rows") >= report_threshold * col("batch_rows"))
        .select(batch_col, key_col, "batch_rows", "est_rows")
    )


def lifetime_quantiles(
    dimension: DataFrame,
    layout: Layout,
    group_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 1000,
) -> DataFrame:
    """Count closed ``versions`` and estimate quantiles of their lifetime in days per ``group_col``.

    ``quantiles`` maps column names to fractions. The rank error is at most ``1 / accuracy``.
    """
    closed = dimension.filter(~col(layout.flag) & (col(layout.end) > col(layout.start)))
    lifetime_days = (
        column_to_micros(closed, layout.end) - column_to_micros(closed, layout.start)
    ) / MICROS_PER_DAY
    estimates = percentile_approx(lifetime_days, list(quantiles.values()), accuracy)
    return _coalesce_and_group(
        closed, coalesce_unknown(group_col).alias(group_col)
    ).agg(
        count("*").alias("versions"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def _coalesce_and_group(df: DataFrame, group_col: Column | str) -> GroupedData:
    return df.coalesce(_MAX_SKETCHES_PER_GROUP).groupBy(group_col)


def _union_sketches(one: Column, other: Column) -> Column:
    return hll_union(one, other, allowDifferentLgConfigK=True)
