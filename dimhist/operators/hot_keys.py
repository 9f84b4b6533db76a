"""Detect and handle data skew caused by hot keys, which have too many rows for one task.

Aggregations tolerate hot keys because they partially aggregate before the shuffle. Window
functions do not, so every operator that uses one routes hot keys through a separate, equivalent
code path. Which keys are detected as hot therefore affects a job's performance, never its output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from dimhist.settings import HOT_KEY_ROWS

# Caps everything that is collected or broadcast for hot keys. Keys outside the most frequent ones
# each hold less than 1 / MAX_HOT_KEYS of the rows, and stay on the regular code path.
MAX_HOT_KEYS = 10_000

# The sample fraction is chosen so that a key at the threshold is sampled about this many times.
_SIGHTINGS_AT_THRESHOLD = 100

# Ranges are exploded in chunks of this size, so that a long range is spread across tasks.
_NUMBERS_PER_CHUNK = 4096


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a table's ``keys`` columns, stored as 64-bit hashes.

    ``table_rows`` and ``hot_rows`` are estimated row counts for the whole table and its hot keys.
    """

    keys: Sequence[str]
    table_rows: int
    hashes: Sequence[int] = ()
    hot_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys."""
        return xxhash64(*self.keys).isin(*self.hashes)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into regular-key rows and hot-key rows. Each row is in exactly one."""
        if not self:
            return rows, rows.limit(0)
        return rows.filter(~self.is_hot), rows.filter(self.is_hot)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate which keys are hot, using one scan of the key columns and a minimal shuffle."""
    return hot_keys_among(sample_for_hot_keys(rows.select(*keys)), keys)


def sample_for_hot_keys(rows: DataFrame) -> DataFrame:
    """Return a sample of ``rows`` just large enough to detect hot keys."""
    return rows.sample(_sample_fraction(rows), seed=0)


def hot_keys_among(sightings: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate a table's hot keys from ``sightings``, a sample drawn by ``sample_for_hot_keys``."""
    threshold = HOT_KEY_ROWS.of(sightings.sparkSession)
    fraction = _sample_fraction(sightings)
    sightings = sightings.select(xxhash64(*keys).alias("hash"))
    estimated_counts = sightings.rollup("hash").agg(
        (count("*") / fraction).cast("long").alias("rows")
    )
    above_threshold = estimated_counts.filter(col("rows") > threshold).orderBy(
        desc("rows")
    )
    counts_by_hash = dict(above_threshold.take(MAX_HOT_KEYS + 1))
    table_rows = counts_by_hash.pop(None, 0)
    return HotKeys(
        keys, table_rows, tuple(counts_by_hash), sum(counts_by_hash.values())
    )


def with_key_aggregates(
    rows: DataFrame, hot: HotKeys, *steps: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregate columns to every row.

    Each step maps new column names to aggregates, which may use the columns of earlier steps.
    Regular keys need one shuffle for all steps. Hot-key rows are not shuffled at all: their
    aggregates, at most ``MAX_HOT_KEYS`` rows, are added with a broadcast join.
    """
    regular_df, hot_df = hot.split(rows)
    # Repartition first to keep the aggregates' input expressions out of the shuffle.
    regular_df = regular_df.repartition(*hot.keys)
    key_window = Window.partitionBy(*hot.keys)
    for step in steps:
        regular_df = regular_df.withColumns(
            {name: step[name].over(key_window) for name in step}
        )
    if not hot:
        return regular_df
    hot_df = hot_df.withColumn("__key", struct(*hot.keys))
    for step in steps:
        aggregates = hot_df.groupBy("__key").agg(
            *(step[name].alias(name) for name in step)
        )
        hot_df = hot_df.join(broadcast(aggregates), "__key")
    return regular_df.unionByName(hot_df.drop("__key"))


def explode_range(
    rows: DataFrame, output_col: str, start: Column, stop: Column
) -> DataFrame:
    """Explode each row into one row per integer in ``[start, stop)``, stored in ``output_col``."""
    last, chunk_start = stop - 1, col("__chunk")
    chunk_starts = sequence(start, last, lit(_NUMBERS_PER_CHUNK))
    chunk_values = sequence(
        chunk_start, least(chunk_start + _NUMBERS_PER_CHUNK - 1, last)
    )
    chunked = rows.filter(start < stop).withColumn("__chunk", explode(chunk_starts))
    repartitioned = chunked.repartition(*chunked.columns)
    return repartitioned.withColumn(output_col, explode(chunk_values)).drop("__chunk")


def _sample_fraction(rows: DataFrame) -> float:
    return min(1.0, _SIGHTINGS_AT_THRESHOLD / HOT_KEY_ROWS.of(rows.sparkSession))
