"""Surrogate keys: a stable number for each version that facts can reference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from dimhist.columns import parse_names
from dimhist.operators.timeline import with_window_columns, sum_before
from dimhist.spec import Layout

VERSION_KEY = "version_key"


def version_identity_columns(dimension: DataFrame, layout: Layout) -> list[str]:
    """Return the columns that uniquely identify a version: its key, start and attributes.

    Two versions may share a start after a failed run. Merges update the end and flag, so rows that
    differ only in those columns count as the same version.
    """
    return [*layout.keys, layout.start, *layout.attributes(dimension)]


def generate_version_keys(
    dimension: DataFrame,
    layout: Layout,
    existing_keys: DataFrame,
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Generate a ``VERSION_KEY`` for each version of ``dimension`` with none in ``existing_keys``.

    New keys continue the existing sequence without gaps. They are ordered by ``order_cols``, then
    start, key and attributes, nulls first, so they are deterministic across runs and task retries.
    """
    identity_cols = version_identity_columns(dimension, layout)
    max_key = existing_keys.agg(F.max(VERSION_KEY)).first()[0] or 0
    new_versions = (
        dimension.select(*identity_cols)
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*identity_cols)
        .agg(F.max(VERSION_KEY).alias(VERSION_KEY))
        .filter(isnull(VERSION_KEY))
    )
    row_offset = {"__earlier": sum_before(lit(1))}
    numbered = with_window_columns(
        new_versions,
        parse_names([*order_cols, layout.start, *identity_cols]),
        row_offset,
    )
    return numbered.select(
        (col("__earlier") + max_key + 1).alias(VERSION_KEY), *identity_cols
    )
