"""Find resumption points, where a version takes effect again after a later, overriding one ends.

This only happens when versions overlap, so a valid dimension has no such points. They are detected
from keys and times alone; values are read only for the versions that cover one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from dimhist.operators.joins import KeyTable
from dimhist.operators.points import (
    AT,
    BLOCK,
    FROM,
    IS_POINT,
    LEVEL,
    SIGN,
    UNTIL,
    VALUES,
    explode_containing_blocks,
    explode_endpoints,
    split_into_blocks,
    number_points,
    with_covered_range,
)
from dimhist.operators.timeline import Timeline, transform_in_time_order, sum_before
from dimhist.sources.scratch import materialize


def find_resumed_versions(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return versions, as ``VALUES`` and ``UNTIL``, that cover a resumption point ``AT``.

    The rows for each point always include the maximum of all versions that cover it.
    """
    numbered_points = KeyTable.of(_number_resumptions(periods, keys))
    if not numbered_points.count:
        return periods.withColumnRenamed(FROM, AT).limit(0)
    return materialize(_find_max_covering_versions(periods, numbered_points, keys))


def _number_resumptions(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number the points at which a version ends, none starts, and an older one is still active."""

    def number_resumption_points(endpoints: DataFrame, timeline: Timeline) -> DataFrame:
        instants = endpoints.groupBy(*keys, AT).agg(
            F.sum(SIGN).alias("__net"), (F.max(SIGN) < 0).alias("__only_ends")
        )
        instants = timeline.look(instants, {"__lasting": sum_before(col("__net"))})
        is_resumption = col("__only_ends") & (col("__lasting") + col("__net") > 0)
        return number_points(instants.withColumn(IS_POINT, is_resumption), timeline)

    return transform_in_time_order(
        explode_endpoints(periods, keys), keys, AT, number_resumption_points
    )


def _find_max_covering_versions(
    periods: DataFrame, numbered_points: KeyTable, keys: Sequence[str]
) -> DataFrame:
    """Join numbered points to the maximum versions that cover them.

    Each block of point numbers is reduced to its maximum version, and each point is joined to the
    one block of each size that contains it.
    """
    block_keys = [*keys, LEVEL, BLOCK]
    versions = split_into_blocks(with_covered_range(periods, numbered_points, keys))
    max_per_block = versions.groupBy(block_keys).agg(
        F.max(struct(VALUES, UNTIL)).alias("__version")
    )
    matched = KeyTable.of(max_per_block).join_to(
        explode_containing_blocks(numbered_points.rows.filter(IS_POINT)), block_keys
    )
    return matched.select(*keys, AT, "__version.*")
