"""Deduplicate to one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from dimhist.columns import is_comparable, parse_names, get_column_type, without


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep each key's latest row by ``order_by``, breaking ties by the other columns in schema order.

    The greatest row is kept. Nulls sort lowest and strings compare by code point, so the result
    never depends on input order. ``aggregates`` defines columns to append, computed over all rows
    of the key. Partial aggregation means each task shuffles one row per key, even for hot keys.
    """
    keys, aggregates = parse_names(keys), aggregates or {}
    columns = without(df.columns, aggregates)
    sort_cols = without(parse_names([*parse_names(order_by), *columns]), keys)
    unorderable_cols = [
        name for name in sort_cols if not is_comparable(get_column_type(df, name))
    ]
    row_struct = struct(*sort_cols)
    if unorderable_cols:
        sort_exprs = (
            col(name).cast("string") if name in unorderable_cols else name
            for name in sort_cols
        )
        latest_row = max_by(row_struct, struct(*sort_exprs))
    else:
        latest_row = F.max(row_struct)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    latest_df = df.groupBy(*keys).agg(latest_row.alias("__row"), *agg_exprs)
    return latest_df.select(*keys, "__row.*", *aggregates).select(*columns, *aggregates)
