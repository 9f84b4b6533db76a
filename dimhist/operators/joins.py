"""Join a large, skewed DataFrame to a table that is usually, but not always, small.

That table is always counted first and broadcast only if it is within a threshold. Above the
threshold, the fallback strategy never broadcasts data of unknown size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct, xxhash64

from dimhist.columns import get_column_type, without
from dimhist.operators.hot_keys import find_hot_keys
from dimhist.settings import BROADCAST_KEYS, BROADCAST_ROWS
from dimhist.sources.scratch import materialize_counted

_KEY = "__join_key"


@dataclass(frozen=True)
class KeyTable:
    """A DataFrame with a known row count and at most one row per join key."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> KeyTable:
        """Materialize ``df`` in the shared scratch directory and record its row count."""
        return cls(*materialize_counted(df))

    @property
    def is_small(self) -> bool:
        """Whether the whole table is small enough to broadcast."""
        return self.count <= BROADCAST_ROWS.of(self.rows.sparkSession)

    def select(self, *columns: Column | str) -> KeyTable:
        """Select ``columns``, preserving the row count."""
        return replace(self, rows=self.rows.select(*columns))

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        even_keys: bool = False,
    ) -> DataFrame:
        """Join ``df``, as the left side, to this table on ``keys`` using null-safe equality.

        If the table is too large to broadcast, only its rows for the hot keys of ``df`` are broadcast.
        Set ``even_keys`` if ``df`` has no hot keys, to avoid evaluating it for skew detection.
        """
        join_key = struct(*keys).alias(_KEY)
        left = df.select("*", join_key)
        right = self.rows.select(join_key, *without(self.rows.columns, keys))
        if self.is_small:
            return left.join(broadcast(right), _KEY, how).drop(_KEY)
        # Cast to a common type, since equal keys only have equal hashes if their types match.
        common_type = left.select(_KEY).union(right.select(_KEY)).schema[0].dataType
        left, right = (
            side.withColumn(_KEY, col(_KEY).cast(common_type)) for side in (left, right)
        )
        if not even_keys and (hot := find_hot_keys(left, [_KEY])):
            (regular_left, hot_left), (_, hot_right) = hot.split(left), hot.split(right)
            joined = regular_left.join(right, _KEY, how)
            joined = joined.unionByName(hot_left.join(broadcast(hot_right), _KEY, how))
        else:
            joined = left.join(right, _KEY, how)
        return joined.drop(_KEY)


def with_membership(df: DataFrame, key_table: KeyTable, output_col: str) -> DataFrame:
    """Flag in ``output_col`` whether each row's key is in ``key_table``, which has only key columns."""
    flagged = key_table.select("*", lit(True).alias(output_col)).join_to(
        df, key_table.rows.columns, "left"
    )
    return flagged.withColumn(output_col, isnotnull(output_col))


@dataclass(frozen=True)
class BatchKeys:
    """The values of ``keys`` in a ``batch``, and whether their hashes can be broadcast."""

    batch: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, batch: DataFrame, keys: Sequence[str]) -> BatchKeys:
        """Count the batch once, so that multiple filters can reuse the result."""
        return cls(batch, keys, batch.count() <= BROADCAST_KEYS.of(batch.sparkSession))

    def affected(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the batch. A large batch's hashes are shuffled."""
        return (
            self._join(df, "semi")
            if _key_types_match(df, self.batch, self.keys)
            else df
        )

    def unaffected(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``affected`` excludes."""
        types_match = _key_types_match(df, self.batch, self.keys)
        return self._join(df, "anti") if types_match else df.limit(0)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        hashes = self.batch.select(xxhash64(*self.keys).alias(_KEY))
        hashes = broadcast(hashes) if self.is_small else hashes.distinct()
        return df.join(hashes, xxhash64(*self.keys) == col(_KEY), how)


def split_affected(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``batch`` and rows whose key definitely is not.

    A small batch's key hashes are broadcast and used as the filter. For a large batch, all rows are
    treated as affected.
    """
    batch_keys = BatchKeys.of(batch, keys)
    if not batch_keys.is_small:
        return df, df.limit(0)
    return batch_keys.affected(df), batch_keys.unaffected(df)


def _key_types_match(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether the key types match, which is required for equal keys to have equal hashes."""
    type_pairs = (
        (get_column_type(left_df, key), get_column_type(right_df, key)) for key in keys
    )
    return all(
        left.simpleString() == right.simpleString() for left, right in type_pairs
    )
