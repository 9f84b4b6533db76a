"""Specifications for a dimension's layout and merge behaviour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dimhist.columns import among, parse_names, without
from dimhist.errors import InputError
from dimhist.functions.times import Time, parse_time


class ChangeRule(StrEnum):
    """How tracked columns are compared to detect changes."""

    NULL_SAFE = "null_safe"
    """Null equals null and differs from every non-null value."""
    LEGACY = "legacy"
    """Null differs only from null. For compatibility with histories built using this rule."""


class Duplicates(StrEnum):
    """How to handle duplicate keys in the source."""

    LATEST = "latest"
    """Keep the latest row per key."""
    REFUSE = "refuse"
    """Reject the merge, even if the duplicate rows are identical."""


class Closing(StrEnum):
    """Which rows to close when a failed run has left a key with multiple open rows."""

    WHOLE_KEY = "whole_key"
    """Close all of the key's open rows if any differs from the source."""
    DIFFERING_ROWS = "differing_rows"
    """Close only the rows that differ, and insert a new version if none remains open."""


@dataclass(frozen=True, kw_only=True)
class Layout:
    """The key and validity columns of an SCD Type 2 dimension.

    Each row is one version of a key, valid from ``start`` (inclusive) to ``end`` (exclusive). It is
    open while ``flag`` is true. For open versions, ``end`` is ``high_date`` if set, otherwise null.
    Column lists may be passed as comma-separated strings.
    """

    keys: Sequence[str]
    start: str = "valid_from"
    end: str = "valid_to"
    flag: str = "is_current"
    high_date: Time | None = None

    def __post_init__(self) -> None:
        self._normalise(
            keys=parse_names(self.keys),
            start=self.start.strip(),
            end=self.end.strip(),
            flag=self.flag.strip(),
            high_date=None if self.high_date is None else parse_time(self.high_date),
        )
        if not self.keys:
            raise InputError("the list of key columns is empty")
        if len(parse_names([*self.keys, *self.validity])) < len(self.keys) + len(
            self.validity
        ):
            raise InputError("key, start, end and flag columns need names of their own")

    @property
    def validity(self) -> tuple[str, str, str]:
        """The start, end and flag column names."""
        return self.start, self.end, self.flag

    def attributes(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` other than key and validity columns, in schema order."""
        return without(df.columns, [*self.keys, *self.validity])

    def dimension_schema(
        self, schema: StructType, time_type: DataType | None = None
    ) -> StructType:
        """Return ``schema`` plus the validity columns, using TIMESTAMP_NTZ by default."""
        time_type = time_type or TimestampNTZType()
        validity_fields = map(
            StructField, self.validity, [time_type, time_type, BooleanType()]
        )
        return StructType([*schema, *validity_fields])

    def _normalise(self, **values: object) -> None:
        for name, value in values.items():
            object.__setattr__(self, name, value)


@dataclass(frozen=True, kw_only=True)
class MergeSpec(Layout):
    """A dimension's layout together with the rules for merging a source into it.

    Attributes:
        tracked: Columns whose changes create a new version. Other columns are passed through.
        order_by: Comma-separated source columns that order the rows within a key. Pass-through
            columns break ties, or define the order if this is omitted, so deduplication is
            deterministic.
        delete_marker: Boolean source column that is not written to the dimension. If true in a
            key's latest row, the key's open versions are closed and no new version is inserted.
        refreshed: Untracked columns that are overwritten in versions that stay open.
        close_missing: Treat the source as a full extract and close open rows for missing keys.
        add_new_columns: Evolve the dimension's schema by adding new source columns.
    """

    tracked: Sequence[str]
    order_by: str | None = None
    delete_marker: str | None = None
    change_rule: ChangeRule = ChangeRule.NULL_SAFE
    duplicates: Duplicates = Duplicates.LATEST
    closing: Closing = Closing.WHOLE_KEY
    refreshed: Sequence[str] = ()
    close_missing: bool = False
    add_new_columns: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        try:
            self._normalise(
                tracked=parse_names(self.tracked),
                order_by=(self.order_by or "").strip() or None,
                change_rule=ChangeRule(self.change_rule),
                duplicates=Duplicates(self.duplicates),
                closing=Closing(self.closing),
                refreshed=parse_names(self.refreshed),
            )
        except ValueError as error:
            raise InputError(str(error)) from error
        if not self.tracked:
            raise InputError("the list of tracked columns is empty")
        if among(self.tracked, self.validity):
            raise InputError("validity columns cannot be tracked")
        if among(self.refreshed, [*self.keys, *self.tracked, *self.validity]):
            raise InputError("key, tracked and validity columns cannot be refreshed")
        if among(
            self.markers, [*self.keys, *self.tracked, *self.refreshed, *self.validity]
        ):
            raise InputError("the delete marker needs a column of its own")

    @property
    def ordering(self) -> tuple[str, ...]:
        """``order_by`` as a tuple of column names."""
        return parse_names(self.order_by or "")

    @property
    def markers(self) -> tuple[str, ...]:
        """``delete_marker`` as a one-element tuple, or an empty tuple if unset."""
        return (self.delete_marker,) if self.delete_marker else ()
