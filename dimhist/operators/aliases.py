"""Safe aliases for column names such as ``__op`` or ``address.city``, for use in a merge."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from dimhist.columns import is_safe_column_name
from dimhist.operators.checks import check_plain_names
from dimhist.spec import MergeSpec


@dataclass(frozen=True)
class Aliases:
    """A mapping from safe aliases to the original column names."""

    originals: Mapping[str, str]

    @classmethod
    def of(cls, target: DataFrame, source: DataFrame) -> Aliases:
        """Build aliases for the unsafe names in both tables. The target's casing is restored."""
        names = (*source.columns, *target.columns)
        return cls(
            {_safe_alias(name): name for name in names if not is_safe_column_name(name)}
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Rename the unsafe columns of ``df`` to their aliases."""
        return df.toDF(*map(_safe_alias, df.columns)) if self.originals else df

    def undo(self, df: DataFrame) -> DataFrame:
        """Restore the original column names of ``df``."""
        return df.withColumnsRenamed(dict(self.originals)) if self.originals else df

    def in_spec(self, spec: MergeSpec) -> MergeSpec:
        """Rewrite ``spec`` to use the aliases. Key and validity columns must have safe names."""
        check_plain_names([*spec.keys, *spec.validity])

        def resolve_alias(name: str) -> str:
            return _safe_alias(name) if _safe_alias(name) in self.originals else name

        return replace(
            spec,
            tracked=[*map(resolve_alias, spec.tracked)],
            refreshed=[*map(resolve_alias, spec.refreshed)],
            order_by=",".join(map(resolve_alias, spec.ordering)),
            delete_marker=spec.delete_marker and resolve_alias(spec.delete_marker),
        )


def _safe_alias(name: str) -> str:
    return (
        name if is_safe_column_name(name) else f"column_{name.lower().encode().hex()}"
    )
