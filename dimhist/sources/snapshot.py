"""Snapshot metadata: the schema and data folders of one table version."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql.types import StructType

Metadata = Mapping[str, Any]

# The folder of each write is named like a partition of this column. Names sort in write order.
WRITE = "dimhist_write"


@dataclass(frozen=True)
class Snapshot:
    """The metadata of one table version. Version 0 means the table does not exist yet.

    Attributes:
        partition_by: The partition column. If its name has the reserved prefix, it is used
            only for partitioning and is not part of the schema.
        linked: External Parquet data included in the table as read-only.
        folders: The table's own folders, relative to its ``data`` folder.
        keys, patches, patched: Merge-on-read state. A row in a ``patched`` folder is superseded if
            a later folder in ``patches`` has a row with the same ``keys``, so an update only needs
            to write the keys it changes.
        marks: Progress markers of the jobs that load the table. Later snapshots inherit them.
        summary: A summary of the commit that created this snapshot. It is not inherited.
        oldest_readable: The earliest version that may still be read.
        published_as: The table's registered name in the Spark catalog.
    """

    version: int = 0
    schema: StructType = field(default_factory=StructType)
    partition_by: str | None = None
    linked: str | None = None
    folders: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    patches: tuple[str, ...] = ()
    patched: tuple[str, ...] = ()
    marks: Metadata = field(default_factory=dict)
    summary: Metadata = field(default_factory=dict)
    oldest_readable: int = 0
    published_as: str | None = None

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        """Deserialize a snapshot written by ``to_json``."""
        data = json.loads(text)
        tuples = {
            name: tuple(value)
            for name, value in data.items()
            if isinstance(value, list)
        }
        return cls(**{**data, **tuples, "schema": StructType.fromJson(data["schema"])})

    def to_json(self) -> str:
        """Serialize the snapshot to JSON."""
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()}, indent=1)

    @property
    def is_blank(self) -> bool:
        """Whether the snapshot references no data."""
        return not (self.linked or self.folders)

    @property
    def intact(self) -> list[str]:
        """The folders with no rows superseded by a patch."""
        patched = set(self.patched)
        return [name for name in self.folders if name not in patched]

    @property
    def is_layered(self) -> bool:
        """Whether each folder patches all earlier ones, giving last-write-wins per key."""
        is_patch_chain = (
            self.patches == self.folders[1:] and self.patched == self.folders[:-1]
        )
        return bool(self.patches) and is_patch_chain and not self.linked

    @property
    def partitions(self) -> set[str]:
        """The values of the non-empty partitions, as encoded in folder names."""
        return set(map(_partition_value, self.folders)) if self.partition_by else set()

    @property
    def patch_count(self) -> int:
        """The number of distinct writes in ``patches``. A write may have a folder per partition."""
        return len({name.partition("/")[0] for name in self.patches})

    def by_partition(self) -> dict[str, Snapshot]:
        """Return one snapshot per partition, keyed by partition value."""
        folders = defaultdict(list)
        for name in self.folders:
            folders[_partition_value(name)].append(name)
        return {value: self.keeping(names) for value, names in folders.items()}

    def only(self, partitions: Collection[str]) -> Snapshot:
        """Return a copy containing only the given partitions."""
        return self.keeping(
            name for name in self.folders if _partition_value(name) in partitions
        )

    def without(self, partitions: Collection[str]) -> Snapshot:
        """Return a copy excluding the given partitions."""
        excluded = set(self.only(partitions).folders)
        return self.keeping(name for name in self.folders if name not in excluded)

    def added_since(self, base: Snapshot) -> Snapshot:
        """Return a copy containing only the folders added since ``base``."""
        existing = set(base.folders)
        return replace(self, linked=None).keeping(
            f for f in self.folders if f not in existing
        )

    def emptied(self, partition_by: str | None = None) -> Snapshot:
        """Return a copy with no data and the given partition column."""
        return replace(self, partition_by=partition_by, linked=None).keeping(())

    def keeping(self, folders: Iterable[str]) -> Snapshot:
        """Return a copy with only ``folders``, clearing patches if no patched folder remains."""
        retained = tuple(folders)
        all_patched = set(self.patched)
        patched = tuple(name for name in retained if name in all_patched)
        pruned = replace(self, folders=retained, patched=patched)
        return pruned if patched else replace(pruned, keys=(), patches=())


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
