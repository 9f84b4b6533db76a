"""Erase personal data from all versions of the given keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from dimhist.columns import among, quoted, union_by_name
from dimhist.operators.joins import KeyTable, with_membership
from dimhist.sources.table import Table


def erase(
    targets: Sequence[Table], keys: KeyTable, columns: Sequence[str], audit_table: Table
) -> None:
    """Set ``columns`` to null in every row matching ``keys``, in each target that has them.

    Each target is rewritten in one commit, which also makes its earlier snapshots unreadable. Their
    files are then listed in its ``retired_folders`` for the retention job to delete. Linked data is
    external to the table and must be erased by its owner.

    ``audit_table`` is written last, with the ``erased_rows`` count per key and ``target``. Erasure
    is idempotent, so an interrupted run can be completed by repeating the call.
    """
    for target in targets:
        snapshot = target.snapshot()
        flagged = with_membership(target.read(snapshot), keys, "__erased")
        pii_cols = among(flagged.columns, columns)
        redacted_cols = {
            name: when(~col("__erased"), col(quoted(name))) for name in pii_cols
        }
        empty_snapshot = snapshot.emptied(snapshot.partition_by)
        base_snapshot = replace(empty_snapshot, oldest_readable=snapshot.version + 1)
        target.draft(
            base_snapshot, flagged.withColumns(redacted_cols).drop("__erased")
        ).commit()
    audit_table.create_from(
        union_by_name(*(_count_erased_rows(target, keys) for target in targets))
    )


def _count_erased_rows(target: Table, keys: KeyTable) -> DataFrame:
    key_cols = keys.rows.columns
    counts = (
        keys.join_to(target.read().select(key_cols), key_cols, "semi")
        .groupBy(key_cols)
        .count()
    )
    erased_rows = zeroifnull("count").alias("erased_rows")
    keys_with_counts = keys.rows.join(counts, key_cols, "left")
    return keys_with_counts.select(
        lit(target.name).alias("target"), *key_cols, erased_rows
    )
