"""Pure-Python reference implementation of the merge, operating on lists of dictionaries."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from math import isnan

from dimhist import ChangeRule, Closing, MergeSpec


def reference_merge(
    target: list[dict], source: list[dict], spec: MergeSpec, run_at: datetime
) -> list[dict]:
    """Return the merged dimension. New rows have all source columns except ``order_by``."""
    result = [dict(row) for row in target]
    for key in {_key(row, spec) for row in target + source}:
        incoming = [row for row in source if _key(row, spec) == key]
        open_rows = [row for row in result if _key(row, spec) == key and row[spec.flag]]
        if not incoming:
            _close_versions(open_rows if spec.close_missing else [], spec, run_at)
            continue

        latest = max(
            incoming,
            key=lambda row: [_sort_key(row[name]) for name in (*spec.ordering, *row)],
        )
        changed_rows = [row for row in open_rows if _differs(row, latest, spec)]
        close_all = changed_rows and spec.closing is Closing.WHOLE_KEY
        _close_versions(open_rows if close_all else changed_rows, spec, run_at)
        still_open = [row for row in open_rows if row[spec.flag]]
        for row in still_open:
            row.update({name: latest[name] for name in spec.refreshed})
        if not still_open:
            values = {
                name: value for name, value in latest.items() if name != spec.order_by
            }
            result.append(
                {
                    **values,
                    spec.start: run_at,
                    spec.end: spec.high_date,
                    spec.flag: True,
                }
            )
    return result


def split_batches(feed: list[dict], column: str) -> list[tuple[datetime, list[dict]]]:
    """Group ``feed`` by the run time in ``column``, oldest first, dropping that column."""
    rows_by_time = defaultdict(list)
    for row in map(dict, feed):
        rows_by_time[row.pop(column)].append(row)
    return sorted(rows_by_time.items())


def _close_versions(rows: list[dict], spec: MergeSpec, run_at: datetime) -> None:
    for row in rows:
        row.update({spec.end: run_at, spec.flag: False})


def _key(row: dict, spec: MergeSpec) -> tuple:
    return tuple(row[name] for name in spec.keys)


def _differs(old: dict, new: dict, spec: MergeSpec) -> bool:
    pairs = [(old[name], new[name]) for name in spec.tracked]
    if spec.change_rule is ChangeRule.NULL_SAFE:
        return any(_sort_key(left) != _sort_key(right) for left, right in pairs)
    return any(
        pair == (None, None) or (None not in pair and pair[0] != pair[1])
        for pair in pairs
    )


def _sort_key(value) -> tuple:
    """Return a key matching Spark's ordering: nulls first, NaN last and equal to itself."""
    if value is None:
        return (0,)
    if isinstance(value, float) and isnan(value):
        return (2,)
    if isinstance(value, dict):
        value = list(value.values())
    return 1, [_sort_key(item) for item in value] if isinstance(value, list) else value
