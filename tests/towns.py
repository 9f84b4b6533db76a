"""A minimal test data model: people with a tracked town column and an untracked note column."""

from __future__ import annotations
from random import Random

from dimhist import MergeSpec
from tests.helpers import day

TOWNS_SPEC = MergeSpec(keys="id", tracked="town", order_by="edited")
HIGH_DATE = "9999-12-31 23:59:59"

SOURCE_SCHEMA = "id string, town string, note string, edited timestamp_ntz"
FEED_SCHEMA = f"{SOURCE_SCHEMA}, loaded timestamp_ntz"
VALIDITY_SCHEMA = "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
DIMENSION_SCHEMA = f"id string, town string, note string, {VALIDITY_SCHEMA}"


def version(
    key: str,
    town: str | None,
    start_day: float,
    end_day: float | None = None,
    note=None,
) -> tuple:
    """Build a dimension row valid from ``start_day`` to ``end_day``, current if ``end_day`` is None."""
    return (
        key,
        town,
        note,
        day(start_day),
        None if end_day is None else day(end_day),
        end_day is None,
    )


def make_source_row(
    key: str | None, town: str | None, edited_day: float = 0, note=None
) -> tuple:
    """Build a source row matching ``SOURCE_SCHEMA``."""
    return key, town, note, day(edited_day)


# Three batches: an initial load, updates and inserts, then an update to null and a duplicate key.
NIGHTLY_BATCHES = [
    [
        make_source_row("a", "Ayr"),
        make_source_row("b", "Bude"),
        make_source_row("c", "Cork"),
    ],
    [
        make_source_row("a", "Ely"),
        make_source_row("b", "Bude"),
        make_source_row("c", "Rye"),
        make_source_row("d", "Diss"),
        make_source_row("e", None),
    ],
    [
        make_source_row("a", None),
        make_source_row("b", "Wick"),
        make_source_row("c", "York", 1),
        make_source_row("c", "Hull", 2),
    ],
]


def generate_source_rows(rng: Random, num_rows: int) -> list[tuple]:
    """Generate random source rows with duplicate keys, tied timestamps and nulls."""
    timestamps = [None, day(0), day(1)]
    return [
        (*_generate_row_values(rng, num_rows), rng.choice(timestamps))
        for _ in range(num_rows)
    ]


def generate_feed_rows(rng: Random, num_rows: int, batches: int) -> list[tuple]:
    """Generate source rows randomly assigned to daily batches starting on day 10."""
    return [
        (*row, day(10 + rng.randrange(batches)))
        for row in generate_source_rows(rng, num_rows)
    ]


def generate_dimension_rows(rng: Random, num_rows: int) -> list[tuple]:
    """Generate dimension rows with random, possibly inconsistent validity periods and current flags."""
    timestamps = [None, *map(day, range(9))]
    current_flags = [True, True, False, None]
    return [
        (
            *_generate_row_values(rng, num_rows),
            *rng.choices(timestamps, k=2),
            rng.choice(current_flags),
        )
        for _ in range(num_rows)
    ]


def _generate_row_values(rng: Random, num_rows: int) -> tuple:
    key = "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(num_rows // 3 + 1)}"
    return key, rng.choice(["Ayr", "Ayr", "Ely", None]), rng.choice(["x", "y", None])
