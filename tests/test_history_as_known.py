"""Tests for bitemporal history: output rows and how often the input is recomputed."""

from random import Random

import pytest

from dimhist.operators import hot_keys
from dimhist.operators.rebuild import build_bitemporal_history
from tests.helpers import assert_same_rows, day, create_df
from tests.towns import TOWNS_SPEC

EDITS_SCHEMA = "id string, town string, valid_from timestamp_ntz, loaded timestamp_ntz"


def get_versions_as_of(edits: list[tuple], load_time) -> set[tuple]:
    """Return the versions derived from rows loaded at or before ``load_time``."""
    versions = set()
    loaded_rows = [row for row in edits if row[3] <= load_time]
    loaded_rows.sort(key=lambda row: (row[3], row[1] or ""))
    for key in {row[0] for row in loaded_rows}:
        towns = sorted(
            {
                start: town for row_key, town, start, _ in loaded_rows if row_key == key
            }.items()
        )
        changes = [
            entry
            for i, entry in enumerate(towns)
            if not i or towns[i - 1][1] != entry[1]
        ]
        ends = [*(start for start, _ in changes[1:]), None]
        versions.update(
            (key, town, start, end) for (start, town), end in zip(changes, ends)
        )
    return versions


def as_known(edits: list[tuple]) -> list[tuple]:
    """Return every version with the load times that bound its system-time interval."""
    known_from, superseded = {}, []
    for load_time in sorted({row[3] for row in edits}):
        snapshot = get_versions_as_of(edits, load_time)
        superseded += [
            (*version, known_from[version], load_time)
            for version in known_from.keys() - snapshot
        ]
        known_from = {
            version: known_from.get(version, load_time) for version in snapshot
        }
    return superseded + [
        (*version, load_time, None) for version, load_time in known_from.items()
    ]


@pytest.fixture
def searched_plans(monkeypatch, capsys) -> list[str]:
    """Capture the input query plan of every hot key detection call."""
    plans, find_hot_keys = [], hot_keys.hot_keys_among

    def capture_plan(df, keys):
        df.explain()
        plans.append(capsys.readouterr().out)
        return find_hot_keys(df, keys)

    monkeypatch.setattr(hot_keys, "hot_keys_among", capture_plan)
    return plans


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"hot": 30},
        {"hot": 40, None: 20, "": 3, **{f"k{n}": n % 7 for n in range(20)}},
    ],
    ids=["no rows", "only a hot key", "hot, null and ordinary keys"],
)
def test_bitemporal_history_matches_brute_force(either_spark, sizes):
    rng = Random(0)
    towns = ["Ayr", "Ayr", "Ely", None]
    edits = [
        (key, rng.choice(towns), day(rng.randrange(9)), day(10 + rng.randrange(4)))
        for key, size in sizes.items()
        for _ in range(size)
    ]
    null_load_time_rows = [(key, "Rye", day(1), None) for key in sizes]
    edits_df = create_df(
        either_spark, EDITS_SCHEMA, [*edits, *edits[::5], *null_load_time_rows]
    )

    assert_same_rows(
        build_bitemporal_history(edits_df, TOWNS_SPEC, "loaded"), as_known(edits)
    )


def test_non_skewed_keys_are_joined_to_load_times_only_in_final_plan(
    strained_spark, searched_plans, capsys
):
    edits = [
        (f"k{n % 10}", f"Town {n}", day(n % 4), day(10 + n % 3)) for n in range(30)
    ]

    build_bitemporal_history(
        create_df(strained_spark, EDITS_SCHEMA, edits), TOWNS_SPEC, "loaded"
    ).explain()

    assert len(searched_plans) == 1 and "Join" not in searched_plans[0]
    assert capsys.readouterr().out.count("Generate posexplode") == 1
