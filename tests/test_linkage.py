"""Tests for connected components of keys linked transitively by shared values."""

from dimhist.operators.linkage import find_linked_groups
from tests.helpers import assert_same_rows, create_df


def test_groups_long_chains_large_stars_and_isolated_keys(either_spark):
    chain, star = (
        [f"{shape} {i:03}" for i in range(300)] for shape in ("chain", "star")
    )
    edges = [
        *(
            (key, f"link {i + offset}")
            for i, key in enumerate(chain)
            for offset in (0, 1)
        ),
        *((key, "hub") for key in star * 2),
        ("lone", "own"),
        ("lone", None),
        ("bare", None),
    ]

    groups_df = find_linked_groups(
        create_df(either_spark, "id string, held string", edges), "id", "held"
    )

    assert_same_rows(
        groups_df,
        [
            *((key, group[0], 300) for group in (chain, star) for key in group),
            ("lone", "lone", 1),
            ("bare", "bare", 1),
        ],
    )
