"""Tests that joins return the same rows with and without broadcasting the smaller table."""

import pytest
from pyspark.sql.functions import spark_partition_id

from dimhist.operators.joins import KeyTable, split_affected
from tests.helpers import assert_same_rows, create_df, collect_tuples

SKEWED_ROWS = [
    *zip(["hot", "unmatched", None] * 100, range(300)),
    *((f"k{n}", n) for n in range(30)),
]
LABELS = {
    "hot": "h",
    None: "n",
    "absent": "a",
    **{f"k{n}": "k" for n in range(0, 30, 2)},
}


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(*row, LABELS[row[0]]) for row in SKEWED_ROWS if row[0] in LABELS]),
        ("left", [(*row, LABELS.get(row[0])) for row in SKEWED_ROWS]),
        ("semi", [row for row in SKEWED_ROWS if row[0] in LABELS]),
        ("anti", [row for row in SKEWED_ROWS if row[0] not in LABELS]),
    ],
)
def test_key_table_join_returns_expected_rows(either_spark, how, expected):
    labels = KeyTable.of(
        create_df(either_spark, "key string, label string", LABELS.items())
    )

    joined_df = labels.join_to(
        create_df(either_spark, "key string, number int", SKEWED_ROWS), ["key"], how
    )

    assert_same_rows(joined_df, expected)


def test_non_broadcast_join_distributes_hot_key_across_partitions(strained_spark):
    labels = KeyTable.of(
        create_df(strained_spark, "key string, label string", LABELS.items())
    )
    skewed_df = create_df(
        strained_spark, "key string, number int", SKEWED_ROWS
    ).repartition(4, "number")

    joined_df = labels.join_to(skewed_df, ["key"]).select("key", spark_partition_id())

    assert not labels.is_small
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_tuples(joined_df)
                if key == "hot"
            }
        )
        == 4
    )


@pytest.mark.parametrize(
    ("batch_type", "batch_rows", "affected_rows"),
    [("bigint", 20, 20), ("bigint", 21, 50), ("int", 5, 50)],
)
def test_split_affected_prunes_only_for_small_batch_with_matching_key_type(
    strained_spark, batch_type, batch_rows, affected_rows
):
    batch_df = create_df(strained_spark, f"id {batch_type}", zip(range(batch_rows)))

    affected_df, unaffected_df = split_affected(
        strained_spark.range(50), batch_df, ["id"]
    )

    assert_same_rows(affected_df, zip(range(affected_rows)))
    assert_same_rows(unaffected_df, zip(range(affected_rows, 50)))
