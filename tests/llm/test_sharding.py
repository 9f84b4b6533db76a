"""Tests for minimax sharding, checked against dynamic programming over all split points."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from dimhist.llm import sharding
from dimhist.llm.jobs import byte_shards
from dimhist.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.corpus import documents, with_conflicting_columns, with_edge_case_rows


def shard(spark, rows, n_shards):
    df = with_conflicting_columns(
        create_df(spark, "item long, bytes long, kind string", rows)
    )
    return assign_shards(df, n_shards, size="bytes", group="kind", order="item")


def compute_minimax_load(sizes: list[int], n_shards: int) -> int:
    prefix_sums = np.array([0, *accumulate(sizes)])
    optimal_loads = prefix_sums
    for _ in range(n_shards - 1):
        optimal_loads = np.maximum(
            optimal_loads, np.abs(prefix_sums[:, None] - prefix_sums)
        ).min(axis=1)
    return optimal_loads[-1]


def assert_minimax(assignments: list[tuple], n_shards: int) -> Counter:
    """Assert that (shard, slot, size, group) rows are valid and optimal, and return each shard's load."""
    assignments = sorted(assignments, key=lambda row: row[:2])
    groups = [list(rows) for _, rows in groupby(assignments, lambda row: row[3])]
    assert (
        len(groups)
        == len({row[3] for row in assignments})
        == len({row[::3] for row in assignments})
    )
    loads = Counter()
    for shard_id, rows in groupby(assignments, lambda row: row[0]):
        _, slots, sizes, _ = zip(*rows, strict=True)
        assert slots == tuple(range(len(slots))) and shard_id == len(loads) < n_shards
        loads[shard_id] = sum(sizes)
    sizes = [sum(row[2] for row in rows) for rows in groups]
    assert max(loads.values()) == compute_minimax_load(sizes, n_shards)
    return loads


@pytest.mark.parametrize("shards", [1, 7])
def test_minimises_largest_shard(strained_spark, monkeypatch, shards):
    monkeypatch.setattr(sharding, "_BITS_PER_REFINEMENT", 0)
    rng = Random(shards)
    sizes = (int(rng.paretovariate(1.5) * 9) for _ in range(900))
    rows = [
        (item_id, size, str(rng.randrange(600))) for item_id, size in enumerate(sizes)
    ]

    sharded = shard(strained_spark, rows, shards).orderBy("shard", "slot")

    assignments = collect_tuples(
        sharded.select("shard", "slot", "bytes", "kind", "item")
    )
    assert_minimax([row[:4] for row in assignments], shards)
    min_id_by_group = {group: item_id for item_id, _, group in reversed(rows)}
    assert [row[4] for row in assignments] == sorted(
        range(900), key=lambda item_id: min_id_by_group[rows[item_id][2]]
    )


def test_skewed_group_gets_own_shard_and_others_are_balanced(strained_spark):
    rows = [
        (item_id, 10, "hot" if 200 <= item_id < 500 else str(item_id))
        for item_id in range(1000)
    ]

    sharded = shard(strained_spark, rows, 8)

    loads = assert_minimax(
        collect_tuples(sharded.select("shard", "slot", "bytes", "kind")), 8
    )
    assert sorted(loads.values()) == [1000] * 7 + [3000]


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    rows = [(1, 5, "a")] * 2 + [
        (None, None, None),
        (2, -3, None),
        (None, 4, "b"),
        (1, 0, "c"),
    ]

    sharded = shard(spark, rows, 8)
    write_shards(sharded, str(tmp_path / "shards"))

    assert_same_rows(sharded.select("item", "bytes", "kind"), rows)
    assert collect_tuples(sharded.select("size", "group", "`a.b`").distinct()) == [
        ("size", "group", "a.b")
    ]
    written = pq.read_table(
        tmp_path / "shards", columns=["shard", "slot", "kind"]
    ).to_pydict()
    assert written == {
        "shard": [0, 0, 1, 2, 2, 3],
        "slot": [0, 1, 0, 0, 1, 0],
        "kind": [None, None, "b", "a", "a", "c"],
    }


def test_job_colocates_identical_texts(spark, tmp_path):
    rows = with_edge_case_rows("é" * (i % 60 * 9) for i in range(150))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    sharded = byte_shards(spark, str(tmp_path))

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, crc32(text), "bytes", None) for doc_id, text in encoded
    ]
    assert_same_rows(sharded.drop("shard", "slot"), expected)
    assert_minimax(
        collect_tuples(sharded.select("shard", "slot", "size", "text_crc32")), 8
    )


def test_empty_input_returns_no_shards(spark):
    assert shard(spark, [], 8).isEmpty()
