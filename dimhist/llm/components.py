"""Connected components of an undirected graph with 64-bit node ids."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from dimhist.llm.hashing import avalanche
from dimhist.operators.joins import KeyTable
from dimhist.settings import Setting

# Each edge goes to the partitions of both endpoints, so a task holds about twice this many.
EDGES_PER_TASK = Setting("spark.dimhist.llm.linksPerTask", 500_000)


def find_connected_components(edges: DataFrame, seed: int = 0) -> KeyTable:
    """Label each ``node`` connected by ``edges`` (``one``, ``other``) with its ``component``.

    The label is one of the component's nodes. Nodes are hash-partitioned across as many tasks as
    the edge count requires. Each task contracts its local components, and the edges remaining
    between them are processed recursively. Every pass removes a constant fraction of the nodes.
    """
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    distinct_edges = KeyTable.of(
        edges.filter(col("one") != col("other")).select(*endpoints).distinct()
    )
    edges_per_task = EDGES_PER_TASK.of(edges.sparkSession)
    if distinct_edges.count <= edges_per_task:
        return KeyTable.of(
            _merge_partition_components(
                distinct_edges.rows.withColumn("part", lit(0)), seed
            )
        )
    components = KeyTable.of(
        _merge_partition_components(
            _partition_edges(distinct_edges, edges_per_task, seed), seed
        )
    )
    remaining_edges = relabel(
        relabel(distinct_edges.rows, "one", components), "other", components
    )
    return KeyTable.of(
        relabel(
            components.rows,
            "component",
            find_connected_components(remaining_edges, seed + 1),
        )
    )


def relabel(df: DataFrame, column: str, components: KeyTable) -> DataFrame:
    """Replace node ids in ``column`` with their component labels, keeping unmatched values."""
    labels = components.select(
        col("node").alias(column), col("component").alias("__label")
    )
    joined = labels.join_to(df, [column], "left")
    return joined.withColumn(column, coalesce("__label", column)).drop("__label")


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.array([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (ancestors := roots[roots])).any():
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _partition_edges(edges: KeyTable, edges_per_task: int, seed: int) -> DataFrame:
    """Assign each edge to the ``part`` of both endpoints, salting high-degree nodes to avoid skew."""
    by_endpoint = edges.rows.withColumn("end", explode(array("one", "other")))
    skewed_nodes = KeyTable.of(
        by_endpoint.groupBy("end").count().filter(col("count") > edges_per_task)
    )
    salt = when(isnotnull("count"), struct("one", "other"))
    partition_id = pmod(
        xxhash64(lit(seed), "end", salt), ceil(edges.count / edges_per_task)
    )
    return skewed_nodes.join_to(by_endpoint, ["end"], "left").select(
        "one", "other", partition_id.alias("part")
    )


def _merge_partition_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node it is connected to within any partition."""

    def label_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.array(
            [partition["one"].to_numpy(), partition["other"].to_numpy()]
        )
        hashes = avalanche(avalanche(endpoints.view(np.uint64)) + seed).view(np.int64)
        node_hashes, min_hashes = find_local_components(*hashes)
        nodes = endpoints.ravel()[np.unique(hashes, return_index=True)[1]]
        return pa.table(
            {
                "node": nodes,
                "offer": nodes[node_hashes.searchsorted(min_hashes)],
                "rank": min_hashes,
            }
        )

    local_labels = edges.groupBy("part").applyInArrow(
        label_partition, "node long, offer long, rank long"
    )
    return local_labels.groupBy("node").agg(min_by("offer", "rank").alias("component"))
