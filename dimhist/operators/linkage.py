"""Group keys that are linked, directly or transitively, by shared values."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from dimhist.operators.joins import KeyTable
from dimhist.sources.scratch import materialize, materialize_counted


def find_linked_groups(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each key with its ``group_id`` (the smallest key in its group) and ``group_size``.

    ``df`` contains key-value pairs. Keys that share a value are linked; null values never create
    a link.
    """
    pairs = (
        df.select(key_col, value_col).toDF("one", "value").filter(isnotnull("value"))
    )
    # Link each key to the smallest key sharing its value: one edge per key instead of all pairs.
    key_ranges = pairs.groupBy("value").agg(
        F.min("one").alias("other"), F.max("one").alias("greatest")
    )
    shared_values = KeyTable.of(
        key_ranges.filter(col("other") != col("greatest")).drop("greatest")
    )
    components = connected_components(shared_values.join_to(pairs, ["value"]))

    aggregates = [F.min("node").alias("group_id"), F.count("*").alias("group_size")]
    groups = KeyTable.of(components.groupBy("component").agg(*aggregates))
    linked_keys = (
        groups.join_to(components, ["component"])
        .drop("component")
        .withColumnRenamed("node", key_col)
    )
    return (
        df.select(key_col)
        .distinct()
        .join(linked_keys, key_col, "left")
        .withColumn("group_id", coalesce("group_id", key_col))
        .fillna({"group_size": 1})
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in the edge list (``one``, ``other``) with its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each iteration merges every
    node into its lowest-hash neighbour, which shrinks any graph, including long chains, by a
    constant factor. The number of iterations is therefore logarithmic, each cheaper than the last.
    """
    remaining_edges = materialize(_deduplicate_edges(edges))
    mappings = []
    for seed in count():
        mappings.append(KeyTable.of(_find_min_hash_neighbours(remaining_edges, seed)))
        contracted_edges = _relabel_nodes(
            _relabel_nodes(remaining_edges, "one", mappings[-1]), "other", mappings[-1]
        )
        remaining_edges, edge_count = materialize_counted(
            _deduplicate_edges(contracted_edges)
        )
        if not edge_count:
            break

    # Propagate the final labels backwards. Only large intermediate mappings are worth materializing.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        composed = _relabel_nodes(mapping.rows, "component", labels)
        labels = (
            KeyTable(composed, mapping.count)
            if mapping.is_small
            else KeyTable.of(composed)
        )
    return materialize(labels.rows) if labels.is_small else labels.rows


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    return edges.filter(col("one") != col("other")).select(*endpoints).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-hash node among itself and its neighbours."""
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("one", "other")
    )
    endpoints = explode(array("one", "other")).alias("node")
    candidates = edges.select(endpoints, least(*hashed_endpoints).alias("offer"))
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: KeyTable) -> DataFrame:
    """Replace each node in ``node_col`` with its component. Unmapped nodes are left unchanged."""
    replacements = mapping.select(
        col("node").alias(node_col), col("component").alias("__joined")
    )
    joined = replacements.join_to(df, [node_col], "left")
    return joined.withColumn(node_col, coalesce("__joined", node_col)).drop("__joined")
