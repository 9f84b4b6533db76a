"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and BK-trees.

When split into ``radius + 1`` blocks, two fingerprints within the Hamming radius match exactly in
at least one block. Each distinct fingerprint is therefore assigned to one shard per block, keyed by
that block's bits, and only probes the trees of those shards. No match is missed, and tree size is
bounded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from dimhist.llm.arrays import counts_to_offsets, iter_chunks, find_run_starts
from dimhist.llm.bk_tree import BkTree
from dimhist.llm.components import (
    find_connected_components,
    find_local_components,
    relabel,
)
from dimhist.llm.hashing import hash_spans
from dimhist.llm.words import Words, encode_utf8
from dimhist.operators.joins import KeyTable
from dimhist.sources.scratch import materialize

# Maximum fingerprints per tree. Shards average half this; an oversized shard gets several trees.
TREE_SIZE = 2048

_BITS = 64
# Hashes per bit-counting chunk, small enough not to overflow 16-bit counters.
_VOTE_CHUNK_SIZE = 1 << 15


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """Return a text's 64-bit SimHash as a long: the bits set in over half of its shingle hashes.

    A shingle is ``shingle`` consecutive words, space-joined, ASCII-lowercased and hashed with
    XXH64. Repeated shingles count each time. A shorter text forms a single shingle, and a text that
    is null or has no words has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [_compute_simhashes(chunk, shingle) for chunk in iter_chunks(texts)]
            )
        )

    return fingerprints(encode_utf8(text))


def simhash_groups(
    docs: DataFrame,
    *,
    id: Column | str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``id``, ``fingerprint`` and ``group_id``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``group_id`` is the minimum
    id in the row's connected component. Duplicate rows are preserved. A row with a null id is
    clustered like any other, and its ``group_id`` is null only if all ids in its group are null.
    """
    fingerprints = materialize(
        docs.select(id, simhash(text, shingle)).toDF("id", "fingerprint")
    )
    aggregates = F.min("id").alias("id"), count("*").alias("rows")
    distinct_fingerprints = KeyTable.of(
        fingerprints.groupBy("fingerprint").agg(*aggregates)
    )
    components = find_connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), radius)
    )

    def with_component(df: DataFrame) -> DataFrame:
        return relabel(
            df.withColumn("component", col("fingerprint")), "component", components
        )

    aggregates = F.min("id").alias("group_id"), F.sum("rows").alias("rows")
    groups = (
        with_component(distinct_fingerprints.rows).groupBy("component").agg(*aggregates)
    )
    multi_row_groups = KeyTable.of(groups.filter(col("rows") > 1).drop("rows"))
    labelled = multi_row_groups.join_to(
        with_component(fingerprints), ["component"], "left"
    )
    return labelled.select(
        "id", "fingerprint", coalesce("group_id", "id").alias("group_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Return the row with the minimum id (nulls last) in each ``simhash_groups`` group, unchanged.

    Ties on id are broken by the text hash, and only one copy of a duplicate row is kept.
    """
    key = struct(
        isnull(id).alias("unnamed"),
        col(id).alias("id"),
        xxhash64(text).alias("text_hash"),
    )
    groups = simhash_groups(docs, id=key, text=text, shingle=shingle, radius=radius)

    # Flatten the key into non-null columns so the window and the join share one shuffle.
    def flatten_key(key: Column) -> list[Column]:
        id_string = coalesce(key.id.cast("string"), lit(""))
        return [
            key.unnamed.alias("unnamed"),
            id_string.alias("name"),
            key.text_hash.alias("text_hash"),
        ]

    canonical_keys = groups.select(flatten_key(col("group_id"))).distinct()
    dedup_window = Window.partitionBy(canonical_keys.columns).orderBy("tie_break")
    tie_break = xxhash64(struct("*").cast("string"))
    return (
        docs.select(
            *flatten_key(key), tie_break.alias("tie_break"), struct("*").alias("row")
        )
        .withColumn("number", row_number().over(dedup_window))
        .filter(col("number") == 1)
        .join(canonical_keys, canonical_keys.columns)
        .select("row.*")
    )


def find_hamming_edges(
    fingerprints: KeyTable, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) connecting distinct fingerprints within ``radius`` bits.

    Each search emits a spanning forest of its matches, so a dense cluster yields about one edge
    per member. The trees, at 12 bytes per fingerprint per block, are broadcast if ``fingerprints``
    is small enough to broadcast. Otherwise they are joined to the probes with a sort-merge join.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be from 0 to {_BITS - 1} bits")
    trees = materialize(_build_shard_trees(fingerprints, radius, tree_size))
    probes = trees.select(
        "shard", col("root").alias("least"), col("values").alias("probes")
    )
    tree_pairs = probes.join(
        trees.hint("broadcast" if fingerprints.is_small else "merge"), "shard"
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe_values, values, edges in zip(*batch.columns, strict=True):
                tree = BkTree(
                    _unpack_array(values, np.uint64), _unpack_array(edges, np.int32)
                )
                src, dst = tree.search(
                    _unpack_array(probe_values, np.uint64), radius
                ).view(np.int64)
                forest_edges = find_local_components(src[src != dst], dst[src != dst])
                yield pa.record_batch(list(forest_edges), ["one", "other"])

    # Edges are undirected, so each pair of trees in a shard is searched in one direction only.
    unique_pairs = tree_pairs.filter(col("least") <= col("root")).repartition(
        "shard", "least", "root"
    )
    return unique_pairs.select("probes", "values", "edges").mapInArrow(
        search_trees, "one long, other long"
    )


def _compute_simhashes(texts: Sequence[bytes], shingle: int) -> np.ndarray:
    words = Words.of([b" ".join(text.lower().split()) for text in texts])
    shingle_lengths = words.counts.clip(1, shingle)
    first_words, shingle_counts = words.windows(shingle_lengths)
    last_words = first_words + np.repeat(shingle_lengths - 1, shingle_counts)
    hashes = hash_spans(words.data, words.starts[first_words], words.stops[last_words])
    votes = np.zeros((len(texts), _BITS), np.int64)
    for row, (start, stop) in enumerate(
        pairwise(counts_to_offsets(shingle_counts).tolist())
    ):
        for chunk_start in range(start, stop, _VOTE_CHUNK_SIZE):
            bits = np.unpackbits(
                hashes[chunk_start : min(chunk_start + _VOTE_CHUNK_SIZE, stop)].view(
                    np.uint8
                )
            )
            votes[row] += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > shingle_counts[:, None]).view(np.int64)


def _build_shard_trees(
    fingerprints: KeyTable, radius: int, tree_size: int
) -> DataFrame:
    """Build BK-trees, one per row. Range partitioning spreads a skewed shard across tasks."""
    shards_per_block = max(1, ceil(2 * fingerprints.count / tree_size))
    num_blocks = radius + 1
    block_bounds = [_BITS * block // num_blocks for block in range(num_blocks + 1)]

    def compute_shard_id(block: int) -> Column:
        start, stop = block_bounds[block : block + 2]
        bits = shiftrightunsigned(shiftleft("fingerprint", start), _BITS - stop + start)
        return pmod(xxhash64(bits), shards_per_block) * num_blocks + block

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids, values = (column.to_numpy() for column in batch.columns)
            for start, stop in pairwise([*find_run_starts(shard_ids), len(values)]):
                for tree_start in range(start, stop, tree_size):
                    tree = BkTree.of(
                        values[tree_start : min(tree_start + tree_size, stop)].view(
                            np.uint64
                        )
                    )
                    tree_key = {
                        "shard": [shard_ids[tree_start]],
                        "root": [values[tree_start]],
                    }
                    tree_data = {
                        "values": [tree.values.tobytes()],
                        "edges": [tree.edges.tobytes()],
                    }
                    yield pa.record_batch(tree_key | tree_data)

    assignments = fingerprints.rows.select(
        explode(array(*map(compute_shard_id, range(num_blocks)))).alias("shard"),
        "fingerprint",
    )
    sorted_rows = assignments.repartitionByRange(
        *assignments.columns
    ).sortWithinPartitions(*assignments.columns)
    return sorted_rows.mapInArrow(
        build_trees, "shard long, root long, values binary, edges binary"
    )


def _unpack_array(packed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    return np.frombuffer(packed.as_py(), dtype)
