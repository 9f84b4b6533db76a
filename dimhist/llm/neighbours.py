"""Exact maximum inner product search using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task processes one
block of each. It multiplies their int8 codes one tile at a time, which estimates every inner
product with a known error bound. Only pairs whose upper bound reaches the k-th best lower bound are
rescored in double precision. Whole strips of a tile are pruned first, so most pairs cost only their
code product. A heap then merges the per-block results for each query.

The bounds hold for every pair, so no neighbour is missed: recall is 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from dimhist.llm.arrays import (
    to_list_array,
    to_matrix,
    counts_to_offsets,
    concat_ranges,
)
from dimhist.settings import Setting
from dimhist.sources.scratch import materialize

# Approximate number of vector components per block.
BLOCK_VALUES = Setting("spark.dimhist.llm.blockValues", 1 << 21)

# Number of strips per tile, and maximum number of candidates per strip.
_STRIPS_PER_TILE = 1 << 16
_MAX_STRIP_WIDTH = 32
# A strip gives a lower bound for only one neighbour, so narrow them to get this many per neighbour.
_STRIPS_PER_NEIGHBOUR = 16
# Sums of up to this many code products are exact in float32, where BLAS is fastest.
_MAX_EXACT_FLOAT32_DIMS = (1 << 24) // 127**2
# Allowance for float64 rounding error in the bounds, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-12


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query.

    The result has columns ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``score``.

    The score is the double-precision inner product, and ties go to the smaller integer id.
    Candidates with the query's own id or a different dimension are excluded. Rows are dropped if
    the id is null, or if the vector is null, empty or zero or contains a null or non-finite
    component. Duplicate ids are resolved by keeping the lexicographically greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    block_size = BLOCK_VALUES.of(spark)
    query_df, query_values = _filter_valid_vectors(queries.select(id, vector), 2 * k)
    candidate_df, candidate_values = _filter_valid_vectors(
        candidates.select(id, vector), 1
    )
    grid_cols = max(1, ceil(candidate_values / block_size))
    grid_rows = max(
        ceil(query_values / block_size),
        ceil(spark.sparkContext.defaultParallelism / grid_cols),
    )
    query_df = query_df.withColumns(
        {"row": _hash_block_id(grid_rows), "column": _explode_block_ids(grid_cols)}
    )
    candidate_df = candidate_df.withColumns(
        {"row": _explode_block_ids(grid_rows), "column": _hash_block_id(grid_cols)}
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, candidate_block, k)

    block_keys = "dimensions", "row", "column"
    return (
        query_df.groupBy(*block_keys)
        .cogroup(candidate_df.groupBy(*block_keys))
        .applyInArrow(search, "query_id long, ids array<long>, scores array<double>")
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge_by_heap(batches, k),
            "query_id long, rank int, neighbour_id long, score double",
        )
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors approximated as int8 ``codes`` times ``scales``.

    ``lengths`` holds the L2 norms of the vectors and ``errors`` bounds their quantisation errors.
    The codes are stored in the narrowest dtype in which BLAS can multiply them without rounding.
    """

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise the rows of a matrix. No row may be all zeros."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        scales = max_abs / 127
        codes = scaled.round().astype(np.int8)
        norms = np.linalg.norm(scaled, axis=1) * scales
        errors = (
            np.linalg.norm(scaled - codes, axis=1) * scales
            + _ROUNDING_TOLERANCE * norms
        )
        dtype = (
            np.float32 if vectors.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        return cls(codes.astype(dtype), scales, norms, errors)

    def products(self, other: QuantisedVectors) -> np.ndarray:
        """Return the exact pairwise inner products of these codes and those of ``other``."""
        return self.codes @ other.codes.T

    def bounds(
        self,
        other: QuantisedVectors,
        products: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Cauchy-Schwarz lower and upper bounds on the inner products of the vectors at
        ``rows`` with those at ``columns`` of ``other``, given the ``products`` of their codes.
        """
        estimates = products * (self.scales[rows] * other.scales[columns])
        margins = (self.lengths + self.errors)[rows] * other.errors[columns]
        margins += self.errors[rows] * other.lengths[columns]
        return estimates - margins, estimates + margins


class StripIndex:
    """An index that groups candidates into strips of consecutive rows to prune top-``k`` search.

    Pruning is more effective when the scales within a strip are similar.
    """

    def __init__(self, candidates: QuantisedVectors, k: int):
        self._candidates = candidates
        self._k = k
        count = len(candidates.scales)
        width = min(max(count // (k * _STRIPS_PER_NEIGHBOUR), 1), _MAX_STRIP_WIDTH)
        self._starts = starts = np.arange(0, count, width)
        self._sizes = np.diff(starts, append=count)
        max_norms = np.maximum.reduceat(candidates.lengths, starts)
        max_errors = np.maximum.reduceat(candidates.errors, starts)
        scale_bounds = (
            op.reduceat(candidates.scales, starts) for op in (np.minimum, np.maximum)
        )
        self._extremes = [
            replace(candidates, scales=scales, lengths=max_norms, errors=max_errors)
            for scales in scale_bounds
        ]

    def __len__(self) -> int:
        return len(self._starts)

    def survivors(self, queries: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of pairs that may be in their query's top ``k``.

        A strip's maximum product gives a lower bound for one of its pairs and an upper bound for
        all of them.
        """
        products = queries.products(self._candidates)
        strip_max = np.maximum.reduceat(products, self._starts, axis=1)
        grid = np.indices(strip_max.shape, sparse=True)
        at_min, at_max = (
            queries.bounds(extreme, strip_max, *grid) for extreme in self._extremes
        )
        lower = np.minimum(at_min[0], at_max[0])
        upper = np.maximum(at_min[1], at_max[1])
        padded = np.pad(
            np.fmax(lower, -np.inf), [(0, 0), (self._k, 0)], constant_values=-np.inf
        )
        threshold = np.partition(padded, -self._k, axis=1)[:, -self._k]

        rows, strips = np.nonzero(~(upper < threshold[:, None]))
        sizes = self._sizes[strips]
        rows = np.repeat(rows, sizes)
        columns = concat_ranges(self._starts[strips], sizes)
        _, upper = queries.bounds(
            self._candidates, products[rows, columns], rows, columns
        )
        keep_mask = ~(upper < threshold[rows])
        return rows[keep_mask], columns[keep_mask]


def _filter_valid_vectors(vectors: DataFrame, overhead: int) -> tuple[DataFrame, int]:
    """Return valid, deduplicated rows and their total component count plus ``overhead`` per row."""
    df = vectors.toDF("id", "vector").withColumn("id", col("id").cast("long"))
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = (
        df.filter(
            isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", size("vector"))
    )
    metrics = Observation()
    total = zeroifnull(F.sum(col("dimensions") + overhead))
    return (
        materialize(valid_df.observe(metrics, total.alias("values"))),
        metrics.get["values"],
    )


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), num_blocks).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find the top ``k`` neighbours within a candidate block for each query in a query block."""
    query_ids = queries["id"].to_numpy()
    tile_results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(candidates):
        tile_results.extend(_search_tiles(queries, candidates, k))
    query_indices, ids, scores = map(np.concatenate, zip(*tile_results, strict=True))
    offsets = counts_to_offsets(np.bincount(query_indices, minlength=len(queries)))
    list_columns = {
        "ids": to_list_array(ids, offsets),
        "scores": to_list_array(scores, offsets),
    }
    return pa.table({"query_id": query_ids, **list_columns})


def _search_tiles(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the query indices, neighbour ids and scores of each tile's top-``k`` matches."""
    query_ids = queries["id"].to_numpy()
    query_vectors = to_matrix(queries["vector"])
    candidate_ids, vectors = _drop_excess_duplicates(candidates, k)
    # Search for k + 1 neighbours because one may be the query itself.
    index = StripIndex(QuantisedVectors.of(vectors), k + 1)
    components = vectors.T.copy()
    tile_height = max(1, _STRIPS_PER_TILE // max(len(index), k))
    for offset in range(0, len(query_vectors), tile_height):
        tile = query_vectors[offset : offset + tile_height]
        rows, columns = index.survivors(QuantisedVectors.of(tile))
        is_not_self = query_ids[offset + rows] != candidate_ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]

        # Sum in a fixed order so that identical vectors get identical scores in every block.
        scores = np.zeros(len(rows))
        for query_component, candidate_component in zip(
            tile.T, components, strict=True
        ):
            scores += query_component[rows] * candidate_component[columns]
        order = np.lexsort([candidate_ids[columns], -scores, rows])
        top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
        yield offset + rows[top_k], candidate_ids[columns[top_k]], scores[top_k]


def _drop_excess_duplicates(
    candidates: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by scale, keeping at most ``k + 1`` copies of each vector.

    Duplicate vectors tie, so the bounds cannot separate them and all would be rescored exactly.
    Since ties go to the smaller id, only the first ``k`` are needed, plus one in case the query
    itself is among them.
    """
    sorted_candidates = candidates.sort_by("id")
    ids = sorted_candidates["id"].to_numpy()
    vectors = to_matrix(sorted_candidates["vector"])
    row_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    order = row_bytes.argsort(kind="stable")
    keep_mask = np.ones(len(ids), bool)
    keep_mask[order[k + 1 :]] = row_bytes[order[k + 1 :]] != row_bytes[order[: -k - 1]]
    scale_order = np.abs(vectors).max(axis=1).argsort()
    keep_indices = scale_order[keep_mask[scale_order]]
    return ids[keep_indices], vectors[keep_indices]


def _merge_by_heap(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge per-block results with a size-``k`` heap. Each query's rows must be contiguous."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for query_id, group in groupby(rows, itemgetter("query_id")):
        pairs = (
            pair
            for row in group
            for pair in zip(row["scores"], row["ids"], strict=True)
        )
        if top_k := heapq.nsmallest(k, pairs, key=lambda pair: (-pair[0], pair[1])):
            scores, ids = zip(*top_k, strict=True)
            ranks = np.arange(1, len(top_k) + 1, dtype=np.int32)
            columns = [[query_id] * len(top_k), ranks, ids, scores]
            yield pa.record_batch(
                columns, ["query_id", "rank", "neighbour_id", "score"]
            )
