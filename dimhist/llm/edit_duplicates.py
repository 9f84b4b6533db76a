"""Near-duplicate grouping by edit distance: fingerprinting, LSH banding and exact verification.

Exact duplicates are collapsed first. Texts that share a band are then verified against their
neighbours in length order, which connects a large cluster with about one comparison per text.
Unconnected candidates are compared in bounded-size blocks, using bigram profiles to prune distant
pairs. Each text is verified against its best candidate first, then against all candidates still in
another component. No connection between candidates is lost, and full texts are joined only to
pairs that pass the profile filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    first,
    floor,
    greatest,
    least,
    length,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from dimhist.llm.components import find_connected_components, relabel
from dimhist.llm.edit_distance import edit_distance
from dimhist.llm.edit_embedding import EditEmbedding
from dimhist.llm.edit_profiles import (
    unpack_profiles,
    distance_lower_bounds,
    may_be_within_distance,
    profile,
)
from dimhist.llm.words import text_digest, encode_utf8
from dimhist.operators.joins import KeyTable
from dimhist.operators.timeline import with_window_columns, lag_value
from dimhist.settings import Setting
from dimhist.sources.scratch import materialize, materialize_counted

# Approximate block size for comparing texts that share a band but are not yet connected.
BLOCK_TEXTS = Setting("spark.dimhist.llm.blockTexts", 1024)


def edit_distance_groups(
    docs: DataFrame,
    max_edits: int,
    *,
    embedding: EditEmbedding | None = None,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``id`` and ``group_id``, the smallest id in its connected component.

    Two texts match if they are equal, or share a band and are at most ``max_edits`` apart. There
    are no false positives, but false negatives become more likely the more the edits shift the
    text. Null text is treated as empty and duplicate rows are preserved. ``group_id`` is null only
    if every id in the group is null.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    embedding = embedding or EditEmbedding()
    hashed_docs = docs.select(id, encode_utf8(text), text_digest(text)).toDF(
        "id", "text", "digest"
    )
    decoded_text = col("text").cast("string")
    texts = materialize(
        hashed_docs.groupBy("digest")
        .agg(F.min("id").alias("id"), first("text").alias("text"))
        .withColumns(
            {
                "fingerprint": embedding.fingerprint(decoded_text),
                "profile": profile(decoded_text),
            }
        )
        .withColumn("length", length(decoded_text))
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_duplicate_components(
        materialize(_find_band_collisions(texts, embedding)), texts, max_edits
    )

    nodes = texts.select("digest", "id", col("node").alias("component"))
    labelled = relabel(nodes, "component", components)
    group_ids = KeyTable.of(
        labelled.groupBy("component").agg(F.min("id").alias("group_id"))
    )
    groups_by_digest = KeyTable.of(
        group_ids.join_to(labelled, ["component"]).select("digest", "group_id")
    )
    return groups_by_digest.join_to(hashed_docs.drop("text"), ["digest"]).select(
        "id", "group_id"
    )


def _find_band_collisions(texts: DataFrame, embedding: EditEmbedding) -> DataFrame:
    """Return the ``node`` and ``length`` of each member of a ``band`` shared by multiple texts."""
    bands = explode(embedding.bands("fingerprint")).alias("band")
    members = texts.select("node", "length", bands)
    shared_bands = members.groupBy("band").count().filter(col("count") > 1)
    return KeyTable.of(shared_bands.select("band")).join_to(members, ["band"])


def _find_duplicate_components(
    members: DataFrame, texts: DataFrame, max_edits: int
) -> KeyTable:
    """Find connected components of the matches within bands, verifying each pair at most once."""
    lag_columns = {"before": lag_value(struct("node", "length"))}
    with_previous = with_window_columns(
        members, ["length", "node"], lag_columns, within=["band"]
    )
    similar_length = with_previous.filter(
        col("length") - col("before.length") <= max_edits
    )
    adjacent_pairs = _deduplicate_pairs(
        similar_length.withColumn("other", col("before.node"))
    )
    is_candidate = may_be_within_distance("one_profile", "other_profile", max_edits)
    initial_candidates = _join_pair_columns(adjacent_pairs, texts, "profile").filter(
        is_candidate
    )
    checked_pairs = materialize(initial_candidates.select("one", "other"))
    edges = materialize(_verified(checked_pairs, texts, max_edits))
    components = find_connected_components(edges)
    for likeliest_only in (True, False):
        filter_pairs = partial(
            _filter_candidate_pairs, max_edits=max_edits, likeliest_only=likeliest_only
        )
        block_pairs = _build_candidate_blocks(members, components, texts, max_edits)
        pairs = _deduplicate_pairs(
            block_pairs.mapInArrow(filter_pairs, "node long, other long")
        )
        candidates, num_candidates = materialize_counted(pairs)
        if not num_candidates:
            break
        edges = edges.union(
            materialize(_verified(candidates.subtract(checked_pairs), texts, max_edits))
        )
        checked_pairs = checked_pairs.union(candidates)
        components = find_connected_components(edges)
    return components


def _build_candidate_blocks(
    members: DataFrame, components: KeyTable, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Build block pairs (``outsiders``, ``partners``) that cover all unconnected candidate pairs.

    A ``cell`` is a bucket of texts sharing a band and a length range; the ranges overlap by half.
    Every unconnected pair has a text outside its bucket's largest component, so only those texts
    are used as queries.
    """
    length_bin = floor(col("length") / (max_edits + 1))
    buckets = explode(
        array(xxhash64("band", length_bin), xxhash64("band", length_bin + 1))
    )
    bucketed = members.select(
        "node", col("node").alias("component"), buckets.alias("cell")
    )
    bucketed = relabel(bucketed, "component", components)

    block_size = BLOCK_TEXTS.of(members.sparkSession)
    count = col("count")
    bucket_stats = (
        bucketed.groupBy("cell", "component")
        .count()
        .groupBy("cell")
        .agg(
            max_by("component", count).alias("main"),
            ceil(F.max(count) / block_size).alias("inner"),
            ceil((F.sum(count) - F.max(count)) / block_size).alias("outer"),
        )
    )
    # The largest component gets negative block ids; all other blocks are numbered from zero.
    node_hash = xxhash64("node")
    in_largest = col("component") == col("main")
    block_id = when(in_largest, -1 - pmod(node_hash, "inner")).otherwise(
        pmod(node_hash, "outer")
    )
    blocks = materialize(
        KeyTable.of(bucket_stats.filter(col("outer") > 0))
        .join_to(bucketed, ["cell"])
        .join(texts.select("node", "profile"), "node")
        .groupBy("cell", "inner", block_id.alias("block"))
        .agg(collect_list(struct("node", "component", "profile")).alias("partners"))
    )
    query_blocks = blocks.filter(col("block") >= 0).select(
        "cell",
        explode(sequence(-col("inner"), "block")).alias("block"),
        col("partners").alias("outsiders"),
    )
    return query_blocks.join(blocks.hint("merge"), ["cell", "block"]).select(
        "outsiders", "partners"
    )


def _filter_candidate_pairs(
    meetings: Iterator[pa.RecordBatch], max_edits: int, likeliest_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the cross-component node pairs in each block pair that pass the profile filter."""
    for batch in meetings:
        for query_block, candidate_block in zip(*batch.columns, strict=True):
            nodes, components, profiles = _unpack_block(candidate_block)
            pairs = []
            for node, component, query_profile in zip(
                *_unpack_block(query_block), strict=True
            ):
                bounds = distance_lower_bounds(query_profile, profiles)
                candidate_idx = np.flatnonzero(
                    (bounds <= max_edits) & (components != component)
                )
                if likeliest_only:
                    candidate_idx = candidate_idx[bounds[candidate_idx].argsort()[:1]]
                pairs.append(
                    np.array([np.full(len(candidate_idx), node), nodes[candidate_idx]])
                )
            yield pa.record_batch(list(np.hstack(pairs)), ["node", "other"])


def _unpack_block(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, components, profiles = block.values.flatten()
    return nodes.to_numpy(), components.to_numpy(), unpack_profiles(profiles)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("one"), greatest("node", "other").alias(
        "other"
    )
    return pairs.select(*endpoints).distinct()


def _join_pair_columns(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from both texts of each pair, prefixed with ``one_`` and ``other_``."""
    for side in ("one", "other"):
        pairs = pairs.join(
            texts.select("node", column).toDF(side, f"{side}_{column}"), side
        )
    return pairs


def _verified(pairs: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    distance = edit_distance(col("one_text"), col("other_text"), max_edits)
    return (
        _join_pair_columns(pairs, texts, "text")
        .filter(distance.isNotNull())
        .select("one", "other")
    )
