"""Substring deduplication: remove passages that also occur in an earlier document.

Each fixed-length window of words gets a Rabin-Karp hash. Spark shuffles the hashes into buckets,
where each occurrence is compared with the minimum document id for that hash. Repeated hashes are
joined back to their documents, and the matching windows are merged into maximal intervals and
removed.

Windows are shuffled as packed binary blocks rather than one row each. Hashes are deduplicated
map-side within every few megabytes of text, so a passage that occurs in a third of all documents
does not skew a bucket.

A second hash selects the bucket, and the bucket count grows with the corpus. The collision
probability per window therefore stays near 1e-13 regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from dimhist.llm.arrays import (
    counts_to_offsets,
    iter_chunks,
    pack,
    find_run_starts,
    iter_slices,
    run_start_mask,
    unpack,
)
from dimhist.llm.hashing import avalanche
from dimhist.llm.words import Words, encode_utf8
from dimhist.settings import Setting
from dimhist.sources.scratch import materialize, releasing_shuffles

# Bytes of text per bucket, and roughly the amount a task processes at a time.
BUCKET_BYTES = Setting("spark.dimhist.llm.bucketBytes", 4 << 20)

# Polynomial hashes modulo 2**64 have known collisions among longer sequences.
MAX_WINDOW = 255

# Odd polynomial bases for the window hash and the bucketing hash.
_BASE = 0x9FB21C651E98DF25
_BUCKET_BASE = 0xD1342543DE82EF95

_BLOCK_SCHEMA = "settled boolean, bucket long, hashes binary, ids binary"
_INTERVAL_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "intervals": pa.list_(_INTERVAL_TYPE), "text": pa.binary()}
)


def remove_repeats(
    docs: DataFrame, window: int, *, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs under a smaller integer id.

    Returns one row per input row, with the columns
        ``row``: the input row as a struct,
        ``n_words`` and ``n_removed``,
        ``intervals``: the maximal ranges of removed words, zero-based with ``stop`` exclusive,
        ``kept_text``: the text without those ranges and their trailing whitespace.

    Windows are matched against the original input, and repeats within a document are kept. A text
    with nothing to remove is returned unchanged, even if null or empty. Rows that share an id count
    as one document and are not deduplicated against each other. Rows with a null id pass through
    unchanged and do not affect other rows.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"a window must have from 1 to {MAX_WINDOW} words")
    texts = docs.select(
        col(id).cast("long").alias("id"), encode_utf8(text).alias("text")
    )
    with releasing_shuffles(docs.sparkSession):
        repeated_hashes = materialize(
            _find_repeated_hashes(texts.where(isnotnull("id")), window)
        )

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        chunks = (
            (texts[row_slice].to_pylist(), hashes[row_slice].to_pylist())
            for row_slice in iter_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.array(_remove_repeated_spans(*chunk, window), _REMOVAL_RESULT_TYPE)
                for chunk in chunks
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its result.
    remove_spans_udf = remove_spans.asNondeterministic()
    keyed_docs = docs.select(col(id).cast("long").alias("id"), struct("*").alias("row"))
    original_text = col("row")[text]
    result = col("cut")
    removed_count = aggregate(
        result.intervals,
        lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return (
        keyed_docs.join(repeated_hashes, "id", "left")
        .withColumn("cut", remove_spans_udf(encode_utf8(original_text), "hashes"))
        .select(
            "row",
            "cut.n_words",
            removed_count.alias("n_removed"),
            "cut.intervals",
            coalesce(result.text.cast("string"), original_text).alias("kept_text"),
        )
    )


def rolling_hashes(tokens: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the polynomial hash in ``base`` of every ``window`` consecutive tokens, modulo 2**64.

    Each hash is the difference of two prefix sums, rescaled by a power of the base's modular
    inverse, so the cost does not depend on the window length.
    """
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * _powers(base, len(tokens)), out=prefix_sums[1:])
    window_sums = prefix_sums[window:] - prefix_sums[:-window]
    return window_sums * _powers(pow(base, -1, 1 << 64), len(window_sums))


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _find_repeated_hashes(texts: DataFrame, window: int) -> DataFrame:
    """Return, per ``id`` with repeats, the sorted window ``hashes`` shared with a smaller id."""
    spark = texts.sparkSession
    bucket_bytes = BUCKET_BYTES.of(spark)
    corpus_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    buckets = max(
        ceil(corpus_bytes / bucket_bytes),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def resolve_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_repeats(blocks, buckets, bucket_bytes)

    build_blocks = partial(
        _build_window_blocks, window=window, buckets=buckets, size=bucket_bytes
    )
    return (
        texts.mapInArrow(build_blocks, _BLOCK_SCHEMA)
        .groupBy("settled", "bucket")
        .applyInArrow(resolve_bucket, _BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_group_by_document, "id long, hashes binary")
    )


def _build_window_blocks(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of window hashes, marking repeats found within a slice as already resolved."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], size):
            hashed_chunks = (
                _hash_windows(chunk, window)
                for chunk in iter_chunks(batch["text"][row_slice])
            )
            window_counts, hashes, bucket_hashes = map(
                np.concatenate, zip(*hashed_chunks, strict=True)
            )
            ids = np.repeat(batch["id"][row_slice].to_numpy(), window_counts)
            is_first, is_repeat = _first_and_repeat_masks(hashes, ids)
            yield _pack_blocks(
                False, bucket_hashes[is_first], buckets, hashes[is_first], ids[is_first]
            )
            yield _pack_resolved_blocks(buckets, hashes[is_repeat], ids[is_repeat])


def _hash_windows(texts: Sequence[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Return the window count per text, the window hashes and the bucketing hashes."""
    words = Words.of(texts)
    tokens, (window_starts, window_counts) = words.hashes(), words.windows(window)
    return window_counts, *(
        rolling_hashes(tokens, window, base)[window_starts]
        for base in (_BASE, _BUCKET_BASE)
    )


def _find_bucket_repeats(
    blocks: Iterator[pa.RecordBatch], buckets: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats in one bucket, retaining only the minimum id per hash between chunks."""
    hashes = np.zeros(0, np.uint64)
    ids = np.zeros(0, np.int64)
    for chunk in _chunk_batches(blocks, 4 * size):
        incoming = unpack(chunk["hashes"], np.uint64), unpack(chunk["ids"], np.int64)
        if chunk["settled"][0].as_py():
            yield _pack_resolved_blocks(buckets, *incoming)
            continue
        hashes = np.append(hashes, incoming[0])
        ids = np.append(ids, incoming[1])
        is_first, is_repeat = _first_and_repeat_masks(hashes, ids)
        yield _pack_resolved_blocks(buckets, hashes[is_repeat], ids[is_repeat])
        hashes, ids = hashes[is_first], ids[is_first]


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _first_and_repeat_masks(
    hashes: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one minimum-id occurrence per hash, and for all those with larger ids."""
    order = hashes.argsort()
    is_run_start = run_start_mask(hashes[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    shared_indices = order[is_shared]
    groups = is_run_start[is_shared].cumsum() - 1
    min_ids = np.minimum.reduceat(ids[shared_indices], find_run_starts(groups))
    has_larger_id = ids[shared_indices] > min_ids[groups]
    is_first = np.ones(len(ids), bool)
    is_repeat = np.zeros(len(ids), bool)
    is_first[shared_indices] = False
    is_first[
        shared_indices[~has_larger_id][find_run_starts(groups[~has_larger_id])]
    ] = True
    is_repeat[shared_indices[has_larger_id]] = True
    return is_first, is_repeat


def _pack_resolved_blocks(
    buckets: int, hashes: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Pack confirmed repeats into blocks bucketed by document id."""
    return _pack_blocks(True, avalanche(ids.view(np.uint64)), buckets, hashes, ids)


def _pack_blocks(
    is_resolved: bool,
    bucket_hashes: np.ndarray,
    buckets: int,
    hashes: np.ndarray,
    ids: np.ndarray,
) -> pa.RecordBatch:
    """Pack hashes and ids into one row per bucket, using the high bits of ``bucket_hashes``."""
    bucket_ids = ((bucket_hashes >> 32) * buckets >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = bucket_ids.argsort(kind="stable")
    starts = find_run_starts(bucket_ids[order])
    bounds = np.append(starts, len(order))
    return pa.record_batch(
        {
            "settled": np.full(len(starts), is_resolved),
            "bucket": bucket_ids[order[starts]].astype(np.int64),
            "hashes": pack(hashes[order], bounds),
            "ids": pack(ids[order], bounds),
        }
    )


def _group_by_document(blocks: pa.Table) -> pa.Table:
    hashes = unpack(blocks["hashes"], np.uint64)
    ids = unpack(blocks["ids"], np.int64)
    order = np.lexsort([hashes, ids])
    order = order[run_start_mask(hashes[order]) | run_start_mask(ids[order])]
    starts = find_run_starts(ids[order])
    packed = pack(hashes[order], np.append(starts, len(order)))
    return pa.table({"id": ids[order[starts]], "hashes": packed})


def _remove_repeated_spans(
    texts: Sequence[bytes], repeated_hashes: Sequence[bytes | None], window: int
) -> list[dict]:
    """Remove the windows matching ``repeated_hashes`` and return one result record per text."""
    results = [
        {"n_words": count, "intervals": []} for count in Words.of(texts).counts.tolist()
    ]
    affected_rows = [row for row, hashes in enumerate(repeated_hashes) if hashes]
    words = Words.of([texts[row] for row in affected_rows])
    window_starts, window_counts = words.windows(window)
    hashes = rolling_hashes(words.hashes(), window, _BASE)[window_starts]
    for index, (start, stop) in enumerate(pairwise(counts_to_offsets(window_counts))):
        row, doc_hashes = affected_rows[index], hashes[start:stop]
        doc_repeats = np.frombuffer(repeated_hashes[row], np.uint64)
        match_starts = np.flatnonzero(
            doc_repeats.take(doc_repeats.searchsorted(doc_hashes), mode="clip")
            == doc_hashes
        )
        if len(match_starts):
            intervals = _merge_windows(match_starts, window)
            word_starts = words.starts[words.bounds[index] : words.bounds[index + 1]]
            offsets = np.append(word_starts - words.origins[index], len(texts[row]))
            bounds = [0, *offsets[intervals].ravel(), len(texts[row])]
            deduped_text = b"".join(
                texts[row][span] for span in map(slice, bounds[::2], bounds[1::2])
            )
            results[row].update(
                intervals=list(map(tuple, intervals.tolist())), text=deduped_text
            )
    return results


def _merge_windows(window_starts: np.ndarray, window: int) -> np.ndarray:
    """Merge sorted windows that overlap or touch into maximal (start, stop) word intervals."""
    is_interval_start = np.append(True, np.diff(window_starts) > window)
    return np.column_stack(
        [
            window_starts[is_interval_start],
            window_starts[np.roll(is_interval_start, -1)] + window,
        ]
    )
