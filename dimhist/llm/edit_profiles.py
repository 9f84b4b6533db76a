"""256-byte bigram profiles that prune most distant pairs without reading the full texts.

A profile counts a text's character bigrams. An edit removes at most two bigrams and adds at most
two, so a quarter of the L1 distance between the counts is a lower bound on the edit distance
(Ukkonen, TCS 1992). Hash collisions and counter overflow can only lower that bound, so the filter
has no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from dimhist.llm.arrays import unpack
from dimhist.llm.edit_distance import to_code_points
from dimhist.llm.hashing import avalanche
from dimhist.llm.words import encode_utf8

_NUM_BUCKETS = 256
_BIGRAMS_PER_EDIT = 4


def profile(text: Column | str) -> Column:
    """Return the bigram profile of the full text, or all zeros if it is null or has no bigrams."""

    @arrow_udf("binary")
    def count_bigrams(texts: pa.Array) -> pa.Array:
        counts = (
            compute_profile(text.as_py().decode(errors="replace")).tobytes()
            for text in texts
        )
        return pa.array(counts, pa.binary())

    return count_bigrams(encode_utf8(text))


def may_be_within_distance(
    left: Column | str, right: Column | str, max_edits: int
) -> Column:
    """Check whether the edit distance lower bound from two profiles is at most ``max_edits``."""

    @arrow_udf("boolean")
    def is_within_bound(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            distance_lower_bounds(
                unpack_profiles(left_batch), unpack_profiles(right_batch)
            )
            <= max_edits
        )

    return is_within_bound(left, right)


def compute_profile(text: str) -> np.ndarray:
    """Count the text's bigrams per hash bucket, modulo 256."""
    code_points = to_code_points(text).astype(np.uint64)
    buckets = avalanche(code_points[:-1] << 32 | code_points[1:]) % _NUM_BUCKETS
    return np.bincount(buckets.view(np.int64), minlength=_NUM_BUCKETS).astype(np.uint8)


def unpack_profiles(packed: pa.Array) -> np.ndarray:
    """Unpack binary ``profile`` values into a matrix with one row per profile."""
    return unpack(packed, np.uint8).reshape(-1, _NUM_BUCKETS)


def distance_lower_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an edit distance lower bound between ``left`` and each profile in ``right``."""
    l1_distances = np.minimum(left - right, right - left).sum(axis=-1, dtype=np.int32)
    return -(-l1_distances // _BIGRAMS_PER_EDIT)
