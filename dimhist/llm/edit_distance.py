"""Exact edit distance for long, nearly identical texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits``.

    The result is also null if either text is null. Spark's built-in function is quadratic in the
    text length, whereas this one is quadratic in the distance.
    """

    @arrow_udf("int")
    def compute_distances(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        distances = (
            (
                bounded_edit_distance(
                    _decode_utf8(left_text), _decode_utf8(right_text), max_edits
                )
                if left_text.is_valid and right_text.is_valid
                else None
            )
            for left_text, right_text in zip(left_texts, right_texts, strict=True)
        )
        return pa.array(distances, pa.int32())

    return compute_distances(left.cast("binary"), right.cast("binary"))


def bounded_edit_distance(left: str, right: str, max_edits: int) -> int | None:
    """Return the edit distance using Ukkonen's diagonal algorithm, or None above ``max_edits``.

    ``frontier`` maps each diagonal to the furthest position in ``left`` reached with ``edits`` edits.
    """
    target_diag = len(right) - len(left)
    if abs(target_diag) > max_edits or _distance_lower_bound(left, right) > max_edits:
        return None
    frontier = {0: -1}
    for edits in range(max_edits + 1):
        remaining_edits = max_edits - edits
        previous = frontier
        frontier = {}
        min_diag = max(-edits, -len(left), target_diag - remaining_edits)
        for diag in range(
            min_diag, min(edits, len(right), target_diag + remaining_edits) + 1
        ):
            substitution = previous.get(diag, -2) + 1
            deletion = previous.get(diag + 1, -2) + 1
            insertion = previous.get(diag - 1, -1)
            pos = min(
                max(substitution, deletion, insertion), len(left), len(right) - diag
            )
            frontier[diag] = _find_next_mismatch(left, right, pos, diag)
        if frontier.get(target_diag) == len(left):
            return edits
    return None


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _decode_utf8(value: pa.BinaryScalar) -> str:
    return value.as_py().decode(errors="replace")


def _distance_lower_bound(left: str, right: str) -> int:
    """Return a lower bound on the distance: an edit changes at most two character counts by one."""
    left_counts, right_counts = (
        np.bincount(to_code_points(text) & 0xFF, minlength=256)
        for text in (left, right)
    )
    return np.abs(left_counts - right_counts).sum() // 2


def _find_next_mismatch(left: str, right: str, pos: int, diag: int) -> int:
    """Find the position in ``left`` of the next mismatch on a diagonal, using galloping search."""
    end, stride = min(len(left), len(right) - diag), 1
    while stride:
        next_pos = pos + stride
        if (
            next_pos <= end
            and left[pos:next_pos] == right[pos + diag : next_pos + diag]
        ):
            pos, stride = next_pos, stride * 2
        else:
            stride //= 2
    return pos
