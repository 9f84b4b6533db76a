"""Word tokenization on the six ASCII whitespace characters. A null text has no words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    trim,
    unhex,
    zeroifnull,
)

from dimhist.llm.arrays import counts_to_offsets, concat_ranges
from dimhist.llm.hashing import hash_spans

# The same six whitespace characters that ``bytes.split`` splits on.
_WHITESPACE = r"\x20\x09-\x0D"


def encode_utf8(text: Column | str) -> Column:
    """Encode a text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text, treating null as empty."""
    return unhex(sha2(encode_utf8(text), 256))


def word_count(text: Column | str) -> Column:
    """Count the whitespace-delimited words in a text."""
    return zeroifnull(regexp_count(text, lit(f"[^{_WHITESPACE}]+"))).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    collapsed = regexp_replace(text, rf"[{_WHITESPACE}]{{2,}}|[\x09-\x0D]", " ")
    return coalesce(trim(collapsed), lit(""))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as spans of a shared buffer.

    Attributes:
        data: The concatenated texts, separated and padded by spaces.
        starts, stops: The start and exclusive end offset of each word in ``data``.
        origins: The start offset of each text in ``data``.
        bounds: Text ``i`` contains the words with indices ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        """Split UTF-8 texts into words."""
        data = b" ".join([b"", *texts, b""])
        byte_values = np.frombuffer(data, np.uint8)
        is_space = (byte_values == 0x20) | (byte_values >= 0x09) & (byte_values <= 0x0D)
        starts, stops = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_offsets = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            data,
            starts,
            stops,
            text_offsets[:-1],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.stops)

    def windows(self, length: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``length``-word window within a text, and counts per text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), window_counts
