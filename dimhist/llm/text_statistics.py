"""Language-agnostic surface features of text."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from dimhist.llm.arrays import iter_chunks, find_run_starts
from dimhist.llm.hashing import avalanche
from dimhist.llm.words import Words

# Byte classes whose relative frequencies are measured. The last covers non-ASCII characters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,",
    b"!?",
    b"\"'()-:;",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)
# Maps word length in bytes to a histogram bin: 1, 2-3, 4-7, 8-15 and 16+.
_LENGTH_CLASSES = np.array([0, 0, 1, 1, *[2] * 4, *[3] * 8, 4])
_PHRASE_LENGTHS = (1, 3)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature vector over each full UTF-8 text: word count, byte entropy, byte class
    and word length distributions, and n-gram repetition ratios."""
    return np.concatenate(
        [_compute_chunk_statistics(chunk) for chunk in iter_chunks(texts)]
    )


def _compute_chunk_statistics(texts: Sequence[bytes]) -> np.ndarray:
    words = Words.of(texts)
    word_hashes = words.hashes()
    byte_freqs = _normalize_counts(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    ratios = [
        byte_freqs[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES
    ]
    ratios.extend(_word_length_distribution(words).T)
    for ngram_size in _PHRASE_LENGTHS:
        ratios.extend(_repetition_ratios(words, word_hashes, ngram_size))
    entropy = -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
        axis=1
    )
    # The square root amplifies differences between the small ratios of rare symbols.
    return np.column_stack([np.log1p(words.counts), entropy, *np.sqrt(ratios)])


def _word_length_distribution(words: Words) -> np.ndarray:
    num_texts = len(words.counts)
    num_bins = _LENGTH_CLASSES[-1] + 1
    bin_indices = np.repeat(np.arange(num_texts) * num_bins, words.counts)
    bin_indices += _LENGTH_CLASSES.take(words.stops - words.starts, mode="clip")
    return _normalize_counts(
        np.bincount(bin_indices, minlength=num_texts * num_bins).reshape(
            num_texts, num_bins
        )
    )


def _repetition_ratios(
    words: Words, word_hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return each text's fractions of n-grams that repeat any earlier n-gram and its top n-gram."""
    ngram_starts, ngram_counts = words.windows(ngram_size)
    ngram_hashes = word_hashes[ngram_starts]
    for offset in range(1, ngram_size):
        ngram_hashes = avalanche(ngram_hashes) + word_hashes[ngram_starts + offset]
    # Pack the text index into the high bits so a single sort groups the n-grams of all texts.
    keys = (
        np.repeat(np.arange(len(ngram_counts), dtype=np.uint64) << 40, ngram_counts)
        | ngram_hashes >> 24
    )
    keys.sort()
    run_starts = find_run_starts(keys)
    text_indices = (keys[run_starts] >> 40).astype(np.int64)
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(ngram_counts), np.int64)
    np.maximum.at(max_repeats, text_indices, repeats)
    return np.array(
        [np.bincount(text_indices, repeats, len(ngram_counts)), max_repeats]
    ) / np.maximum(ngram_counts, 1)


def _normalize_counts(counts: np.ndarray | list[np.ndarray]) -> np.ndarray:
    return counts / np.maximum(np.sum(counts, axis=1, keepdims=True), 1)
