"""CGK embedding: fingerprints that map small edit distances to small Hamming distances.

A random walk scans a text from the start. Each step emits the current character, and a random bit
determined by the step and that character decides whether to advance. All texts use the same random
bits, so walks over two texts offset by an insertion quickly resynchronise and stay aligned
(Chakraborty, Goldenberg and Koucky, STOC 2016).

A fingerprint samples the output of several walks. Each sample is a size-one reservoir over the
steps, again with shared randomness: it is uniform over the whole walk, and texts of similar length
are sampled at the same step. Consecutive samples form LSH bands, and texts that share a band are
candidates for exact comparison (Zhang and Zhang, KDD 2017).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from dimhist.llm.arrays import pack, unpack
from dimhist.llm.edit_distance import to_code_points, edit_distance
from dimhist.llm.words import encode_utf8

# Number of steps to run before dropping finished texts from the active set.
_STEPS_PER_BATCH = 256
# Upper bound on walk length, given that a Spark string is shorter than 2 GiB.
_MAX_STEPS = 1 << 34


@dataclass(frozen=True)
class EditEmbedding:
    """Fingerprint seed and dimensions. Fingerprints are comparable only within one embedding.

    More ``walks`` or ``bands_per_walk`` improve recall. Longer bands produce fewer candidates.
    """

    walks: int = 6
    bands_per_walk: int = 3
    band_length: int = 12
    seed: int = 0

    @property
    def samples(self) -> int:
        """The number of samples in a fingerprint."""
        return self.walks * self.bands_per_walk * self.band_length

    def fingerprint(self, text: Column | str) -> Column:
        """Fingerprint the full text, one byte per sample. Null and empty texts yield all zeros."""

        @arrow_udf("binary")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            samples = self.sample_walks(
                text.as_py().decode(errors="replace") for text in texts
            )
            return pack(samples.ravel(), np.arange(len(texts) + 1) * self.samples)

        return compute_fingerprints(encode_utf8(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching fingerprint samples (about 0.08 for unrelated prose)."""

        @arrow_udf("double")
        def compute_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            is_match = unpack(left_batch, np.uint8) == unpack(right_batch, np.uint8)
            return pa.array(is_match.reshape(-1, self.samples).mean(axis=1))

        zero_fingerprint = lit(bytes(self.samples))
        return compute_similarity(
            coalesce(left, zero_fingerprint), coalesce(right, zero_fingerprint)
        )

    def bands(self, fingerprint: Column | str) -> Column:
        """Hash each band of a fingerprint to a 64-bit key."""
        starts = range(1, self.samples + 1, self.band_length)
        bands = (substring(fingerprint, start, self.band_length) for start in starts)
        return array(*(xxhash64(lit(index), band) for index, band in enumerate(bands)))

    def signed(self, text: str) -> Column:
        """Return a struct of ``text`` and its ``fingerprint``."""
        return struct(
            col(text).alias("text"), self.fingerprint(text).alias("fingerprint")
        )

    def verified_distance(self, left: Column, right: Column, max_edits: int) -> Column:
        """Return the edit distance between the texts of two structs built by ``signed``.

        The result is null unless they share a band and are at most ``max_edits`` apart.
        """
        shares_band = arrays_overlap(
            self.bands(left.fingerprint), self.bands(right.fingerprint)
        )
        texts = (when(shares_band, encode_utf8(side.text)) for side in (left, right))
        return edit_distance(*texts, max_edits)

    def sample_walks(self, texts: Iterable[str]) -> np.ndarray:
        """Return one row of samples per text, vectorising each step across all walks and texts."""
        symbols, offsets = _build_symbol_buffer(texts)
        samples = np.zeros((self.samples, len(offsets)), np.uint8)
        rng = np.random.RandomState(self.seed)
        schedule = self._renewals(rng)
        samples_per_walk = self.samples // self.walks
        active_idx = np.arange(len(offsets))
        positions = np.tile(offsets, (self.walks, 1))
        steps = count()
        while len(active_idx):
            for multipliers in rng.randint(
                0, 256, (_STEPS_PER_BATCH, self.walks, 1), np.uint8
            ):
                emitted = symbols.take(positions)
                for sample_idx in schedule.get(next(steps), ()):
                    walk_symbols = emitted[sample_idx // samples_per_walk]
                    samples[sample_idx, active_idx[walk_symbols > 0]] = walk_symbols[
                        walk_symbols > 0
                    ]
                # The top bit of a random multiple is unbiased for all symbols but the 0 terminator.
                positions += emitted * multipliers > 127
            is_active = emitted.any(axis=0)
            active_idx = active_idx[is_active]
            positions = positions.compress(is_active, axis=1)
        return samples.T

    def _renewals(self, rng: np.random.RandomState) -> dict[int, list[int]]:
        """Map each step ``n`` to the samples it replaces, each with probability 1 / (n + 1)."""
        schedule = defaultdict(list)
        for sample_idx in range(self.samples):
            step = 0
            while step < _MAX_STEPS:
                schedule[step].append(sample_idx)
                step = int((step + 1) / (1 - rng.random_sample()))
        return schedule


def _build_symbol_buffer(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of zero-terminated texts as symbols from 1 to 255, and their start offsets."""
    symbols, offsets = bytearray(), []
    for text in texts:
        offsets.append(len(symbols))
        symbols += (to_code_points(text) % 255 + 1).astype(np.uint8).tobytes() + b"\0"
    return np.frombuffer(symbols, np.uint8), np.array(offsets, np.int64)
