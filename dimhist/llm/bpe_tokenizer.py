"""Task-local BPE operations: encode and decode pieces of text, and merge their encodings."""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from unicodedata import category

import numpy as np
from tokenizers import Tokenizer

# Token cache limits: the number of entries and the size of each cached word.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 64

# Initial number of characters to re-encode on each side of a piece boundary.
_INITIAL_WINDOW_RADIUS = 64
# Number of tokens a window must match on each side, beyond those affected by the boundary.
_MIN_MATCHING_TOKENS = 4


class BpeTokenizer:
    """A tokenizer in the JSON format of the ``tokenizers`` library, without truncation, padding
    or added special tokens."""

    def __init__(self, tokenizer_json: str):
        self._library = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._first_reach = max([_INITIAL_WINDOW_RADIUS, *map(len, added_tokens)])
        self._known = _TokenCache(tokenizer)
        self._ignores_blanks = self._known[b" a \t\n\v\f\rb "] == self._known[
            b"a"
        ] + self._known[b"b"] and all(
            token.split() == [token] for token in added_tokens
        )
        ids = range(tokenizer.get_vocab_size())
        self._tokens = np.array([*map(tokenizer.id_to_token, ids)], object)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, caching per word if whitespace acts only as a separator."""
        parts = text.encode().split() if self._ignores_blanks else [text.encode()]
        return np.frombuffer(b"".join(map(self._known.__getitem__, parts)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included. Unknown ids stand for nothing."""
        ids = ids[(ids >= 0) & (ids < len(self._tokens))]
        if self._library.decoder is None:
            return " ".join(self._tokens[ids].tolist())
        return self._library.decode(ids.tolist(), skip_special_tokens=False)

    def concatenate(
        self, pieces: Sequence[tuple[str, np.ndarray]]
    ) -> tuple[str, np.ndarray]:
        """Recursively merge consecutive, separately encoded pieces into one text and its token ids.

        A token sequence is a text's BPE encoding if and only if every adjacent pair is the encoding
        of its own text (Berglund and van der Merwe, NCMA 2023). Once a window spanning the boundary
        shares tokens with both sides, nothing beyond those tokens can change.
        """
        if len(pieces) == 1:
            return pieces[0]
        left, left_ids = self.concatenate(pieces[: len(pieces) // 2])
        right, right_ids = self.concatenate(pieces[len(pieces) // 2 :])
        radius = self._first_reach
        while radius < max(len(left), len(right)):
            left_context = left[-radius:]
            right_context = right[:radius]
            window = self.encode(left_context + right_context)
            head = _find_token_alignment(left_ids, self.encode(left_context), window)
            tail = _find_token_alignment(
                right_ids[::-1], self.encode(right_context)[::-1], window[::-1]
            )
            if head and tail and head[1] + tail[1] <= len(window):
                segments = (
                    left_ids[: head[0]],
                    window[head[1] : -tail[1]],
                    right_ids[-tail[0] :],
                )
                return left + right, np.concatenate(segments)
            radius *= 2
        return left + right, self.encode(left + right)


def bisect_text(text: str, max_length: int) -> list[str]:
    """Recursively bisect text into pieces of at most ``max_length`` characters, where possible.

    Never splits before a combining mark, whose normalisation can affect any number of preceding
    characters, or before an unassigned code point, which may be a mark in a newer Unicode version.
    """
    if len(text) > max_length:
        for split_idx in range(len(text) // 2, len(text)):
            if not category(text[split_idx]).startswith(("M", "Cn")):
                return bisect_text(text[:split_idx], max_length) + bisect_text(
                    text[split_idx:], max_length
                )
    return [text]


class _TokenCache(dict):
    """Maps UTF-8 text to packed token ids, caching the results for short texts."""

    def __init__(self, tokenizer: Tokenizer):
        self._encode = tokenizer.encode

    def __missing__(self, word: bytes) -> bytes:
        ids = array(
            "i", self._encode(word.decode(), add_special_tokens=False).ids
        ).tobytes()
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _find_token_alignment(
    piece: np.ndarray, overlap: np.ndarray, window: np.ndarray
) -> tuple[int, int] | None:
    """Return the token offsets where ``piece`` and ``window`` stop matching, or None if unaligned.

    ``overlap`` encodes the text that both cover. It shares a prefix with the window and a suffix
    with the piece, which aligns the two without character offsets.
    """
    num_unchanged = _common_prefix_length(overlap, window)
    num_changed = len(overlap) - num_unchanged
    if (
        _common_prefix_length(overlap[::-1], piece[::-1])
        < num_changed + _MIN_MATCHING_TOKENS
    ):
        return None
    return len(piece) - num_changed, num_unchanged


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
