"""Count tokens under a unigram vocabulary (Kudo, ACL 2018) without materializing them.

The most likely segmentation of a prefix does not depend on what follows it. Each task therefore
inserts its distinct pre-tokens into a trie and computes the Viterbi forward score once per node,
however many pre-tokens share the prefix. Each pre-token's count is cached, so later occurrences
cost one lookup. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Mapping
from math import inf, log
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from dimhist.llm.words import encode_utf8

# The SentencePiece marker that represents a space in vocabulary pieces.
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# The trie is reset once its nodes plus cached pre-tokens exceed this, to bound task memory.
MAX_TRIE_SIZE = 1_200_000

# Longer prefixes are too rarely shared to be worth caching. They are still scored.
_MAX_DEPTH = 64
# An out-of-vocabulary character costs this much more than the rarest piece, in nats.
_UNKNOWN_PENALTY = 10
# A score is packed into one integer: cost in millionths of a nat * _TOKEN_RANGE + token count.
# Scores sum exactly, and ties in likelihood go to the segmentation with fewer tokens.
_TOKEN_RANGE = 1 << 40
_COST_UNIT = 1e-6

# Splits a long text at pre-token boundaries into chunks that are processed one at a time.
_CHUNK_PATTERN = re.compile(r"(?s).{1,65536}[^ \n]*")
_COUNTS_TYPE = pa.struct(
    {
        "n_pre_tokens": pa.int64(),
        "n_tokens": pa.int64(),
        "log_probability": pa.float64(),
    }
)


def read_vocabulary(model_file: str | Path) -> dict[str, float]:
    """Load the pieces of a SentencePiece model and their log probabilities.

    A unigram model stores log probabilities. A BPE model only ranks its pieces, so probabilities
    are estimated with Zipf's law; the resulting counts only approximate the BPE tokenizer's own.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        id
        for id in range(model.get_piece_size())
        if not any(check(id) for check in special_token_checks)
    ]
    pieces, scores = model.id_to_piece(ids), model.get_score(ids)
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        harmonic_sum = sum(1 / rank for rank in ranks)
        scores = [-log(rank * harmonic_sum) for rank in ranks]
    return dict(zip(pieces, scores, strict=True))


def count_tokens(text: Column | str, vocabulary: Mapping[str, float]) -> Column:
    """Return a struct of ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for the full text.

    ``vocabulary`` maps pieces to log probabilities. A space is prepended to the text, and a
    pre-token starts at every space and line feed. Each uses its most likely segmentation, with ties
    broken by fewest tokens. An out-of-vocabulary character falls back to one token per UTF-8 byte.
    Null and empty texts return zeros.
    """
    if not vocabulary:
        raise ValueError("the vocabulary is empty")

    @arrow_udf(from_arrow_type(_COUNTS_TYPE))
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = None
        for texts in batches:
            trie = trie or PrefixTrie(vocabulary)
            counts = (
                trie.count(text.as_py().decode(errors="replace")) for text in texts
            )
            yield pa.array(counts, _COUNTS_TYPE)

    return token_counts(encode_utf8(text))


class PrefixTrie(dict):
    """A cache of pre-token scores, computed on first lookup.

    Attributes:
        children: Maps a packed (node, character) key to the child node. Node 0 is the root.
        forward: The score of the best segmentation of each node's prefix.
    """

    def __init__(self, vocabulary: Mapping[str, float], max_size: int = MAX_TRIE_SIZE):
        self.children: dict[int, int] = {}
        self.forward = [0]
        self._max_size = max_size
        self._longest = max(map(len, vocabulary))
        self._unknown = _encode_score(
            min(vocabulary.values()) - _UNKNOWN_PENALTY, tokens=0
        )
        # Index every suffix of every piece so the backward search can stop at the first miss.
        self._endings = {
            piece[start:]: inf for piece in vocabulary for start in range(1, len(piece))
        }
        self._endings.update(
            (piece, _encode_score(vocabulary[piece], tokens=1)) for piece in vocabulary
        )

    def count(self, text: str) -> tuple[int, int, float]:
        """Return the pre-token count, token count and total log probability of a text."""
        pre_token_count = score = 0
        for chunk in _CHUNK_PATTERN.finditer(f" {text}" if text else ""):
            pre_tokens = (
                chunk[0].replace(" ", f" {SPACE}").replace("\n", " \n")[1:].split(" ")
            )
            pre_token_count += len(pre_tokens)
            score += sum(map(self.__getitem__, pre_tokens))
        cost, token_count = divmod(score, _TOKEN_RANGE)
        return pre_token_count, token_count, -cost * _COST_UNIT

    def __missing__(self, pre_token: str) -> int:
        if len(self) + len(self.forward) > self._max_size:
            self.clear()
            self.children, self.forward = {}, [0]
        children, forward = self.children, self.forward
        node, prefix_scores = 0, deque([0], self._longest)
        for length, code_point in enumerate(map(ord, pre_token[:_MAX_DEPTH]), 1):
            node = children.setdefault(node << 21 | code_point, len(forward))
            if node == len(forward):
                forward.append(self._best_split(pre_token, length, prefix_scores))
            prefix_scores.appendleft(forward[node])
        if len(pre_token) <= _MAX_DEPTH:
            self[pre_token] = prefix_scores[0]
        for length in range(_MAX_DEPTH + 1, len(pre_token) + 1):
            prefix_scores.appendleft(self._best_split(pre_token, length, prefix_scores))
        return prefix_scores[0]

    def _best_split(
        self, pre_token: str, length: int, prefix_scores: deque[int]
    ) -> int:
        """Compute a prefix's forward score from those of shorter prefixes, given longest first."""
        suffix_scores = self._endings
        start = length
        best_score = inf
        if suffix_scores.get(last_char := pre_token[length - 1], inf) == inf:
            best_score = prefix_scores[0] + self._unknown + len(last_char.encode())
        for prefix_score in prefix_scores:
            start -= 1
            if (piece_score := suffix_scores.get(pre_token[start:length])) is None:
                break
            if prefix_score + piece_score < best_score:
                best_score = prefix_score + piece_score
        return best_score


def _encode_score(log_probability: float, tokens: int) -> int:
    return round(-log_probability / _COST_UNIT) * _TOKEN_RANGE + tokens
