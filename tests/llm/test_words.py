"""Tests for word tokenization and hashing, inside tasks and in Spark expressions."""

from random import Random

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from dimhist.llm.arrays import iter_slices
from dimhist.llm.hashing import hash_spans
from dimhist.llm.words import Words, normalize_whitespace, word_count
from tests.helpers import create_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS

ENCODED_TEXTS = [(text or "").encode() for text in EDGE_CASE_TEXTS]


def test_hash_spans_matches_xxhash_for_all_lengths():
    data = Random(0).randbytes(120)
    spans = [
        (start, stop) for start in (0, 1, 7, 90) for stop in range(start, len(data) + 1)
    ]

    hashes = hash_spans(data, *np.array(spans).T)

    assert hashes.tolist() == [
        xxh64_intdigest(data[start:stop], 42) for start, stop in spans
    ]


def test_words_split_only_on_ascii_whitespace():
    words = Words.of(ENCODED_TEXTS)

    tokens = [words.data[span] for span in map(slice, words.starts, words.stops)]
    assert tokens == [word for text in ENCODED_TEXTS for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in ENCODED_TEXTS]


def test_spark_expressions_match_bytes_split(spark):
    texts_df = create_df(spark, "text string", zip(EDGE_CASE_TEXTS))

    assert collect_tuples(
        texts_df.select(word_count("text"), normalize_whitespace("text"))
    ) == [
        (len(text.split()), b" ".join(text.split()).decode()) for text in ENCODED_TEXTS
    ]


def test_slices_cover_all_texts_within_size_limit():
    texts = pa.array([b"x" * length for length in (99, 3, 4, 0, 50, 2, 0, 9, 9, 0)])[1:]

    chunks = [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 10)]

    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(map(len, chunk[:-1])) <= 10 for chunk in chunks)
