"""Tests that tree-merged BPE chunks match the tokenizers library for any chunk boundaries."""

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimhist.llm.bpe import decode_ids, encode_texts
from dimhist.llm.bpe_tokenizer import BpeTokenizer, bisect_text
from dimhist.llm.jobs import BPE_FILE, bpe_round_trip
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.corpus import (
    read_column_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)

# Fragments whose tokenization depends on the surrounding text.
FRAGMENTS = (
    *"a the ing A Σ İ 7 ' 's 'll ! ... 漢 🙂 <|endoftext|> <| ᄀ ᅡ ᆨ".split(),
    *(" ", "  ", "\n", "\u00a0", "\u0301", "\u0316"),
)
REPEATED_FRAGMENTS = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1] * 12 + [2, 3, 7, 90])
)


@pytest.fixture(scope="module", params=[BPE_FILE, "byte_bpe_50k.json"])
def tokenizer_file(request, tokenizer_dir):
    return tokenizer_dir / request.param


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return BpeTokenizer(tokenizer_file.read_text(encoding="utf-8"))


def round_trip(library: Tokenizer, text: str | None) -> tuple[list[int], str]:
    token_ids = library.encode(text or "", add_special_tokens=False).ids
    return token_ids, library.decode(token_ids, skip_special_tokens=False)


def encode_in_chunks(tokenizer: BpeTokenizer, text: str, leaf_length: int) -> list[int]:
    chunks = [
        (chunk, tokenizer.encode(chunk)) for chunk in bisect_text(text, leaf_length)
    ]
    return tokenizer.concatenate(chunks)[1].tolist()


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    runs=st.lists(REPEATED_FRAGMENTS, min_size=30, max_size=90),
    leaf_length=st.integers(20, 200),
)
def test_chunked_encoding_matches_library_on_context_sensitive_text(
    library, tokenizer, runs, leaf_length
):
    text = "".join(fragment * count for fragment, count in runs)

    assert (
        encode_in_chunks(tokenizer, text, leaf_length) == round_trip(library, text)[0]
    )


@pytest.mark.parametrize(
    "text",
    [
        pytest.param("a" * 3001, id="one letter"),
        pytest.param("".join(Random(0).choices("etaoinshr", k=5000)), id="one word"),
        pytest.param("so" + " " * 2000 + "far", id="blanks"),
        pytest.param("a" + "\u0316" * 900 + "\u0301" + "b" * 700, id="distant accent"),
        pytest.param("<|endoftext|>" * 201, id="special tokens"),
    ],
)
def test_chunked_encoding_matches_library_on_long_unbroken_runs(
    library, tokenizer, text
):
    assert encode_in_chunks(tokenizer, text, 300) == round_trip(library, text)[0]


def test_concatenate_reencodes_small_fraction_of_prose(tokenizer, monkeypatch):
    text = generate_text(Random(1), 5000)
    chunks = [(chunk, tokenizer.encode(chunk)) for chunk in bisect_text(text, 5000)]
    encode, reencoded = tokenizer.encode, []
    monkeypatch.setattr(
        tokenizer, "encode", lambda text: reencoded.append(text) or encode(text)
    )

    tokenizer.concatenate(chunks)

    assert len(chunks) == 8 and sum(map(len, reencoded)) < len(text) / 10


def test_round_trip_matches_library_on_edge_cases(
    strained_spark, tokenizer_file, library
):
    rows = with_edge_case_rows(
        generate_text(Random(seed), n_words)
        for seed, n_words in enumerate((9000, 300, 200))
    )
    docs = documents(strained_spark, rows)

    encoded = encode_texts(docs, tokenizer_file, decode=True, leaf_length=500)

    assert_same_rows(
        encoded, [(doc_id, *round_trip(library, text)) for doc_id, text in rows]
    )
    assert encode_texts(docs.limit(0), tokenizer_file).isEmpty()


def test_decode_ids_skips_null_and_out_of_range_ids(spark, tokenizer_file, library):
    token_ids, text = round_trip(library, "Déjà vu<|endoftext|> again")
    ids_df = create_df(
        spark,
        "ids array<long>",
        zip([token_ids, [None, -1, *token_ids, 10**12], [], None]),
    )

    decoded = ids_df.coalesce(1).select(decode_ids("ids", tokenizer_file))

    assert collect_tuples(decoded) == [(text,), (text,), ("",), ("",)]


def test_job_returns_token_count_and_digests_per_document(
    spark, sample_dir, tokenizer_dir
):
    library = Tokenizer.from_file(str(tokenizer_dir / BPE_FILE))
    expected = []
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        token_ids, decoded = round_trip(library, text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), decoded)
        )
        expected.append((doc_id, len(token_ids), *digests))

    assert_same_rows(bpe_round_trip(spark, str(sample_dir)), expected)
