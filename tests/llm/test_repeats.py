"""Tests for repeated passage removal, checked against direct n-gram comparison."""

from itertools import groupby
from random import Random

import numpy as np
import pytest

from dimhist.llm.jobs import repeated_passages
from dimhist.llm.jobs_sql import REPEATED_PASSAGES
from dimhist.llm.repeats import remove_repeats, rolling_hashes
from tests.helpers import assert_same_rows, collect_dicts, run_sql, collect_tuples
from tests.llm.corpus import documents, generate_text, with_edge_case_rows


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def get_word_ngrams(text: str | None, window: int) -> list[tuple]:
    words = split_words(text)
    return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]


def test_job_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.001"

    assert_same_rows(
        repeated_passages(spark, str(sf_dir)), run_sql(sf_dir, REPEATED_PASSAGES)
    )


def test_preserves_whitespace_around_removed_passage(spark):
    rows = enumerate(
        ["a b c d a b c", "Top\n\n a  b\tc d\nmiddle  b c d", "A b c", "a b c"]
    )

    actual = remove_repeats(documents(spark, rows), window=3).orderBy("row.doc_id")

    assert collect_tuples(actual.select("n_removed", "kept_text")) == [
        (0, "a b c d a b c"),
        (7, "Top\n\n middle  "),
        (0, "A b c"),
        (3, ""),
    ]


@pytest.mark.parametrize("window", [1, 4])
def test_matches_brute_force_on_edge_cases(strained_spark, window):
    rng = Random(window)
    passage = generate_text(rng, 30)
    vocabulary = ["a", "b", "é", "B\n"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(30)]
    texts += [
        f"{generate_text(rng, 3)} {passage} {generate_text(rng, 3)}" for _ in range(170)
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_ngram.update(dict.fromkeys(get_word_ngrams(text, window), doc_id))

    results = collect_dicts(remove_repeats(documents(strained_spark, rows), window))

    assert_same_rows(
        [(result["row"]["doc_id"], result["row"]["text"]) for result in results], rows
    )
    for result in results:
        doc_id, text = result["row"]["doc_id"], result["row"]["text"]
        ngrams = enumerate(get_word_ngrams(text, window) if doc_id is not None else [])
        removed = {
            i + offset
            for i, ngram in ngrams
            if min_id_by_ngram[ngram] < doc_id
            for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(result["n_words"]), removed.__contains__
            )
            if is_removed
        ]
        expected_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        assert (result["n_words"], result["n_removed"]) == (
            len(split_words(text)),
            len(removed),
        )
        assert result["intervals"] == [
            {"start": run[0], "stop": run[-1] + 1} for run in runs
        ]
        assert split_words(result["kept_text"]) == expected_words and (
            removed or result["kept_text"] == text
        )


def test_removes_passage_at_end_of_long_text(spark):
    body = generate_text(Random(0), 150_000)
    passage = generate_text(Random(1), 60)

    actual = remove_repeats(
        documents(spark, [(1, passage), (2, f"{body} {passage}")]), window=13
    )

    assert sorted(collect_tuples(actual.select("n_removed", "kept_text"))) == [
        (0, passage),
        (60, f"{body} "),
    ]


def test_rolling_hashes_match_polynomial_definition():
    tokens = [Random(seed).getrandbits(64) for seed in range(40)]

    hashes = rolling_hashes(np.array(tokens, np.uint64), 5, base=1_000_003)

    windows = (enumerate(tokens[i : i + 5]) for i in range(36))
    polynomials = (
        sum(token * 1_000_003**power for power, token in window) for window in windows
    )
    assert hashes.tolist() == [polynomial % 2**64 for polynomial in polynomials]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, []), window=13).isEmpty()
