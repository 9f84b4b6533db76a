"""Tests for the quality classifier, evaluated on held-out labels."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from dimhist.llm.jobs import quality_scores
from dimhist.llm.quality import FourierFeatures, fit_quality_model, isotonic_regression
from dimhist.llm.text_statistics import compute_text_statistics
from tests.helpers import create_df, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_junk_text(rng: Random) -> str:
    """Generate synthetic low-quality text."""
    return "!! ".join(generate_text(rng, rng.randint(30, 200)).upper().split())


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    sf_dir = data_root / "sf0.1"
    labels = read_column_by_id(sf_dir, "labels", "quality")
    all_ids = sorted(read_column_by_id(sf_dir, "documents", "lang"))

    rows = collect_dicts(quality_scores(spark, str(sf_dir)))

    assert sorted(row["doc_id"] for row in rows) == all_ids
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out]) >= 0.98
    )
    assert (
        np.mean([(row["score"] - labels[row["doc_id"]]) ** 2 for row in held_out])
        <= 0.02
    )


def test_scores_are_calibrated_with_noisy_labels(spark):
    rng = Random(1)
    texts = [
        generate_junk_text(rng) if doc_id % 2 else generate_text(rng, 100)
        for doc_id in range(2400)
    ]
    noisy_labels = [
        (doc_id, int(rng.random() < (0.2 if doc_id % 2 else 0.8)))
        for doc_id in range(2000)
    ]
    edge_case_labels = [
        (None, 1),
        (2000, None),
        (2001, 7),
        (99_999, 0),
        noisy_labels[0],
    ]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "no id"), (2, None)]
    )

    model = fit_quality_model(
        docs,
        create_df(spark, LABELS_SCHEMA, noisy_labels + edge_case_labels),
        max_examples=1500,
    )

    held_out_scores = dict(
        collect_tuples(
            docs.filter("doc_id > 2001").select("doc_id", model.score("text"))
        )
    )
    for parity, positive_rate in enumerate((0.8, 0.2)):
        scores = [
            score for doc_id, score in held_out_scores.items() if doc_id % 2 == parity
        ]
        assert np.mean(scores) == pytest.approx(positive_rate, abs=0.06)


@pytest.mark.parametrize(
    "labels, expected", [([], 1), ([(-2, 0)], 0), ([(-1, 1), (0, 1)], 1)]
)
def test_scores_edge_cases_with_single_class_or_no_labels(spark, labels, expected):
    rows = with_edge_case_rows(
        generate_text(Random(seed), n_words)
        for seed, n_words in enumerate((5, 50, 50_000))
    )
    docs = documents(spark, rows)

    score_col = fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, labels)).score(
        "text"
    )

    scored = collect_tuples(docs.select("text", score_col))
    assert len(scored) == len(rows)
    assert all(
        score == (expected if (text or "").strip() else 0) for text, score in scored
    )


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    model = fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, [(1, 1)]))

    assert docs.select(model.score("text")).isEmpty()


def test_statistics_cover_full_text_and_are_independent_of_batch():
    body = generate_text(Random(2), 60_000).encode()
    texts = [
        body,
        body + b" ###" * 20,
        *((text or "").encode() for text in EDGE_CASE_TEXTS),
    ]

    batch_stats = compute_text_statistics(pa.array(texts))

    assert np.isfinite(batch_stats).all() and (batch_stats[0] != batch_stats[1]).any()
    assert np.allclose(
        batch_stats, [compute_text_statistics(pa.array([text]))[0] for text in texts]
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(3).normal(size=(20, 4))
    bandwidths = np.array([1.0, 2, 3, 4])

    features = FourierFeatures.draw(np.zeros(4), bandwidths, count=20_000, seed=0).of(
        points
    )[:, :-1]

    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_matches_minimax_formula():
    values, weights = np.random.default_rng(4).random((2, 25))

    def weighted_mean(first: int, last: int) -> float:
        return np.average(values[first : last + 1], weights=weights[first : last + 1])

    expected = [
        max(min(weighted_mean(a, b) for b in range(i, 25)) for a in range(i + 1))
        for i in range(25)
    ]
    assert np.allclose(isotonic_regression(values, weights), expected)
