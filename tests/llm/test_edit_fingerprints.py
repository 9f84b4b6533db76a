"""Tests for the edit embedding, bounded edit distance and near-duplicate grouping."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dimhist.llm import edit_duplicates
from dimhist.llm.edit_distance import bounded_edit_distance
from dimhist.llm.edit_duplicates import edit_distance_groups
from dimhist.llm.edit_embedding import EditEmbedding
from dimhist.llm.edit_profiles import distance_lower_bounds, compute_profile
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)

EMBEDDING = EditEmbedding()


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(rng: Random, text: str, n_edits: int) -> str:
    """Apply random insertions, deletions and substitutions to the text."""
    for _ in range(n_edits):
        pos, (inserted, n_deleted) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("", 1), ("#", 1)]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@settings(max_examples=300, deadline=None)
@given(st.text("abš🙂", max_size=12), st.text("abš🙂", max_size=12), st.integers(0, 13))
def test_bounded_edit_distance_is_exact_within_limit(left, right, limit):
    distance = levenshtein(left, right)

    assert bounded_edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@settings(max_examples=300, deadline=None)
@given(
    st.text("abš🙂", max_size=12), st.text("abš🙂", max_size=12), st.integers(0, 600)
)
def test_profile_lower_bound_never_exceeds_edit_distance(left, right, prefix_length):
    profiles = (compute_profile("a" * prefix_length + text) for text in (left, right))

    assert distance_lower_bounds(*profiles) <= levenshtein(left, right)


def test_bounded_edit_distance_scales_to_long_texts_with_few_edits():
    text = generate_text(Random(0), 200_000)

    assert bounded_edit_distance(text, f"#{text[:500_000]}#{text[500_001:-1]}", 8) == 3


def test_hamming_distance_increases_with_edit_distance():
    rng = Random(1)
    texts = [generate_text(rng, 200) for _ in range(60)]
    variants = [
        [add_typos(rng, text, n_edits) for text in texts] for n_edits in (0, 1, 8, 64)
    ]

    samples = EMBEDDING.sample_walks(texts)
    similarities = [
        (samples == EMBEDDING.sample_walks(variant)).mean() for variant in variants
    ]

    assert similarities == sorted(similarities, reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.93 and similarities[2] > 0.7
    assert (samples == np.roll(samples, 1, axis=0)).mean() < 0.12


def test_samples_cover_text_uniformly():
    samples = EMBEDDING.sample_walks(
        ["a" * 1500 + "b" * 1500 + "c" * 1500 + "d" * 1500]
    )

    frequencies = np.unique(samples, return_counts=True)[1] / EMBEDDING.samples
    assert len(frequencies) == 4 and np.abs(frequencies - 0.25).max() < 0.1


def test_fingerprint_is_independent_of_batch(spark):
    docs = documents(spark, with_edge_case_rows([]))

    actual = collect_tuples(docs.select("text", EMBEDDING.fingerprint("text")))

    expected = {
        text: EMBEDDING.sample_walks([text or ""]).tobytes() for text, _ in set(actual)
    }
    assert all(fingerprint == expected[text] for text, fingerprint in actual)
    assert (
        not any(expected[None])
        and len({expected[text] for text in EDGE_CASE_TEXTS}) == 10
    )
    assert docs.limit(0).select(EMBEDDING.fingerprint("text")).isEmpty()


def test_pairs_are_filtered_by_band_then_verified(spark):
    text = generate_text(Random(2), 300)
    candidates = [text, f"{text}##", text[:-40], generate_text(Random(3), 300), None]
    pairs = create_df(
        spark,
        "one string, other string",
        [(text, candidate) for candidate in candidates],
    )
    pairs = pairs.withColumns({side: EMBEDDING.signed(side) for side in pairs.columns})

    similarity = EMBEDDING.likeness("one.fingerprint", "other.fingerprint")
    distance = EMBEDDING.verified_distance(col("one"), col("other"), max_edits=10)
    similarities, distances = zip(
        *collect_tuples(pairs.select(similarity, distance)), strict=True
    )

    assert distances == (0, 2, None, None, None)
    assert (
        similarities[0] == 1
        and similarities[2] > 0.9
        and similarities[3] < 0.2
        and similarities[4] == 0
    )


def test_groups_match_expected_near_duplicates(strained_spark):
    rng = Random(4)
    base_texts = [generate_text(rng, 150) for _ in range(6)]
    texts = [
        add_typos(rng, base, n_edits) for n_edits in (0, 0, 1, 2) for base in base_texts
    ]
    label_by_text = {text: i % len(base_texts) for i, text in enumerate(texts)}
    # These texts share LSH bands and length, but only those with the same suffix are near-duplicates.
    for i, suffix in enumerate("ABCDEFGH" * 2):
        texts.append(f"{base_texts[0]}{suffix * 12}{i // 8}")
        label_by_text[texts[-1]] = suffix
    rows = with_edge_case_rows(texts)

    groups = edit_distance_groups(documents(strained_spark, rows), max_edits=4)

    labels = [(doc_id, label_by_text.get(text, text or "")) for doc_id, text in rows]
    members = {
        key: [doc_id for doc_id, label in labels if label == key and doc_id is not None]
        for _, key in labels
    }
    assert_same_rows(
        groups, [(doc_id, min(members[label])) for doc_id, label in labels]
    )


def test_shared_template_avoids_all_pairs_verification(spark, monkeypatch):
    rng = Random(5)
    original_verify = edit_duplicates._verified
    pair_counts = []
    template = generate_text(rng, 500)
    pages = [template + generate_text(rng, 40)[:100] for _ in range(200)]
    rows = list(enumerate([*pages, *(f"{page[:-1]}#" for page in pages)]))

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(edit_duplicates, "_verified", verify_spy)
    groups = edit_distance_groups(documents(spark, rows), max_edits=4)

    assert_same_rows(groups, [(doc_id, doc_id % len(pages)) for doc_id, _ in rows])
    assert sum(pair_counts) < 5 * len(rows)


def test_empty_input_returns_no_groups(spark):
    assert edit_distance_groups(documents(spark, []), max_edits=4).isEmpty()
