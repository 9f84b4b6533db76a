"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups, checked against brute force."""

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dimhist.llm.bk_tree import BkTree
from dimhist.llm.components import find_connected_components
from dimhist.llm.jobs import near_duplicate_groups
from dimhist.llm.simhash import drop_near_duplicates, find_hamming_edges
from dimhist.operators.joins import KeyTable
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.corpus import documents, generate_text, with_edge_case_rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected(edges) -> set[frozenset]:
    components = {}
    for src, dst in edges:
        if src != dst and dst not in components.get(src, ()):
            merged = frozenset(components.get(src, {src}) | components.get(dst, {dst}))
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_pairs_within_radius(values, radius: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate random fingerprints, many within Hamming distance 3 of an earlier one."""
    rng, values = Random(0), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        values.append(
            rng.choice([rng.getrandbits(64), *[rng.choice(values) ^ flip_mask] * 5])
        )
    return sorted(set(values))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return (doc_id, text, fingerprint, fingerprints in the near-duplicate group) rows."""
    rng = Random(1)
    base_texts = [generate_text(rng, 400) for _ in range(5)]
    variants = [
        f"{rng.choice(base_texts)} {generate_text(rng, rng.randint(0, 6))}"
        for _ in range(80)
    ]
    rows = with_edge_case_rows(
        [*variants, base_texts[0].upper(), generate_text(rng, 70_000), "la " * 70_000]
    )
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = {
        value: group
        for group in connected(find_pairs_within_radius(fingerprints, 2))
        for value in group
    }
    return [
        (*row, fp, groups.get(fp, frozenset([fp])))
        for row, fp in zip(rows, fingerprints, strict=True)
    ]


def get_min_doc_id(corpus: list[tuple], group: frozenset) -> int:
    return min(
        doc_id
        for doc_id, _, value, _ in corpus
        if value in group and doc_id is not None
    )


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_finds_all_values_within_radius(radius):
    values = generate_clustered_fingerprints(300)

    actual = BkTree.of(np.array(values, np.uint64)).search(
        np.array(values, np.uint64), radius
    )

    assert sorted(zip(*actual.tolist(), strict=True)) == sorted(
        find_pairs_within_radius(values, radius)
    )


def test_multiple_trees_per_shard_preserve_connectivity(either_spark):
    values = (
        np.array(generate_clustered_fingerprints(400), np.uint64)
        .view(np.int64)
        .tolist()
    )
    table = KeyTable(
        create_df(either_spark, "fingerprint long", zip(values)), len(values)
    )

    edges = collect_tuples(find_hamming_edges(table, radius=2, tree_size=16))

    assert connected(edges) == connected(find_pairs_within_radius(values, 2))


def test_connected_components_handle_chains_and_stars_across_partitions(strained_spark):
    chain = [(node, node + 1) for node in range(-70, 70)]
    edges = [
        *chain,
        *((500, leaf) for leaf in range(501, 600)),
        (700, 701),
        (701, 700),
        (9, 9),
    ]

    components = find_connected_components(
        create_df(strained_spark, "one long, other long", edges)
    )

    labels = collect_tuples(components.rows)
    groups = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert groups == connected(edges) and len(labels) == sum(map(len, groups))


def test_job_matches_brute_force_on_edge_cases(spark, corpus, tmp_path):
    docs = documents(spark, [row[:2] for row in corpus])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    groups = near_duplicate_groups(spark, str(tmp_path))

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(corpus, group))
        for doc_id, _, value, group in corpus
    ]
    assert max(len(row[3]) for row in corpus) > 3
    assert_same_rows(groups, expected)


def test_drop_near_duplicates_keeps_one_row_per_group(strained_spark, corpus):
    docs = documents(
        strained_spark, [*(row[:2] for row in corpus), *[(None, "all alone")] * 2]
    )

    deduplicated = drop_near_duplicates(docs)

    group_by_text = {text: group for _, text, _, group in corpus}
    expected = [
        (get_min_doc_id(corpus, group), group) for group in set(group_by_text.values())
    ]
    assert deduplicated.columns == docs.columns
    actual = [
        (doc_id, group_by_text.get(text))
        for doc_id, text, *_ in collect_tuples(deduplicated)
    ]
    assert_same_rows(actual, [*expected, (None, None)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
