"""Tests that the block matrix k-NN join matches a brute-force search."""

from math import inf, nan

import numpy as np
import pytest

from dimhist.llm.jobs import embedding_neighbours
from dimhist.llm.jobs_sql import EMBEDDING_NEIGHBOURS
from dimhist.llm.neighbours import QuantisedVectors, StripIndex, nearest_neighbours
from tests.helpers import assert_same_rows, create_df, run_sql, collect_tuples
from tests.llm.corpus import with_conflicting_columns

INVALID_EMBEDDINGS = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def brute_force_knn(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        query = np.array(vectors[query_id])
        candidates = {
            vec_id: v
            for vec_id, v in vectors.items()
            if vec_id != query_id and len(v) == len(query)
        }
        ranked = sorted(
            (-np.cumsum(query * vector)[-1], vec_id)
            for vec_id, vector in candidates.items()
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def test_job_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.1"

    actual = embedding_neighbours(spark, str(sf_dir))

    assert_same_rows(actual, run_sql(sf_dir, EMBEDDING_NEIGHBOURS))


def test_matches_brute_force_on_edge_cases(either_spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(150, 8)) * 10.0 ** rng.integers(-30, 30, (150, 1))
    matrix[::3] = matrix[1]
    matrix[2::9] = matrix[2] * (1 + 1e-6 * rng.normal(size=(17, 8)))
    vectors = dict(enumerate(matrix.astype(np.float32).tolist(), start=-20))
    vectors |= {200: [1.0, 2.0], 201: [-3.0, 1.0], 202: [5.0]}
    bad_id_rows = [(None, [1.0, 1.0]), (200, [1.0, 2.0]), (201, [-4.0, 9.0])]
    df = create_vectors_df(
        either_spark,
        [*vectors.items(), *bad_id_rows, *enumerate(INVALID_EMBEDDINGS, start=300)],
    )

    actual = nearest_neighbours(df.filter("vec_id % 2 = 0"), df, k=7)

    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 2 == 0], k=7
    )
    assert sorted(collect_tuples(actual)) == expected


def test_duplicate_vectors_beyond_top_k_do_not_affect_results(spark):
    vectors = {
        vec_id: [2.0, 1.0] if vec_id % 10 else [1.0, vec_id / 16]
        for vec_id in range(120, 0, -1)
    }
    df = create_vectors_df(spark, vectors.items())

    actual = nearest_neighbours(df, df, k=3)

    assert sorted(collect_tuples(actual)) == brute_force_knn(
        vectors, sorted(vectors), k=3
    )


@pytest.mark.parametrize("decades", [0, 1, 20])
@pytest.mark.parametrize("shift", [0, 5])
def test_strip_pruning_preserves_recall(spark, decades, shift):
    rng = np.random.default_rng(2)
    scales = 10.0 ** rng.uniform(-decades, decades, (3000, 1))
    matrix = (rng.normal(size=(3000, 6)) + shift) * scales
    # With a nonzero shift, these queries point away from the other vectors, so even top scores are negative.
    matrix[::1000] *= -1
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    df = create_vectors_df(spark, vectors.items())

    actual = nearest_neighbours(df.filter("vec_id % 200 = 0"), df, k=10)

    assert sorted(collect_tuples(actual)) == brute_force_knn(
        vectors, list(range(0, 3000, 200)), k=10
    )


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_dot_product_bounds_are_valid_and_tight(dimensions):
    left, right = np.random.default_rng(1).normal(size=(2, 50, dimensions))

    quantised_left = QuantisedVectors.of(left)
    quantised_right = QuantisedVectors.of(right)
    lower, upper = quantised_left.bounds(
        quantised_right, quantised_left.products(quantised_right), *np.indices((50, 50))
    )

    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    norm_products = np.outer(*(np.linalg.norm(side, axis=1) for side in (left, right)))
    assert (upper - lower < 0.05 * norm_products).all()


@pytest.mark.parametrize("count", [5, 300, 20_000])
def test_pruning_keeps_top_k_with_few_extra_candidates_for_any_block_size(count):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(40, 32))
    candidates = rng.normal(size=(count, 32))
    candidates = candidates[np.abs(candidates).max(axis=1).argsort()]

    rows, columns = StripIndex(QuantisedVectors.of(candidates), 20).survivors(
        QuantisedVectors.of(queries)
    )

    top_k = (-queries @ candidates.T).argsort(axis=1)[:, :20]
    assert all(
        set(top_k[row]) <= set(columns[rows == row]) for row in range(len(queries))
    )
    assert len(rows) < 2 * top_k.size


def test_empty_queries_or_candidates_return_no_neighbours(spark):
    empty_df = create_vectors_df(spark, [])
    non_empty_df = create_vectors_df(spark, [(1, [1.0])])

    assert nearest_neighbours(empty_df, non_empty_df, 3).isEmpty()
    assert nearest_neighbours(non_empty_df, empty_df, 3).isEmpty()
