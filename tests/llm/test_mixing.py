"""Tests for source mixing: target sizes, Pareto sampling and output rows."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from dimhist.llm.jobs import source_mix, build_weighted_mix
from dimhist.llm.mixing import mix_sources
from tests.helpers import assert_same_rows, create_df, collect_dicts, collect_tuples
from tests.llm.corpus import (
    read_column_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)

SOURCE_COLUMN_DDL = ", source string"


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_expected_targets(sizes: dict) -> dict:
    """Compute the production targets by capping and redistributing until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped, targets = dict(zip(sources, cycle((5, 2, 1)))), {}
    while True:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := [
                source for source in uncapped if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        targets |= {source: 2 * sizes[source] for source in over_cap}
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in over_cap
        }


def assert_matches_targets(rows_by_source: dict) -> None:
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(row["source_size"] == sizes[source] for row in rows)
        assert all(row["target"] == pytest.approx(float(target)) for row in rows)
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        tolerance = 0.005 * target + max(row["size"] for row in rows) / 2
        assert abs(sum(row["taken"] for row in rows) - target) <= tolerance


def test_job_meets_source_targets_within_tolerance(spark, sample_dir):
    texts, sources = (
        read_column_by_id(sample_dir, "documents", column)
        for column in ("text", "source")
    )

    rows = collect_dicts(source_mix(spark, str(sample_dir)))

    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        (doc_id, count_words(text)) for doc_id, text in texts.items()
    )
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[sources[row["doc_id"]]].append(row)
    assert_matches_targets(rows_by_source)


def test_mix_is_independent_of_partitioning_on_edge_cases(spark, strained_spark):
    rng = Random(0)
    sources = cycle(["hot", "Z", "hot", None, "hot", "é", "hot", "", "🙂"])
    texts = (generate_text(rng, rng.randint(1, 90)) for _ in range(300))
    rows = [
        *((*row, next(sources)) for row in with_edge_case_rows(texts)),
        (900, " ", "wordless"),
    ]
    docs = documents(strained_spark, rows, SOURCE_COLUMN_DDL)

    mix = build_weighted_mix(docs)

    assert_same_rows(
        mix.allocation,
        build_weighted_mix(documents(spark, rows[::-1], SOURCE_COLUMN_DDL)).allocation,
    )
    rows_by_source = defaultdict(list)
    copies = Counter()
    for row in collect_dicts(
        mix.allocation.withColumn("taken", col("size") * col("copies"))
    ):
        rows_by_source[row["source"]].append(row)
        copies[row["id"], row["source"], row["size"]] += row["copies"]
    assert_matches_targets(rows_by_source)
    sampled = collect_tuples(mix.documents)
    assert mix.documents.columns == docs.columns and set(sampled) <= set(
        collect_tuples(docs)
    )
    assert (
        Counter(
            (doc_id, source, count_words(text)) for doc_id, text, source, *_ in sampled
        )
        == +copies
    )


def test_sample_matches_fixed_size_pareto_sampling(spark):
    rows = [
        (doc_id, "word " * (1 + doc_id % 7), "web", doc_id % 2)
        for doc_id in range(2000)
    ]
    docs = documents(
        spark,
        [*rows, (-1, "word " * 8000, "unweighted", 1)],
        f"{SOURCE_COLUMN_DDL}, good int",
    )
    weights = create_df(
        spark, "source string, weight int", [("web", 3), ("absent", 9), ("web", None)]
    )

    mix = mix_sources(
        docs, weights, scale=0.7, max_copies=3, tolerance=1.0, favour=col("good")
    )

    sizes = {doc_id: count_words(text) for doc_id, text, *_ in rows}
    fraction = 0.7 * (sum(sizes.values()) + 8000) / sum(sizes.values()) - 1
    mean_favour = sum(size for doc_id, size in sizes.items() if doc_id % 2) / sum(
        sizes.values()
    )
    inclusion_probs = {
        doc_id: fraction + fraction * (1 - fraction) * (doc_id % 2 - mean_favour)
        for doc_id in sizes
    }
    hashes = collect_tuples(docs.select("doc_id", xxhash64(lit(0), "doc_id", "text")))
    uniform_draws = {
        doc_id: hash_value % 2**64 / 2**64 for doc_id, hash_value in hashes
    }
    ranked_ids = sorted(
        sizes,
        key=lambda doc_id: (1 / inclusion_probs[doc_id] - 1)
        / (1 / uniform_draws[doc_id] - 1),
    )
    sampled_ids = ranked_ids[: round(sum(inclusion_probs.values()))]
    assert Counter(doc_id for doc_id, *_ in collect_tuples(mix.documents)) == Counter(
        [*sizes, *sampled_ids]
    )
    assert sum(doc_id % 2 for doc_id in sampled_ids) / 1000 == pytest.approx(
        inclusion_probs[1], abs=0.04
    )


def test_empty_input_returns_empty_mix(spark):
    mix = build_weighted_mix(documents(spark, [], SOURCE_COLUMN_DDL))

    assert mix.allocation.isEmpty() and mix.documents.isEmpty()
