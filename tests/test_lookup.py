"""Tests for temporal queries, checked against a brute-force comparison of facts and versions."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, timestamp_seconds

from dimhist import InputError
from dimhist.functions.months import Months
from dimhist.operators.lookup import Lookup, look_up
from dimhist.operators.monthly import members_per_month
from dimhist.operators.ordering import ordered_history
from dimhist.operators.overlap import overlap_join
from dimhist.operators.reports import summarize_run_activity
from tests.helpers import assert_same_rows, day, create_df, collect_tuples
from tests.towns import DIMENSION_SCHEMA, TOWNS_SPEC, generate_dimension_rows, version

FACTS_SCHEMA = "id string, time timestamp_ntz"


def generate_overlapping_versions(rng, count, days):
    """Generate versions with heavily overlapping intervals for a hot key and a few other keys."""
    rows = []
    for i in range(count):
        key = rng.choice(["hot", "hot", f"k{i // 9}"])
        start = rng.randrange(days)
        end = start + int(rng.paretovariate(0.5)) - 1
        rows.append(
            version(key, f"town {i % 5}", start, end if end < 2 * days else None)
        )
    return rows


def get_effective_version(versions, key, as_of):
    """Return (town, start) of the key's latest version valid at ``as_of``; break ties by town."""
    candidates = [
        (start, town)
        for version_key, town, _, start, end, _ in versions
        if version_key == key and start <= as_of < (end or datetime.max)
    ]
    return max(candidates, default=(None, None))[::-1]


def test_validity_interval_includes_start_and_excludes_end(spark):
    versions = [
        version("a", "Ayr", 1, 2),
        version("a", "Ely", 2, 3),
        version("a", "Rye", 4),
    ]
    town_by_day = {0: None, 1: "Ayr", 2: "Ely", 3: None, 4: "Rye", 999: "Rye"}
    expected = [("a", day(offset), town) for offset, town in town_by_day.items()]
    expected += [("a", None, None), (None, day(1), None), ("A", day(1), None)]
    facts_df = create_df(spark, FACTS_SCHEMA, [row[:2] for row in expected])

    result_df = look_up(
        facts_df,
        "time",
        Lookup.of(create_df(spark, DIMENSION_SCHEMA, versions), TOWNS_SPEC, ["town"]),
    )

    assert_same_rows(result_df.drop("valid_from"), expected)


def test_lookup_falls_back_to_earlier_version_after_overlap_ends(either_spark):
    versions = generate_overlapping_versions(Random(0), 600, days=300)
    facts = [
        (key, day(offset)) for key in ("hot", "k1", "k2") for offset in range(-1, 610)
    ] * 2
    lookup = Lookup.of(
        create_df(either_spark, DIMENSION_SCHEMA, versions), TOWNS_SPEC, ["town"]
    )

    result_df = look_up(create_df(either_spark, FACTS_SCHEMA, facts), "time", lookup)

    assert_same_rows(
        result_df, [(*fact, *get_effective_version(versions, *fact)) for fact in facts]
    )


def test_facts_with_same_key_and_timestamp_are_distributed_across_partitions(
    strained_spark,
):
    versions = [version("a", "Ayr", 0, 1), *[version("a", "Ely", 1)] * 200]
    rows = [("a", day(1), i) for i in range(900)]
    lookup = Lookup.of(
        create_df(strained_spark, DIMENSION_SCHEMA, versions), TOWNS_SPEC, ["town"]
    )

    result_df = look_up(
        create_df(strained_spark, f"{FACTS_SCHEMA}, number int", rows), "time", lookup
    )

    partition_counts = Counter(
        collect_tuples(result_df.select("town", spark_partition_id()))
    )
    assert {town for town, _ in partition_counts} == {"Ely"}
    assert partition_counts.total() == 900 > 2 * max(partition_counts.values())


def test_multiple_lookups_require_common_join_key(spark):
    dimension_df = create_df(spark, DIMENSION_SCHEMA, [])
    id_lookup = Lookup.of_present(dimension_df, TOWNS_SPEC, ["town"])
    note_lookup = Lookup.of_present(
        dimension_df, replace(TOWNS_SPEC, keys="note"), ["town"]
    )

    with pytest.raises(InputError, match="no key column in common"):
        look_up(dimension_df, "valid_from", id_lookup, note_lookup)


def test_overlap_join_matches_brute_force(either_spark):
    homes, jobs = (
        generate_overlapping_versions(Random(seed), 150, days=100) for seed in (1, 2)
    )
    expected = set()
    for home_key, home, _, home_start, home_end, _ in homes:
        for job_key, job, _, job_start, job_end, _ in jobs:
            start = max(home_start, job_start)
            end = min(filter(None, [home_end, job_end]), default=None)
            if home_key == job_key and start < (end or datetime.max):
                expected.add((home_key, home, job, start, end))

    left_df, right_df = (
        create_df(either_spark, DIMENSION_SCHEMA, rows).drop("note")
        for rows in (homes, jobs)
    )
    joined_df = overlap_join(
        left_df, TOWNS_SPEC, right_df.withColumnRenamed("town", "job"), TOWNS_SPEC
    )

    assert_same_rows(joined_df, expected)


def test_overlap_join_scales_with_output_size(spark):
    """A naive pairwise join of these histories would compare over ten billion version pairs."""

    def build_history(key: str, count: int, start_expr: str, end_expr: str):
        bounds = (
            timestamp_seconds(F.expr(expr).cast("long"))
            for expr in (start_expr, end_expr)
        )
        versions_df = spark.range(count).select(
            lit(key), lit("same"), *bounds, lit(True)
        )
        return versions_df.toDF("id", "town", *TOWNS_SPEC.validity)

    homes_df = build_history("endless", 100_000, "2 * id", "NULL")
    jobs_df = build_history("endless", 100_000, "2 * id + 1", "NULL")
    homes_df = homes_df.union(build_history("nested", 20_000, "-id", "1000000 + id"))
    jobs_df = jobs_df.union(
        build_history("nested", 20_000, "id", "id + 1")
    ).withColumnRenamed("town", "job")

    interval_counts_df = (
        overlap_join(homes_df, TOWNS_SPEC, jobs_df, TOWNS_SPEC).groupBy("id").count()
    )

    assert_same_rows(interval_counts_df, [("endless", 199_999), ("nested", 20_000)])


def test_members_per_month_matches_brute_force_over_many_years(spark):
    versions = generate_overlapping_versions(Random(3), 400, days=4000)
    month_starts = [
        datetime(year, month, 1) for year in range(2024, 2036) for month in range(1, 13)
    ]
    keys = {key for key, *_ in versions}
    monthly_towns = (
        (time.date(), get_effective_version(versions, key, time)[0])
        for key in keys
        for time in month_starts
    )
    months = Months(date(2024, 1, 1), date(2035, 12, 1))

    members_df = members_per_month(
        create_df(spark, DIMENSION_SCHEMA, versions), TOWNS_SPEC, "town", months
    )

    assert_same_rows(
        members_df,
        [(*pair, count) for pair, count in Counter(monthly_towns).items() if pair[1]],
    )


def test_change_count_baseline_is_trailing_median_over_many_runs(spark):
    rng = Random(4)
    run_sizes = [5] + [rng.randint(1, 5) for _ in range(2100)]
    rows = [
        version(f"k{key}", None, run)
        for run, size in enumerate(run_sizes)
        for key in range(size)
    ]
    change_counts = [0, *run_sizes[1:]]

    activity_df = summarize_run_activity(
        create_df(spark, DIMENSION_SCHEMA, rows), TOWNS_SPEC, compared_runs=4
    )

    assert_same_rows(
        activity_df.select("run_at", "changed_keys", "usual_changed"),
        [
            (
                day(run),
                count,
                median(change_counts[max(run - 4, 0) : run]) if run else None,
            )
            for run, count in enumerate(change_counts)
        ],
    )


def test_history_report_is_sorted_and_ranked(strained_spark):
    dimension_df = create_df(
        strained_spark, DIMENSION_SCHEMA, generate_dimension_rows(Random(5), 300)
    )

    report = collect_tuples(ordered_history(dimension_df, TOWNS_SPEC))

    sort_keys = [
        (key, start or datetime.min) for _, _, key, _, _, start, _, _ in report
    ]
    assert sort_keys == sorted(sort_keys)
    assert [row[0] for row in report] == [
        sort_keys.index(sort_key) + 1 for sort_key in sort_keys
    ]
