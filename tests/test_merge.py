"""Tests for the SCD Type 2 merge as a DataFrame transformation."""

from dataclasses import replace
from datetime import UTC, date, datetime
from random import Random

import pytest

from dimhist import (
    ChangeRule,
    Closing,
    InputError,
    MergeSpec,
    change_set,
    classify,
    merge,
)
from dimhist.operators.catch_up import merge_batches
from dimhist.operators.latest import latest_per_key
from dimhist.operators.merge import carried_columns, expire_current, open_versions
from dimhist.operators.upkeep import apply_change_set
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    day,
    create_df,
    collect_dicts,
    collect_tuples,
)
from tests.towns import (
    DIMENSION_SCHEMA,
    FEED_SCHEMA,
    HIGH_DATE,
    SOURCE_SCHEMA,
    TOWNS_SPEC,
    VALIDITY_SCHEMA,
    generate_dimension_rows,
    generate_feed_rows,
    generate_source_rows,
    make_source_row,
    version,
)

MERGE_SPECS = {
    "default": TOWNS_SPEC,
    "legacy": replace(TOWNS_SPEC, tracked="town, note", change_rule=ChangeRule.LEGACY),
    "composite key": replace(TOWNS_SPEC, keys="id, town", tracked="note"),
    "full extract": replace(
        TOWNS_SPEC,
        high_date=HIGH_DATE,
        closing=Closing.DIFFERING_ROWS,
        close_missing=True,
        refreshed="note",
    ),
}


@pytest.mark.parametrize("source_rows", [15, 300])
@pytest.mark.parametrize("rules", MERGE_SPECS)
def test_merge_matches_brute_force(either_spark, rules, source_rows):
    spec, rng = MERGE_SPECS[rules], Random(rules)
    target_df = create_df(
        either_spark, DIMENSION_SCHEMA, generate_dimension_rows(rng, 300)
    )
    source_df = create_df(
        either_spark, SOURCE_SCHEMA, generate_source_rows(rng, source_rows)
    )
    source_df = source_df.dropna(subset=spec.keys)

    expected = brute_force.reference_merge(
        collect_dicts(target_df), collect_dicts(source_df), spec, day(10)
    )

    assert_same_rows(merge(target_df, source_df, spec, day(10)), expected)


@pytest.mark.parametrize(
    ("rule", "changed"),
    [
        (ChangeRule.NULL_SAFE, {"different", "case", "set", "cleared"}),
        (ChangeRule.LEGACY, {"different", "case", "both null"}),
    ],
)
def test_classify_applies_change_rule(spark, rule, changed):
    cases = {
        "equal": ("Ayr", "Ayr"),
        "different": ("Ayr", "Ely"),
        "case": ("Ayr", "AYR"),
        "both null": (None, None),
        "set": (None, "Ayr"),
        "cleared": ("Ayr", None),
    }
    target_df = create_df(
        spark,
        DIMENSION_SCHEMA,
        [version(key, old, 0) for key, (old, _) in cases.items()],
    )
    source_df = create_df(
        spark,
        SOURCE_SCHEMA,
        [make_source_row(key, new) for key, (_, new) in cases.items()],
    )

    actions_df = classify(
        target_df, source_df, replace(TOWNS_SPEC, change_rule=rule)
    ).select("id", "action")

    assert dict(collect_tuples(actions_df)) == {
        key: "CHANGED" if key in changed else "NO_CHANGE" for key in cases
    }


def test_row_is_current_only_when_flag_is_true(spark):
    rows = [
        ("null flag", "Ayr", None, day(0), None, None),
        ("false flag", "Ayr", None, day(0), None, False),
        ("true flag", "Ayr", None, day(0), day(1), True),
    ]
    source_df = create_df(
        spark, SOURCE_SCHEMA, [make_source_row(key, "Ayr") for key, *_ in rows]
    )

    actions_df = classify(
        create_df(spark, DIMENSION_SCHEMA, rows), source_df, TOWNS_SPEC
    ).select("id", "action")

    assert_same_rows(
        actions_df,
        [("null flag", "NEW"), ("false flag", "NEW"), ("true flag", "NO_CHANGE")],
    )


def test_union_of_expire_current_and_open_versions_matches_merge(spark):
    target_df = create_df(
        spark, DIMENSION_SCHEMA, generate_dimension_rows(Random(1), 200)
    )
    merge_args = (
        target_df,
        create_df(spark, SOURCE_SCHEMA, generate_source_rows(Random(2), 200)),
        TOWNS_SPEC,
        day(10),
    )

    union_df = expire_current(*merge_args).unionByName(open_versions(*merge_args))

    assert_same_rows(union_df, merge(*merge_args))
    assert expire_current(*merge_args).count() == 200


@pytest.mark.parametrize("rules", ["default", "full extract"])
def test_apply_change_set_matches_merge_and_is_idempotent(spark, rules):
    spec = MERGE_SPECS[rules]
    target_df = create_df(
        spark, DIMENSION_SCHEMA, generate_dimension_rows(Random(3), 200)
    )
    source_df = create_df(spark, SOURCE_SCHEMA, generate_source_rows(Random(4), 200))
    changes_df = change_set(target_df, source_df, spec, day(10))
    merged_df = create_df(
        spark,
        DIMENSION_SCHEMA,
        collect_tuples(merge(target_df, source_df, spec, day(10))),
    )

    assert_same_rows(apply_change_set(target_df, changes_df, spec), merged_df)
    assert_same_rows(apply_change_set(merged_df, changes_df, spec), merged_df)
    assert change_set(merged_df, source_df, spec, day(11)).isEmpty()


@pytest.mark.parametrize(
    "spec",
    [
        TOWNS_SPEC,
        replace(TOWNS_SPEC, high_date=HIGH_DATE, closing=Closing.DIFFERING_ROWS),
    ],
)
def test_merge_batches_matches_sequential_merges(either_spark, spec):
    target_df = create_df(
        either_spark, DIMENSION_SCHEMA, generate_dimension_rows(Random(5), 300)
    )
    feed_df = create_df(
        either_spark, FEED_SCHEMA, generate_feed_rows(Random(6), 400, batches=4)
    )

    expected = collect_dicts(target_df)
    for run_at, batch in brute_force.split_batches(collect_dicts(feed_df), "loaded"):
        expected = brute_force.reference_merge(expected, batch, spec, run_at)

    assert_same_rows(merge_batches(target_df, feed_df, spec, "loaded"), expected)


@pytest.mark.parametrize("rules", ["legacy", "full extract"])
def test_merge_batches_rejects_unsupported_specs(spark, rules):
    with pytest.raises(InputError, match="one after another"):
        merge_batches(
            create_df(spark, DIMENSION_SCHEMA, []),
            create_df(spark, FEED_SCHEMA, []),
            MERGE_SPECS[rules],
            "loaded",
        )


def test_carried_columns_include_source_only_columns_only_with_schema_evolution(spark):
    target_df = create_df(spark, DIMENSION_SCHEMA, [])
    source_df = create_df(
        spark, "ID string, Town string, is_current boolean, edited date", []
    )

    assert carried_columns(target_df, source_df, TOWNS_SPEC) == ["ID", "Town"]
    schema_evolution_spec = replace(TOWNS_SPEC, add_new_columns=True)
    assert carried_columns(target_df, source_df, schema_evolution_spec) == [
        "ID",
        "Town",
        "edited",
    ]


def test_new_tracked_column_is_treated_as_null_in_existing_versions(spark):
    target_df = create_df(
        spark, DIMENSION_SCHEMA, [version("a", "Ayr", 0), version("b", "Ayr", 0)]
    )
    rows = [("a", "Ayr", None), ("b", "Ayr", 7)]
    source_df = create_df(spark, "id string, town string, floor int", rows)
    spec = MergeSpec(keys="id", tracked="town, floor", add_new_columns=True)

    assert_same_rows(
        merge(target_df, source_df, spec, day(1)),
        [
            (*version("a", "Ayr", 0), None),
            (*version("b", "Ayr", 0, 1), None),
            (*version("b", "Ayr", 1), 7),
        ],
    )


def test_column_names_match_case_insensitively_and_keep_target_casing(spark):
    target_df = create_df(spark, DIMENSION_SCHEMA, [version("a", "Ayr", 0)])
    source_df = create_df(spark, SOURCE_SCHEMA.upper(), [make_source_row("a", "Ely")])
    spec = MergeSpec(keys=" Id", tracked="ToWn ", start="VALID_FROM", flag="Is_Current")

    merged_df = merge(target_df, source_df, spec, day(1))

    assert merged_df.columns == target_df.columns
    assert_same_rows(merged_df, [version("a", "Ayr", 0, 1), version("a", "Ely", 1)])


def test_source_values_are_cast_to_target_types_before_comparison(spark):
    target_df = create_df(
        spark,
        f"id bigint, rate float, {VALIDITY_SCHEMA}",
        [(1, 0.1, day(0), None, True)],
    )
    source_df = create_df(spark, "id string, rate double", [("1", 0.1), ("01", 0.1)])

    merged_df = merge(
        target_df, source_df, MergeSpec(keys="id", tracked="rate"), day(1)
    )

    assert merged_df.dtypes == target_df.dtypes
    assert_same_rows(merged_df, target_df)


@pytest.mark.parametrize(
    ("kind", "run", "high_date"),
    [
        ("date", date(2024, 3, 10), date(9999, 12, 31)),
        (
            "timestamp_ntz",
            datetime(2024, 3, 10, 2, 30),
            datetime(9999, 12, 31, 23, 59, 59),
        ),
        (
            "timestamp",
            datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
            datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
        ),
    ],
)
def test_validity_columns_use_target_type_in_non_utc_session(
    strained_spark, kind, run, high_date
):
    schema = f"id string, town string, valid_from {kind}, valid_to {kind}, is_current boolean"
    source_df = create_df(strained_spark, SOURCE_SCHEMA, [make_source_row("a", "Ayr")])
    spec = replace(TOWNS_SPEC, high_date=HIGH_DATE)

    merged_df = merge(
        create_df(strained_spark, schema, []), source_df, spec, "2024-03-10 02:30:00"
    )

    assert collect_tuples(merged_df) == [("a", "Ayr", run, high_date, True)]


def test_latest_per_key_is_independent_of_input_order(spark):
    rows = [
        ("timed", "Ely", None, None),
        ("timed", "Ayr", None, day(1)),
        ("tied", "Ayr", "z", day(1)),
        ("tied", "Ely", "a", day(1)),
        ("tied", None, "z", day(1)),
    ]
    for input_rows in (rows, rows[::-1]):
        latest_df = latest_per_key(
            create_df(spark, SOURCE_SCHEMA, input_rows), "id", "edited"
        )
        assert_same_rows(latest_df, [rows[1], rows[3]])


def test_merge_passes_through_untracked_non_comparable_columns(spark):
    schema = "id string, town string, extras map<string,int>"
    source_df = create_df(
        spark, schema, [("a", "Ayr", [("k", 2)]), ("a", "Ayr", [("k", 1)])]
    )
    target_df = create_df(spark, f"{schema}, {VALIDITY_SCHEMA}", [])

    merged_df = merge(target_df, source_df, replace(TOWNS_SPEC, order_by=None), day(1))

    assert collect_tuples(merged_df) == [("a", "Ayr", [("k", 2)], day(1), None, True)]
