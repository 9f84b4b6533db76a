"""Tests for the physical plan properties that determine how the operators scale."""

import re
from random import Random

import pytest

from dimhist import classify, merge
from dimhist.jobs.lookups import orders_star_lookup
from dimhist.jobs.model import (
    CONTACT_SPEC,
    CUSTOMER_SPEC,
    NIGHTLY_RUN_TIME,
    SUBSCRIPTION_SPEC,
    read_input,
)
from dimhist.operators.integrity import audit, collapse, repair
from dimhist.operators.lookup import Lookup, look_up
from dimhist.operators.ordering import ordered_history
from dimhist.operators.point_in_time import versions_as_of
from dimhist.operators.preview import find_cosmetic_changes, find_missing_keys
from dimhist.operators.reports import attribute_changes
from tests.helpers import day, create_df
from tests.towns import (
    DIMENSION_SCHEMA,
    SOURCE_SCHEMA,
    TOWNS_SPEC,
    generate_source_rows,
    version,
)


@pytest.fixture
def table(spark, data_root):
    return lambda name: read_input(spark, str(data_root / "sf0.001"), name)


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def find_shuffles(plan_text: str) -> list[str]:
    return re.findall(r"\bExchange (.*)", plan_text)


def test_merge_preaggregates_source_and_shuffles_only_current_rows(table, plan):
    merged_df = merge(
        table("dim_customers"), table("stg_customers"), CUSTOMER_SPEC, NIGHTLY_RUN_TIME
    )

    assert len(find_shuffles(plan(merged_df))) == 2
    assert "partial_max" in plan(merged_df)
    assert re.search(
        r"PushedFilters: \[Equal\w+\(is_current,true\)", plan(merged_df, "formatted")
    )


def test_strict_merge_uses_one_shuffle(table, plan):
    merged_df = merge(
        table("dim_contacts"), table("stg_contacts"), CONTACT_SPEC, NIGHTLY_RUN_TIME
    )

    assert len(find_shuffles(plan(merged_df))) == 1


@pytest.mark.parametrize(("source_rows", "is_broadcast"), [(20, True), (21, False)])
def test_batch_is_broadcast_only_within_threshold(
    strained_spark, plan, source_rows, is_broadcast
):
    target_df = create_df(
        strained_spark,
        DIMENSION_SCHEMA,
        [version(f"k{key}", "Ayr", 0) for key in range(100)],
    )
    source_df = create_df(
        strained_spark, SOURCE_SCHEMA, generate_source_rows(Random(0), source_rows)
    )

    for result_df in (
        merge(target_df, source_df, TOWNS_SPEC, day(1)),
        classify(target_df, source_df, TOWNS_SPEC),
    ):
        assert ("BroadcastExchange" in plan(result_df)) == is_broadcast


@pytest.mark.parametrize("operator", [audit, repair, collapse, attribute_changes])
def test_temporal_operators_use_one_shuffle(table, plan, operator):
    assert (
        len(find_shuffles(plan(operator(table("dim_customers"), CUSTOMER_SPEC)))) == 1
    )


def test_ordered_history_sorts_and_numbers_rows_in_one_shuffle(table, plan):
    plan_text = plan(ordered_history(table("dim_customers"), CUSTOMER_SPEC))

    assert len(find_shuffles(plan_text.partition("Union")[0])) == 1


def test_multi_dimension_lookup_uses_one_shuffle_and_no_join(table, plan):
    customer_lookup = Lookup.of(table("dim_customers"), CUSTOMER_SPEC, ["state"])
    subscription_lookup = Lookup.of(
        table("dim_subscriptions"), SUBSCRIPTION_SPEC, ["plan_code"]
    )

    plan_text = plan(
        look_up(
            table("customer_orders"), "ordered_at", customer_lookup, subscription_lookup
        )
    )

    assert len(find_shuffles(plan_text)) == 1
    assert "Join" not in plan_text


def test_skewed_lookup_repartitions_by_key_and_salt(strained_spark, dirty_dir, plan):
    customers_df, orders_df = (
        read_input(strained_spark, str(dirty_dir), name)
        for name in ("dim_customers", "customer_orders")
    )

    plan_text = plan(
        look_up(
            orders_df,
            "ordered_at",
            Lookup.of_present(customers_df, CUSTOMER_SPEC, ["state"]),
        )
    )

    assert re.match(
        r"hashpartitioning\(customer_id.*__salt.*REPARTITION",
        find_shuffles(plan_text)[0],
    )


def test_skewed_lookup_scans_each_table_once(strained_spark, dirty_dir, plan):
    plan_text = plan(orders_star_lookup(strained_spark, str(dirty_dir)), "formatted")

    assert "__salt" in plan_text
    for table_name in (
        "customer_orders",
        "dim_customers",
        "dim_contacts",
        "dim_subscriptions",
    ):
        assert plan_text.count(f"{table_name}.parquet") == 1


def test_cosmetic_change_detection_runs_one_arrow_udf_after_join(table, plan):
    plan_text = plan(
        find_cosmetic_changes(
            table("dim_customers"), table("stg_customers"), CUSTOMER_SPEC
        )
    )

    assert plan_text.count("EvalPython") == 1
    assert plan_text.index("ArrowEvalPython") < plan_text.index("Join")


def test_scans_use_column_pruning_and_predicate_pushdown(table, plan):
    missing_keys_df = find_missing_keys(
        table("dim_contacts"), table("stg_contacts"), CONTACT_SPEC
    )
    as_of_df = versions_as_of(table("dim_contacts"), CONTACT_SPEC, "2024-01-01")

    assert "address" not in plan(missing_keys_df, "formatted")
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(valid_from", plan(as_of_df, "formatted")
    )
