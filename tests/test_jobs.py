"""Tests that every job with an exact result matches the schema and rows of its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from dimhist.jobs import JOBS
from tests.helpers import assert_same_rows, run_sql, get_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def inputs(spark, strained_spark, data_root, dirty_dir, empty_dir):
    """Map each dataset name to its Spark session and input directory."""
    return {
        "sample": (spark, data_root / "sf0.001"),
        "dirty": (strained_spark, dirty_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def runs(request, inputs):
    """Run the selected tests' jobs concurrently, as query planning dominates on small tables."""

    def run_job(job, dataset):
        session, input_dir = inputs[dataset]
        return JOBS[job](session, str(input_dir)).toArrow()

    selected_tests = (
        item for item in request.session.items if "runs" in item.fixturenames
    )
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "dirty", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(runs, inputs, job, tables):
    _, input_dir = inputs[tables]
    expected = run_sql(input_dir, get_reference_sql(job))

    actual = runs[job, tables].result()

    assert get_schema_string(actual) == get_schema_string(expected)
    assert_same_rows(actual, expected)
    assert (
        expected.num_rows or tables != "dirty"
    ), "the dirty tables should exercise every job"


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert set(JOBS) - set(JOBS_WITH_REFERENCE_SQL) == {
        "approx_batch_key_counts",
        "approx_hot_keys",
        "approx_version_lifetimes",
        "change_risk_model",
        "merge_concurrent_writers",
    }


def get_schema_string(table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()
