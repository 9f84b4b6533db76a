"""Tests for dimensions published to the catalog and read by name from a separate session."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from dimhist import MergeError, merge_by_name
from dimhist.plans.upkeep import compact_history
from dimhist.sources.views import scratch_database
from tests.helpers import day
from tests.towns import TOWNS_SPEC, version


@pytest.fixture
def crm(spark):
    with scratch_database(spark) as database_name:
        yield database_name


@pytest.fixture
def read(spark, crm):
    reader_session = spark.newSession()
    return lambda: reader_session.sql(f"SELECT * FROM {crm}.people")


def test_merge_by_name_rejects_unpublished_table(spark, crm):
    spark.sql(f"CREATE VIEW {crm}.people AS SELECT 1 AS id")

    with pytest.raises(MergeError, match="not a published table"):
        merge_by_name(spark, f"{crm}.people", f"{crm}.people", TOWNS_SPEC)
