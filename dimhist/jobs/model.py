"""Customer data model shared by the jobs: table schemas, merge specs and run times."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dimhist.sources.scratch import scratch_path
from dimhist.sources.table import Warehouse
from dimhist.spec import Closing, Duplicates, MergeSpec

NIGHTLY_RUN_TIME = "2024-07-01 02:00:00"
CONTACTS_RUN_TIME = "2024-07-01 03:00:00"
HIGH_DATE = "9999-12-31 23:59:59"

ATTRIBUTES = ("customer_name", "address", "city", "state", "zip_code", "email")
PII_COLUMNS = ("customer_name", "address", "city", "zip_code", "email", "phone_number")

CUSTOMER_SPEC = MergeSpec(
    keys="customer_id", tracked=ATTRIBUTES, order_by="last_updated_at"
)
CUSTOMER_POSTAL_SPEC = replace(
    CUSTOMER_SPEC, tracked="customer_name, address, city, state, zip_code"
)
CUSTOMER_CDC_SPEC = replace(
    CUSTOMER_SPEC, order_by="last_updated_at, change_id", delete_marker="__deleted"
)
CONTACT_SPEC = MergeSpec(
    keys=["customer_id"],
    tracked=["address", "phone_number"],
    flag="is_active",
    high_date=HIGH_DATE,
    duplicates=Duplicates.REFUSE,
    closing=Closing.DIFFERING_ROWS,
)
SUBSCRIPTION_SPEC = MergeSpec(
    keys="customer_id, product_id",
    tracked="plan_code, seats, monthly_fee, auto_renew",
    start="effective_from",
    end="effective_to",
    order_by="last_updated_at",
)
PRODUCT_SPEC = MergeSpec(
    keys="product_id",
    tracked="product_name, category, list_price, weight_kg, tags, box",
    flag="is_active",
    high_date=HIGH_DATE,
    close_missing=True,
)

_CUSTOMER_FIELDS = [
    StructField("customer_id", StringType(), nullable=False),
    *(StructField(name, StringType()) for name in ATTRIBUTES),
]
STAGING_SCHEMA = StructType(
    [*_CUSTOMER_FIELDS, StructField("last_updated_at", TimestampNTZType())]
)
FEED_SCHEMA = StructType(
    [*STAGING_SCHEMA, StructField("loaded_at", TimestampNTZType(), nullable=False)]
)
DIMENSION_SCHEMA = CUSTOMER_SPEC.dimension_schema(StructType(_CUSTOMER_FIELDS))
ORDERS_SCHEMA = StructType(
    [
        StructField("order_id", LongType(), nullable=False),
        StructField("customer_id", StringType()),
        StructField("product_id", LongType()),
        StructField("ordered_at", TimestampNTZType()),
        StructField("amount", DecimalType(12, 2)),
    ]
)


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return spark.read.parquet(get_input_path(data_dir, table_name))


def prepare_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str, path: str | None = None
) -> Warehouse:
    """Return a warehouse with copies of the given input tables; the inputs are never modified.

    Uses a new scratch directory unless ``path`` is given. Existing tables there are left unchanged.
    """
    warehouse = Warehouse(spark, path or scratch_path(spark, "warehouse"))
    for table in map(warehouse.table, table_names):
        if not table.version():
            table.link(get_input_path(data_dir, table.name))
    return warehouse
