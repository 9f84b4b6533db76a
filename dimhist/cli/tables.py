"""CLI commands for general table management."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimhist.cli.options import (
    OUTPUT_ARGS,
    TABLE_ARG,
    WAREHOUSE_ARG,
    Command,
    argument,
    write_or_show,
    get_table,
    get_warehouse,
)
from dimhist.columns import parse_names
from dimhist.plans.staging import reload_staging


def create(options: Namespace) -> None:
    """Create an empty table, replacing it if it already exists."""
    get_table(options).create(StructType.fromDDL(options.columns))


def link(options: Namespace) -> None:
    """Create a table from existing Parquet data without copying it."""
    get_table(options).link(options.path)


def load(options: Namespace) -> None:
    """Load files into a table in overwrite or append mode."""
    table = get_table(options)
    df = _read_files(table.spark, options)
    table.ensure(df.schema)
    table.insert(df, overwrite=not options.append)


def stage(options: Namespace) -> None:
    """Reload a staging table from files, quarantining invalid rows."""
    staging = get_table(options)
    quarantine = get_table(options, "quarantine")
    reload_staging(
        _read_files(staging.spark, options), staging, quarantine, options.keys
    )


def truncate(options: Namespace) -> None:
    """Remove all rows from a table."""
    get_table(options).truncate()


def sql(options: Namespace) -> None:
    """Query the latest table snapshots with Spark SQL."""
    warehouse = get_warehouse(options)
    warehouse.register_views()
    write_or_show(warehouse.spark.sql(options.query), options)


def publish(options: Namespace) -> None:
    """Register a table in the Spark catalog and refresh the entry after every commit."""
    get_table(options).publish(options.name)


def compact(options: Namespace) -> None:
    """Compact a table fragmented by repeated appends into a few large files."""
    get_table(options).compact(options.column)


def roll_back(options: Namespace) -> None:
    """Roll back a table by republishing an earlier snapshot."""
    get_table(options).roll_back(options.version)


def retired(options: Namespace) -> None:
    """List directories orphaned by aborted runs or used only by snapshots before a version."""
    for path in get_table(options).retired_folders(options.version):
        print(path)


def _read_files(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        spark.read.format(options.format)
        .options(**dict(options.option))
        .load(options.path)
    )


_PATH_ARG = argument("path", "file or folder to read")
_FILE_ARGS = (
    _PATH_ARG,
    argument(
        "--format",
        "any format that Spark reads: csv, json, orc, ...",
        default="parquet",
    ),
    argument(
        "--option",
        "name and value of a reader option",
        nargs=2,
        action="append",
        default=[],
    ),
)
_COLUMNS_ARG = argument("columns", "such as 'id string not null, city string'")
_APPEND_ARG = argument(
    "--append", "keep the rows that the table has", action="store_true"
)
_QUARANTINE_ARG = argument("quarantine", "table for the rejected rows")
_KEYS_ARG = argument(
    "--keys", "columns that must not be null", type=parse_names, required=True
)
_VERSION_ARG = argument("version", "number of a snapshot", type=int)

COMMANDS = (
    Command(create, WAREHOUSE_ARG, TABLE_ARG, _COLUMNS_ARG),
    Command(link, WAREHOUSE_ARG, TABLE_ARG, _PATH_ARG),
    Command(load, WAREHOUSE_ARG, TABLE_ARG, *_FILE_ARGS, _APPEND_ARG),
    Command(stage, WAREHOUSE_ARG, TABLE_ARG, _QUARANTINE_ARG, *_FILE_ARGS, _KEYS_ARG),
    Command(truncate, WAREHOUSE_ARG, TABLE_ARG),
    Command(sql, WAREHOUSE_ARG, argument("query", "a SELECT statement"), *OUTPUT_ARGS),
    Command(
        publish, WAREHOUSE_ARG, TABLE_ARG, argument("name", "such as crm.customers")
    ),
    Command(
        compact,
        WAREHOUSE_ARG,
        TABLE_ARG,
        argument("column", "rows equal in it are stored together"),
    ),
    Command(roll_back, WAREHOUSE_ARG, TABLE_ARG, _VERSION_ARG),
    Command(retired, WAREHOUSE_ARG, TABLE_ARG, _VERSION_ARG),
)
