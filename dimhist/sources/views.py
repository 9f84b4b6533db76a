"""Publish snapshots as Spark catalog views that any session can query with plain SQL."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from dimhist.columns import among, quoted
from dimhist.errors import InputError
from dimhist.sources.scratch import scratch_path
from dimhist.sources.snapshot import WRITE, Snapshot

_PATH_PROPERTY = "dimhist.path"


def replace_view(
    spark: SparkSession, path: str, data_dir: str, snapshot: Snapshot
) -> None:
    """Point the published view at ``snapshot`` of the table at ``path``, whose data is under
    ``data_dir``. Running queries keep reading the snapshot they started with."""
    properties = f"TBLPROPERTIES ('{_PATH_PROPERTY}' = {_quote_literal(path)})"
    query = _build_view_query(spark, data_dir, snapshot)
    spark.sql(f"CREATE OR REPLACE VIEW {snapshot.published_as} {properties} AS {query}")


def resolve_table_path(spark: SparkSession, name: str) -> str:
    """Return the path of the table published as ``name``."""
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if _PATH_PROPERTY not in properties:
        raise InputError(f"{name} is not a published table")
    return properties[_PATH_PROPERTY]


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a database in a new scratch directory, yield its name and drop it on exit."""
    name = f"dimhist_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {_quote_literal(scratch_path(spark, 'database'))}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def _build_view_query(spark: SparkSession, data_dir: str, snapshot: Snapshot) -> str:
    def scan_sql(folders: Sequence[str]) -> str:
        pattern = quoted(f"{data_dir}/{{{','.join(folders)}}}")
        return f"parquet.{pattern} WITH (basePath = {_quote_literal(data_dir)}, mergeSchema = true)"

    def select_sql(source: str) -> str:
        stored = spark.sql(f"SELECT * FROM {source}").columns
        columns = (
            _column_sql(field, stored, snapshot.partition_by)
            for field in snapshot.schema
        )
        return f"SELECT {', '.join(columns)} FROM {source} AS own"

    queries = (
        [select_sql(f"parquet.{quoted(snapshot.linked)}")] if snapshot.linked else []
    )
    if snapshot.intact:
        queries.append(select_sql(scan_sql(snapshot.intact)))
    if snapshot.patched:
        keys = list(map(quoted, snapshot.keys))
        latest = f"SELECT {', '.join(keys)}, max({WRITE}) AS {WRITE} FROM {scan_sql(snapshot.patches)}"
        conditions = [
            *(f"own.{key} <=> patch.{key}" for key in keys),
            f"own.{WRITE} < patch.{WRITE}",
        ]
        anti_join = (
            f"ANTI JOIN ({latest} GROUP BY ALL) AS patch ON {' AND '.join(conditions)}"
        )
        queries.append(f"{select_sql(scan_sql(snapshot.patched))} {anti_join}")
    return " UNION ALL ".join(queries) or select_sql(
        f"(SELECT 1 AS {WRITE} WHERE false)"
    )


def _column_sql(
    field: StructField, stored_columns: Sequence[str], partition_by: str | None
) -> str:
    """Build a select expression, casting partition columns and columns missing from older files."""
    name = quoted(field.name)
    value = f"own.{name}" if among([field.name], stored_columns) else "NULL"
    if value == "NULL" or among([field.name], [partition_by or ""]):
        value = f"CAST({value} AS {field.dataType.simpleString()})"
    return f"{value} AS {name}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
