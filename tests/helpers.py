"""Test helpers for building DataFrames, comparing results and running reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from importlib import import_module
from math import isnan
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimhist.jobs import JOBS


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=number)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. Naive datetimes are UTC, even in TIMESTAMP_LTZ columns."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, preserving row order."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row.values()) for row in collect_dicts(df)]


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, an Arrow table or a list of tuples to a multiset of rows."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(map(_to_hashable, rows))


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same rows and duplicate counts, ignoring order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]}, missing: {missing[:3]}"


def get_reference_sql(job: str) -> str | None:
    """Return the SQL that defines a job's expected result, if any."""
    return getattr(import_module(f"{JOBS[job].__module__}_sql"), job.upper(), None)


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def list_files(directory: Path | str) -> set[Path]:
    """Recursively list all files under a directory."""
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the paths of a DataFrame's input files."""
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def stop(*_args, **_kwargs):
    """Simulate a process crash when patched in for another function."""
    raise InterruptedError


def _to_hashable(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float):
        return "NaN" if isnan(value) else float(f"{value:.12g}")
    return value
