"""Spark session setup for the CLI and local development."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, enabling data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library gives the same results on any other session."""
    builder = SparkSession.builder.appName("dimhist").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
