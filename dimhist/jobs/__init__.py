"""Ready-made jobs for the customer data model in ``dimhist.jobs.model``.

A job is a public function of one of these modules. It takes a session and the folder of the input
tables, never changes those, and returns its result. Beside each module, one ending in ``_sql``
states the same results in plain DuckDB SQL, and the tests hold the jobs to it.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from dimhist.jobs import (
    feed,
    loads,
    lookups,
    merges,
    previews,
    reports,
    streams,
    upkeep,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (merges, loads, previews, feed, lookups, reports, upkeep, streams)
    for name, job in getmembers(module, isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
