"""Reload a staging table from a raw batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from dimhist.operators.staging import REJECT_REASON, with_reject_reason, cast_to_schema
from dimhist.sources.table import Table


def reload_staging(
    raw_df: DataFrame, staging: Table, quarantine: Table, keys: Sequence[str]
) -> DataFrame:
    """Overwrite the staging table with the rows of ``raw_df`` that conform to its schema.

    Rejected rows overwrite ``quarantine``, with their raw values and reject reason. Both writes
    are overwrites, so the load is idempotent and can be rerun after a failure at any point.

    Returns:
        An audit DataFrame of all input rows, cast to the schema, with any reject reason.
    """
    schema = staging.read().schema
    validated_df = with_reject_reason(raw_df, schema, keys)
    audit_df = cast_to_schema(validated_df, schema)
    quarantine.create_from(validated_df.filter(isnotnull(REJECT_REASON)))
    staging.insert(
        audit_df.filter(isnull(REJECT_REASON)).select(schema.names), overwrite=True
    )
    return audit_df
