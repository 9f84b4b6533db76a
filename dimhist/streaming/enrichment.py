"""Daily totals of streaming facts, grouped by attributes from a point-in-time lookup."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, zeroifnull

from dimhist.functions.text import coalesce_unknown
from dimhist.functions.times import to_utc_date, column_to_micros
from dimhist.operators.joins import split_affected
from dimhist.operators.lookup import Lookup, look_up
from dimhist.sources.scratch import materialize
from dimhist.sources.table import Table
from dimhist.streaming.deliveries import MicroBatch


@dataclass(frozen=True)
class DailyTotalsSink:
    """Maintains ``totals``: the ``facts`` count and ``total`` per ``day`` and attribute value.

    Attributes come from ``lookup`` as of each fact's ``time``, and ``total`` is the sum of the
    ``amount`` column. Facts with no version valid at that time are appended to ``unmatched``. With
    ``Lookup.stored``, each micro-batch skips versions that ended before its earliest fact.
    """

    totals: Table
    unmatched: Table
    lookup: Lookup
    time: str
    amount: str

    def __call__(self, batch: MicroBatch) -> None:
        facts, (*attributes, version_start) = batch.rows, self.lookup.columns
        enriched = materialize(look_up(facts, self.time, self._narrowed_to(facts)))
        batch.append(
            self.unmatched, enriched.filter(isnull(version_start)).select(facts.columns)
        )

        # Each sum widens decimal precision, so pin the type to that of a single sum.
        total_type = facts.agg(F.sum(self.amount)).schema[0].dataType
        matched = enriched.filter(isnotnull(version_start)).select(
            to_utc_date(facts, self.time).alias("day"),
            *(coalesce_unknown(name).alias(name) for name in attributes),
            lit(1).alias("facts"),
            zeroifnull(self.amount).alias("total"),
        )

        def aggregate_totals(df: DataFrame) -> DataFrame:
            return df.groupBy("day", *attributes).agg(
                F.sum("facts").alias("facts"),
                F.sum("total").cast(total_type).alias("total"),
            )

        batch.upsert(self.totals, matched, ["day", *attributes], aggregate_totals)

    def _narrowed_to(self, facts: DataFrame) -> Lookup:
        """Prune the lookup to the keys and time range of ``facts`` in a single scan."""
        event_time = column_to_micros(facts, self.time)
        min_time, max_time = facts.agg(F.min(event_time), F.max(event_time)).first()
        lookup = self.lookup.during(min_time or 0, max_time or 0)
        steps, _ = split_affected(lookup.steps, facts, lookup.keys)
        return replace(lookup, steps=materialize(steps))
