"""Deduplicate a stream, keeping the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dimhist.operators.latest import latest_per_key
from dimhist.sources.table import Table
from dimhist.streaming.deliveries import MicroBatch


@dataclass(frozen=True)
class LatestRowSink:
    """Maintains each key's latest row by ``order_by`` in ``target``, with a ``rows_seen`` count.

    Incoming rows are ranked against the stored row, so a late row never overwrites a newer one.
    """

    target: Table
    keys: Sequence[str]
    order_by: Sequence[str]

    def __call__(self, batch: MicroBatch) -> None:
        df = batch.rows.withColumn("rows_seen", lit(1))
        batch.upsert(self.target, df, self.keys, self._newest)

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, self.keys, self.order_by, {"rows_seen": F.sum("rows_seen")}
        )
