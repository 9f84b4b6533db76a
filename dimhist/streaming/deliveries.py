"""Run streaming queries that apply each micro-batch to each table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dimhist.operators.joins import BatchKeys
from dimhist.sources.scratch import scratch_scope
from dimhist.sources.snapshot import Snapshot
from dimhist.sources.table import Draft, Table


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. On restart, Spark may replay the last one with the same batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    def apply_once(
        self, table: Table, build_draft: Callable[[Snapshot], Draft]
    ) -> None:
        """Commit a change and this batch's ID to ``table``, unless the batch is already applied."""
        snapshot = table.snapshot()
        if not self._is_in(snapshot):
            build_draft(snapshot).commit({self._mark: self.number})

    def rows_added_to(self, table: Table) -> DataFrame:
        """Return the rows this batch added to ``table``, in this attempt or an earlier one."""
        snapshot = table.snapshot()
        while self._is_in(previous := table.snapshot(snapshot.version - 1)):
            snapshot = previous
        return table.read(snapshot.added_since(previous))

    def append(self, table: Table, df: DataFrame) -> None:
        """Idempotently append ``df`` to ``table``."""
        self.apply_once(table, lambda snapshot: table.draft(snapshot, df))

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Idempotently upsert ``df`` into a table that has one row per key.

        ``reduce`` takes a DataFrame with the table's columns and returns one row per key. Only
        keys present in ``df`` are written, unless the table's patches are due for compaction.
        """

        def build_draft(snapshot: Snapshot) -> Draft:
            if snapshot.is_blank:
                return table.draft(snapshot, reduce(df))
            if not table.takes_patch(snapshot, keys):
                combined_df = table.read(snapshot).unionByName(df)
                return table.draft(snapshot.emptied(), reduce(combined_df))
            stored_df = table.read(snapshot, BatchKeys.of(df, keys).affected)
            return table.draft(snapshot, reduce(stored_df.unionByName(df))).as_patch(
                keys, snapshot
            )

        self.apply_once(table, build_draft)

    @property
    def _mark(self) -> str:
        return f"last_delivery:{self.stream_id}"

    def _is_in(self, snapshot: Snapshot) -> bool:
        return snapshot.marks.get(self._mark, -1) >= self.number


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory, reading at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source only accepts a single file through a glob, so wrap the name in braces.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def start_stream(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of ``stream`` to ``handler``, resuming from ``checkpoint``.

    With a trigger ``interval`` such as ``"10 minutes"``, the query keeps running. Otherwise it
    processes all available data and stops.
    """
    stream_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            handler(MicroBatch(batch_df, stream_id.result(), batch_id))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.trigger(**trigger).start()
    stream_id.set_result(query.id)
    return query
