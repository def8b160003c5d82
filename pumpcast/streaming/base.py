"""Base class and shared types for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pumpcast.files import Folder, scratch_scope
from pumpcast.operators.columns import union_with_labels
from pumpcast.session import run_concurrently
from pumpcast.sources.landing import Landing
from pumpcast.sources.table import Partitioning, Table, partition_by_bucket
from pumpcast.sources.workspace import Workspace


class HistoryBatch(NamedTuple):
    """Rows to append to a history table, with the table's partitioning and an optional task count."""

    rows: DataFrame
    partitioning: Partitioning | None
    tasks: int | None = None


class BatchWithHistory(NamedTuple):
    """The rows written for one micro-batch, and the full history table that includes them."""

    new: DataFrame
    table: Table


class StreamJob(ABC):
    """A job that streams landing zone tables and maintains output tables under ``streams/<name>``.

    Corrections arrive weeks late and must still be applied, so no watermark could safely evict
    rows from Spark's state store. State is kept in tables instead, where it uses no executor memory.
    These tables are partitioned by date or key bucket, and each micro-batch reads only the
    affected partitions.

    Spark replays an incomplete batch after a restart. Every write carries the batch's idempotency
    token and is skipped if already committed, which gives exactly-once semantics.
    """

    name: str
    # Landing zone tables read as streams, mapped to their required columns.
    sources: Mapping[str, tuple[str, ...]]
    # Landing zone tables read in full as static DataFrames.
    at_rest: tuple[str, ...] = ()

    def __init__(self, workspace: Workspace, landing: Landing):
        self.spark = workspace.spark
        self.workspace = Workspace(self.spark, workspace.path(f"streams/{self.name}"))
        self.landing = landing

    @abstractmethod
    def process(self, token: str, *batches: DataFrame) -> None:
        """Process one micro-batch, passed as one DataFrame per source in ``sources`` order."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output table, which is empty until the first file is processed."""

    def buckets_of(self, column: str) -> Partitioning:
        """Return a hash partitioning with one bucket per shuffle partition, fixed at the table's first write."""
        return partition_by_bucket(
            column, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without ``trigger_interval``, it stops after reading all available files."""
        existing_names = Folder(self.spark, self.workspace.root).names()
        if existing_names and "checkpoint" not in existing_names:
            # Batch IDs would restart at zero, and new batches would be skipped as already committed.
            raise FileNotFoundError(
                f"{self.workspace.root} has tables but has lost its checkpoint"
            )
        self.landing.verify(*self.sources, *self.at_rest)
        streams = {
            table: self.landing.stream(table, files_per_batch).select(*columns)
            for table, columns in self.sources.items()
        }
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            union_with_labels(streams, "source_table")
            .writeStream.foreachBatch(self._dispatch)
            .option("checkpointLocation", self.workspace.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process every file that has arrived since the last batch, and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def remember(
        self,
        token: str,
        **batches: HistoryBatch | tuple[DataFrame, Partitioning | None],
    ) -> list[BatchWithHistory]:
        """Append each batch to the history table named by its keyword, using the given partitioning."""

        def append_batch(name: str, batch: HistoryBatch) -> BatchWithHistory:
            table = self.workspace.table(name, batch.partitioning)
            table.compact()
            return BatchWithHistory(table.append(batch.rows, token, batch.tasks), table)

        append_jobs = [
            partial(append_batch, name, HistoryBatch(*batch))
            for name, batch in batches.items()
        ]
        return run_concurrently(self.spark, *append_jobs)

    def _dispatch(self, batch_df: DataFrame, batch_id: int) -> None:
        batches = [
            batch_df.filter(col("source_table") == table).select(*columns)
            for table, columns in self.sources.items()
        ]
        with scratch_scope():
            self.process(f"batch-{batch_id}", *batches)
