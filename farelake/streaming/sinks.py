"""Idempotent streaming sinks: replaying a micro-batch has no further effect."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelake.sources.folder import SourceFolder
from farelake.storage.scratch import releasing_scratch
from farelake.storage.tables import Table, Transform

_FAILURE_POLL_SECONDS = 1


@dataclass(frozen=True)
class Sink:
    """A stream writer and its target ``table``. The checkpoint is stored next to the table."""

    table: Table
    writer: DataStreamWriter

    def start(self, **trigger: str | bool) -> StreamingQuery:
        return self.writer.trigger(**trigger).start(
            checkpointLocation=f"{self.table.path}.checkpoint"
        )


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings. By default, all available files are processed, at most ``files_per_batch`` at a time.

    Set ``every`` to an interval such as ``"1 minute"`` to keep the stream running on a processing-time trigger.
    ``state_partitions`` is the number of state store partitions. The aggregation state is small, and with a
    cluster's thousands of shuffle partitions each micro-batch would write as many state files.
    """

    files_per_batch: int = 10_000
    every: str | None = None
    state_partitions: int = 8

    def with_state(self, spark: SparkSession, source_dir: str) -> SourceFolder:
        """Return sources for a stateful stream, in a separate session that leaves the caller's config unchanged."""
        session = spark.newSession()
        for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
            if session.conf.isModifiable(name):
                session.conf.set(name, value)
        session.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        return SourceFolder(session, source_dir)

    def read(self, sources: SourceFolder, table_name: str) -> DataFrame:
        return sources.stream(table_name, self.files_per_batch)

    def run(self, sinks: Sequence[Sink]) -> None:
        """Run the queries concurrently until they terminate. If one fails, stop the others and raise its error."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with ExitStack() as stack:
            active_queries = []
            for sink in sinks:
                stack.enter_context(sink.table.writing())
                active_queries.append(sink.start(**trigger))
                stack.callback(active_queries[-1].stop)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_FAILURE_POLL_SECONDS)
                ]


AVAILABLE_NOW = Pace()


def append_to(table: Table, df: DataFrame) -> Sink:
    """Append through Spark's file sink, whose metadata log exposes only committed micro-batches to readers."""
    writer = (
        table.conform(df)
        .writeStream.format("parquet")
        .option("path", table.stream_folder())
    )
    return Sink(table, writer.partitionBy(table.spec.partitioning.column))


def for_each_batch(
    table: Table,
    df: DataFrame,
    store: Callable[[DataFrame], object],
    mode: str = "append",
) -> Sink:
    """Pass each micro-batch to ``store``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with releasing_scratch(table.spark):
            store(batch_df)

    return Sink(table, df.writeStream.outputMode(mode).foreachBatch(process_batch))


def for_each_update(
    table: Table, totals_df: DataFrame, store: Callable[[DataFrame], object]
) -> Sink:
    """Pass the aggregates updated by each micro-batch to ``store``, which must be idempotent."""
    return for_each_batch(table, totals_df, store, mode="update")


def merge_batches_into(
    table: Table, df: DataFrame, aggregate: Transform, combine: Transform
) -> Sink:
    """``aggregate`` each micro-batch and ``combine`` it with the existing rows. The table records the last batch ID."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            aggregate(batch_df),
            combine,
            f"batch-{batch_id}",
            follows=f"batch-{batch_id - 1}",
        )

    return Sink(table, df.writeStream.foreachBatch(merge_batch))
