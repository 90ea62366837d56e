"""Run checkpointed streaming queries that write micro-batches to output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recolake.plans.workspace import Workspace
from recolake.sources.inputs import stream_table
from recolake.sources.scratch import briefly_staged
from recolake.sources.table import Table

_START_LABEL = "start"

# Receives a micro-batch's changed rows and a label that is stable across replays of that batch.
BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    Without an ``every`` interval, such as ``"1 minute"``, it processes available data and stops.
    """

    every: str | None = None
    files_per_batch: int | None = None


class Streams:
    """Context manager for a job's streaming queries that awaits their termination on exit."""

    def __init__(self, work: Workspace, trigger_config: TriggerConfig):
        self.work = work
        self.pace = trigger_config
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            running = [] if exc_type else self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in self.queries:
                query.stop()

    def read(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self.work.spark, self.work.data_dir, name, self.pace.files_per_batch
        )

    def seed(self, table: Table) -> DataFrame:
        """Snapshot a table's initial rows and stream them all in the first micro-batch."""
        schema = table.replace(table.read(), _START_LABEL).schema
        folder = table.versions.labelled(_START_LABEL).folder
        return self.work.spark.readStream.schema(schema).parquet(folder.path)

    def start(self, name: str, stream: DataFrame, write_fn: BatchWriter) -> None:
        """Start or resume a query that passes each batch's new or updated rows to ``write_fn``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stage the batch, since every action on it would otherwise rerun stateful operators.
            with briefly_staged(self.work.spark, batch_df) as staged_df:
                write_fn(staged_df, f"{name}-{batch_id}")

        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        checkpoint_dir = self.work.output / "progress" / name
        writer = (
            stream.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        self.queries.append(
            writer.option("checkpointLocation", checkpoint_dir.path).start()
        )
