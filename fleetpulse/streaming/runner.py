"""Streaming job runner and idempotent sinks that are safe when a micro-batch is replayed after a failure."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetpulse.sinks.layers import overwrite_partitions
from fleetpulse.sinks.state import KeyedTable
from fleetpulse.sources import landed
from fleetpulse.workspace import resolve_output_dir

BatchHandler = Callable[[DataFrame, int], None]


class Pace(NamedTuple):
    """Trigger settings: run indefinitely every ``interval`` or, if it is unset, process the available data and stop."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


class StreamJob(ABC):
    """Base class for a streaming job that stores its offsets, state and results in one folder and resumes from it."""

    # Names of the landed source tables.
    tables: tuple[str, ...] = ("raw_telemetry",)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_dir(spark, type(self).__name__, folder)

    @abstractmethod
    def writers(self, *sources: DataFrame) -> list[DataStreamWriter]:
        """Build the job's stream writers, given one streaming DataFrame for each entry in ``tables``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, *sources: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job on any streaming sources that have the columns of its ``tables``."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoint/{index}")
            .trigger(**trigger)
            .start()
            for index, writer in enumerate(self.writers(*sources))
        ]

    def run(self, data_dir: str, trigger_config: Pace = AVAILABLE_NOW) -> DataFrame:
        """Run on the landed tables until the job terminates and return its result. If one query fails, all are stopped."""
        sources = (
            landed.read_stream(
                self.spark, data_dir, table, trigger_config.files_per_batch
            )
            for table in self.tables
        )
        active_queries = self.start(*sources, interval=trigger_config.interval)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        return self.result()


def make_upsert_handler(table: KeyedTable) -> BatchHandler:
    """Return a ``foreachBatch`` handler that upserts the updates of a streaming aggregation into ``table``."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # Spark commits its own state only if the replayed batch is fully consumed.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch_id)

    return upsert_batch


def append_batch(
    batch_df: DataFrame, path: str, batch_id: int, partition_cols: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a log idempotently. Replaying the batch overwrites only its own partitions."""
    overwrite_partitions(
        batch_df.withColumn("batch", F.lit(batch_id)), path, [*partition_cols, "batch"]
    )


def create_parquet_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends each row of a stream to a Parquet table exactly once."""
    return df.writeStream.format("parquet").option("path", path)
