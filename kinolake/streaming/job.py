"""Base class for streaming jobs: checkpointing, triggers and micro-batch handling."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinolake.session import session_settings
from kinolake.sources.scratch import Scratch

# Use RocksDB: state has one row per title or film, which is too large for the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under ``folder``.

    On restart, Spark replays the uncommitted batch. Every job's :meth:`apply` is idempotent, so no
    input is lost or double-counted. There is no watermark, so late-arriving rows are never
    dropped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return feed

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with a micro-batch of new or changed rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``.

        Without an interval, the query processes all available input and stops.
        """
        writer = (
            self.prepare(feed)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/_progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._handle)
        )
        with session_settings(self.spark, _STATE_SETTINGS):
            return writer.start()

    def run(self, feed: DataFrame, trigger_interval: str | None = None) -> DataFrame:
        """:meth:`start` the query, wait for it to terminate, and return the result."""
        self.start(feed, trigger_interval).awaitTermination()
        return self.read()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it can be reused without recomputing the stateful step. This also
        # moves it to the job's own session, where adaptive execution can split skewed partitions.
        with Scratch(self.spark, "batch") as scratch:
            self.apply(scratch.materialize(batch), batch_id)
