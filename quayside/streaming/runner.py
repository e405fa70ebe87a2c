"""Run streaming jobs with a configured checkpoint location and trigger."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.sinks.table import BatchId

BatchWriter = Callable[[DataFrame, BatchId], None]

# Applied to each query's cloned session. Batches are cached only briefly, so compression is not
# worth the cost, and small batches should be cached in fewer partitions than large ones.
BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class Run:
    """Runs a streaming job, resuming from `checkpoint`. With `drain`, blocks until all available
    data is processed. Otherwise, returns immediately and triggers a batch every `batch_seconds`.
    """

    checkpoint: str
    batch_seconds: float = 10
    drain: bool = False

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Run a query that writes to a built-in Spark sink."""
        self.finish(query := self._launch(writer))
        return query

    def for_each_batch(
        self, stream_df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Call `write_batch` for each micro-batch, committing progress only after it returns.

        A retried batch keeps its ID, which lets tables deduplicate the write.
        """
        self.finish(query := self.launch_batches(stream_df, write_batch))
        return query

    def launch_batches(
        self, stream_df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Start a `for_each_batch` query without blocking, so queries can run concurrently."""
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            for name, value in BATCH_SETTINGS.items():
                batch_df.sparkSession.conf.set(name, value)
            write_batch(batch_df, BatchId(query_id.result(), batch_number))

        query = self._launch(stream_df.writeStream.foreachBatch(process_batch))
        query_id.set_result(query.id)
        return query

    def finish(self, *queries: StreamingQuery) -> None:
        """When draining, wait for all queries to terminate, even if some fail."""
        with ExitStack() as stack:
            for query in queries if self.drain else ():
                stack.callback(query.awaitTermination)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        interval = {
            "processingTime": f"{round(self.batch_seconds * 1000)} milliseconds"
        }
        trigger = {"availableNow": True} if self.drain else interval
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
