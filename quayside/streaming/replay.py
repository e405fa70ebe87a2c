"""Replay archived logs to a streaming job in chunks, in their original arrival order.

Stateful jobs need their batches in order. A live log is appended in order, but archived files may
not be. The columns a job needs are therefore first copied and range-partitioned by the ordering
column, and each range is then delivered to the stream as one batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.session import new_folder, write_parquet
from quayside.sinks.files import Folder
from quayside.sources.logs import get_batch_bytes
from quayside.streaming.runner import Run

MIN_CHUNKS = 2

# Above this many chunks, rows are rebalanced by chunk before writing.
MAX_FILES_PER_TASK = 8


def compute_chunk_boundaries(
    log_df: DataFrame, order: Column, n_bytes: int, min_chunks: int = MIN_CHUNKS
) -> list:
    """Return the `order` values that split a log of `n_bytes` into roughly batch-sized chunks."""
    n_chunks = max(
        min_chunks, math.ceil(n_bytes / get_batch_bytes(log_df.sparkSession))
    )
    (boundaries,) = log_df.agg(
        F.percentile_approx(
            order, [k / n_chunks for k in range(1, n_chunks)], 50 * n_chunks
        )
    ).first()
    return sorted(set(boundaries or []))


class Replay:
    """Copies `logs` to the shared folder, starting a new chunk at each value in `boundaries`.

    Each iteration step releases one chunk of every log, and a replay can only be iterated once.
    Drain `streams` or the folders at `paths` after each step, or use `feed` to iterate and drain.
    The copy is deleted after the last chunk is processed.
    """

    def __init__(self, logs: Sequence[DataFrame], order: Column, boundaries: Sequence):
        spark = logs[0].sparkSession
        self.n_instalments = len(boundaries) + 1
        self.streams: list[DataFrame] = []
        self._copy = Folder(spark, new_folder(spark, "replay"))
        self.paths = [
            self._copy / f"released/{log_index}" for log_index in range(len(logs))
        ]
        for log_index, log_df in enumerate(logs):
            chunked_df = log_df.withColumn(
                "instalment", _range_index(order, boundaries, 0)
            )
            if self.n_instalments > MAX_FILES_PER_TASK:
                chunked_df = chunked_df.hint("rebalance", "instalment")
            write_parquet(chunked_df, self._copy / f"waiting/{log_index}", "instalment")
            self._copy.make(f"released/{log_index}")
            reader = spark.readStream.schema(log_df.schema).option(
                "recursiveFileLookup", True
            )
            self.streams.append(reader.parquet(self.paths[log_index]))

    def __iter__(self) -> Iterator[int]:
        for chunk_index in range(self.n_instalments):
            for log_index in range(len(self.streams)):
                if self._copy.exists(
                    chunk_dir := f"waiting/{log_index}/instalment={chunk_index}"
                ):
                    self._copy.move(chunk_dir, f"released/{log_index}/{chunk_index}")
            yield chunk_index
        self._copy.remove("released")

    def feed(
        self, start_query: Callable[[Run], StreamingQuery], checkpoint: str
    ) -> None:
        """Run a job over all chunks, restarting it once from `checkpoint` after the first chunk."""
        query = None
        try:
            for chunk_index in self:
                if chunk_index < 2:
                    query = start_query(
                        Run(checkpoint, batch_seconds=0, drain=chunk_index == 0)
                    )
                query.processAllAvailable()
                if n_late := count_dropped_late_rows(query):
                    raise ValueError(f"{n_late} rows were dropped for being late")
                if chunk_index == self.n_instalments - 1:
                    query.stop()
        finally:
            if query is not None:
                query.stop()


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count the late rows dropped by a watermark in the query's recent batches."""
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    return sum(operator.numRowsDroppedByWatermark for operator in operators)


def _range_index(order: Column, boundaries: Sequence, start_index: int) -> Column:
    """Build an expression that finds each row's range index by binary search over `boundaries`."""
    if not boundaries:
        return F.lit(start_index)
    middle = len(boundaries) // 2
    lower_expr = _range_index(order, boundaries[:middle], start_index)
    upper_expr = _range_index(order, boundaries[middle + 1 :], start_index + middle + 1)
    return F.when(order < boundaries[middle], lower_expr).otherwise(upper_expr)
