"""File-backed queues whose pending messages are stored in a message log."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.lookup import broadcast_if_small, is_small
from quayside.session import cached, materialise
from quayside.sinks.table import BatchId, Table
from quayside.sources.logs import SOURCE_COLUMN, with_source_file

RECEIPT_KEY = [SOURCE_COLUMN, "queue"]

CachingFilter = Callable[[DataFrame], AbstractContextManager[DataFrame]]


class Receipts:
    """Tracks which messages in file-backed queues have been stored and which acknowledged.

    A checkpoint tracks a single consumer's progress. A receipt records that a queue's messages in
    a file have been persisted elsewhere. An acknowledged receipt applies to all current and future
    consumers, like a broker's cumulative acknowledgement. The log files are never modified.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, f"{SOURCE_COLUMN} string, queue string, acknowledged boolean"
        )

    def waiting(self, log_df: DataFrame) -> DataFrame:
        """Return the unacknowledged messages in a log."""
        return self.sieve()(with_source_file(log_df))

    def sieve(self, only_acknowledged: bool = True) -> Callable[[DataFrame], DataFrame]:
        """Return a batch filter that drops messages with a receipt as of this call.

        A large receipts table is first semi-joined to the batch's keys to avoid shuffling
        message bodies.
        """
        if not self.table.parts:
            return lambda batch_df: batch_df
        all_receipts_df = self.table.read().filter(
            F.col("acknowledged") | F.lit(not only_acknowledged)
        )

        def drop_processed(batch_df: DataFrame) -> DataFrame:
            receipts_df = all_receipts_df
            if not is_small(receipts_df):
                batch_keys_df = batch_df.select(*RECEIPT_KEY).distinct()
                receipts_df = materialise(
                    receipts_df.join(batch_keys_df, RECEIPT_KEY, "semi"), "receipts"
                )
            return batch_df.join(broadcast_if_small(receipts_df), RECEIPT_KEY, "anti")[
                batch_df.columns
            ]

        return drop_processed

    def caching_sieve(self, only_acknowledged: bool = True) -> CachingFilter:
        """Return the `sieve` filter as a context manager that caches the batch across actions.

        Only the filtered messages are cached, unless the receipts table is large. Pruning it
        requires an extra scan of the batch, so in that case the whole batch is cached.
        """
        drop_processed = self.sieve(only_acknowledged)
        if not self.table.parts or is_small(self.table.read()):
            return lambda batch_df: cached(drop_processed(batch_df))

        @contextmanager
        def cache_then_filter(batch_df: DataFrame) -> Iterator[DataFrame]:
            with cached(batch_df):
                yield drop_processed(batch_df)

        return cache_then_filter

    def acknowledge(self, stored_df: DataFrame, batch_id: BatchId) -> None:
        """Acknowledge messages returned by `waiting` that have since been stored."""
        self.table.append(build_receipts(stored_df, F.lit(True)), batch_id)


def build_receipts(stored_df: DataFrame, acknowledged: Column) -> DataFrame:
    return (
        stored_df.select(*RECEIPT_KEY)
        .distinct()
        .withColumn("acknowledged", acknowledged)
    )
