"""Reliable ingestion: persist streamed messages before marking them as consumed."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.decoding import Decoder, accepted, rejected
from quayside.operators.evolution import read_records, require_upgradable
from quayside.session import cached
from quayside.sinks.table import BatchId, Table
from quayside.sources.file_queue import Receipts
from quayside.sources.logs import require_columns, with_source_file
from quayside.sources.settings import QueueSettings
from quayside.streaming.runner import Run

ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class Destination:
    """Output tables for accepted records and for rejected messages with their body and error."""

    records: Table
    quarantine: Table

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Destination:
        return cls(Table(spark, f"{path}/records"), Table(spark, f"{path}/quarantine"))

    def store(self, decoded_df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append accepted and rejected messages to their tables, caching to decode only once.

        The quarantine is written first, so no data is lost if a retry uses a more lenient decoder.
        """
        with cached(drop_accepted_bodies(decoded_df)) as cached_df:
            self.quarantine.append(rejected(cached_df), batch_id)
            self.records.append(accepted(cached_df), batch_id)

    def read(self) -> DataFrame:
        """Read all stored records using the latest reader schema."""
        return read_records(self.records)

    def read_all(self) -> DataFrame:
        """Return the union of both tables: one row per message, with its `record` or `error`."""
        return self.read().unionByName(self.quarantine.read(), allowMissingColumns=True)


def drop_accepted_bodies(decoded_df: DataFrame) -> DataFrame:
    """Null out `body` on accepted rows to avoid caching bytes that only the quarantine needs."""
    return decoded_df.withColumn("body", F.expr("if(error IS NULL, null, body)"))


def land(
    messages_df: DataFrame, path: str, run: Run, rows_per_file: int = 0
) -> StreamingQuery:
    """Copy a stream byte for byte, exactly once, into a log that any decoder can replay."""
    require_columns(messages_df.schema)
    log_table = Table(messages_df.sparkSession, path)
    log_table.create()
    return run.for_each_batch(
        messages_df, partial(log_table.append, rows_per_file=rows_per_file)
    )


def ingest(
    messages_df: DataFrame,
    decoder: Decoder,
    destination: Destination,
    run: Run,
    batch_column: str | None = None,
) -> StreamingQuery:
    """Decode a stream once and store every message exactly once, as a record or in quarantine.

    A job may resume with a newer reader schema as long as it can read the stored records.
    If `batch_column` is set, add a column with that name holding each row's micro-batch number.
    """
    require_columns(messages_df.schema)
    decoded_df = decoder(messages_df)
    require_upgradable(destination.records, decoded_df)

    def with_batch_number(df: DataFrame, batch_number: int) -> DataFrame:
        return (
            df.withColumn(batch_column, F.lit(batch_number).cast("long"))
            if batch_column
            else df
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        destination.store(with_batch_number(batch_df, batch_id.number), batch_id)

    destination.records.columns = accepted(with_batch_number(decoded_df, 0)).schema
    destination.quarantine.columns = rejected(with_batch_number(decoded_df, 0)).schema
    return run.for_each_batch(decoded_df, write_batch)


def land_in_blocks(
    messages_df: DataFrame,
    log_table: Table,
    run: Run,
    max_count: int = QueueSettings.max_count,
    max_wait_seconds: float = 10,
) -> StreamingQuery:
    """Write a stream in blocks of at most `max_count` messages, with one file and `block_id` each.

    Each task splits its own partition into blocks regardless of input file size, avoiding a
    shuffle. A batch is triggered at least every `max_wait_seconds` and also flushes partial blocks.
    `stream_log` can stream the stored blocks and never splits a block across batches.
    """
    require_columns(messages_df.schema)
    if max_count < 1:
        raise ValueError("max_count must be at least 1")
    # The low bits of monotonically_increasing_id() hold the row number within the partition.
    block_index_sql = (
        f"monotonically_increasing_id() % {1 << ROW_NUMBER_BITS} div {max_count}"
    )
    log_table.columns = messages_df.withColumn("block_id", F.lit("")).schema
    log_table.create()

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        block_id = F.concat_ws(
            "/",
            F.lit(log_table.n_versions),
            F.spark_partition_id(),
            F.expr(block_index_sql),
        )
        log_table.append(
            batch_df.withColumn("block_id", block_id), batch_id, rows_per_file=max_count
        )

    capped_run = replace(run, batch_seconds=min(run.batch_seconds, max_wait_seconds))
    return capped_run.for_each_batch(messages_df, write_batch)


def consume(
    log_df: DataFrame,
    receipts: Receipts,
    target_table: Table,
    run: Run,
    acknowledge: bool = True,
) -> StreamingQuery:
    """Write the pending messages from a streamed log to `target_table`, then acknowledge them.

    Set `acknowledge` to False to leave the queues unchanged when debugging alongside the real
    consumer.
    """
    target_table.columns, filter_pending = log_df.schema, receipts.sieve()

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        pending_df = filter_pending(batch_df)
        target_table.append(pending_df.select(*log_df.columns), batch_id)
        if acknowledge:
            receipts.acknowledge(pending_df, batch_id)

    return run.for_each_batch(with_source_file(log_df), write_batch)
