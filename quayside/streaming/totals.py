"""Incrementally maintained tables: metrics, window totals, word counts and latest records.

Messages can arrive hours late and must still be counted. A watermark would drop them, and without
one Spark's state store would retain every window indefinitely. These jobs are therefore stateless:
each micro-batch is aggregated independently and merged into the target table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.binary import body_size
from quayside.functions.clock import MINUTE_US, micros_between
from quayside.functions.numbers import finite_sum
from quayside.functions.text import words
from quayside.operators.ordered import top_row_per_key, earliest_seq_rank
from quayside.operators.sketches import reduce_counters
from quayside.session import cached
from quayside.sinks.table import BatchId, KeyedTable, Table
from quayside.streaming.runner import Run

logger = logging.getLogger(__name__)


def summed_table(spark: SparkSession, path: str, keys: Sequence[str]) -> KeyedTable:
    """Return a table that merges rows by summing the non-key columns per key."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in df.columns if c not in keys)
        )

    return KeyedTable(spark, path, sum_by_key)


def latest_table(spark: SparkSession, path: str, key: str, *version: str) -> KeyedTable:
    """Return a table that keeps the highest-`version` row per key, breaking ties by lowest seq."""
    return KeyedTable(
        spark,
        path,
        lambda df: top_row_per_key(df, [key], *version, earliest_seq_rank()),
    )


def counter_table(
    spark: SparkSession, path: str, n_counters: int = 1_000
) -> KeyedTable:
    """Return a table of approximate counts of the most frequent keys; see `reduce_counters`."""
    return KeyedTable(spark, path, partial(reduce_counters, n_counters=n_counters))


def merge_stream(stream: DataFrame, table: KeyedTable, run: Run) -> StreamingQuery:
    """Merge every batch of a stream into a table, exactly once."""
    table.columns = stream.schema
    return run.for_each_batch(stream, table.merge)


def log_counts(counts: dict[str, int]) -> None:
    logger.info("accepted %(n_accepted)d and rejected %(n_rejected)d messages", counts)


def maintain_ingest_metrics(
    decoded: DataFrame,
    metrics: KeyedTable,
    run: Run,
    window: str = "10 seconds",
    on_batch: Callable[[dict[str, int]], None] = log_counts,
) -> StreamingQuery:
    """Sum outcomes and bytes per `queue` and `window_start`, and report each batch's counts."""
    outcomes = decoded.select(
        "queue",
        F.window("received_at", window).start.alias("window_start"),
        F.expr("bigint(error IS NULL) AS n_accepted"),
        F.expr("bigint(error IS NOT NULL) AS n_rejected"),
        body_size().cast("bigint").alias("n_bytes"),
    )
    metrics.columns = outcomes.schema

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(metrics.combine(batch)) as batch_totals:
            metrics.merge(batch_totals, batch_id)
            count_exprs = [
                f"coalesce(sum({c}), 0) AS {c}" for c in ("n_accepted", "n_rejected")
            ]
            on_batch(batch_totals.selectExpr(*count_exprs).first().asDict())

    return run.for_each_batch(outcomes, write_batch)


def maintain_event_windows(
    events: DataFrame,
    totals: KeyedTable,
    quarantine: Table,
    run: Run,
    window_minutes: int = 60,
    slide_minutes: int = 15,
    lag_minutes: tuple[int, int] = (-1, 30),
) -> StreamingQuery:
    """Count events and sum their finite `value` per sliding window of `ts` and `event_type`.

    Events whose lag from `ts` to `received_at` is outside `lag_minutes` go to `quarantine`.
    Events are pre-aggregated per slide, so only the aggregates are copied into overlapping windows.
    """
    if window_minutes % slide_minutes:
        raise ValueError("a window must be a whole number of slides")
    is_on_time = micros_between("ts", "received_at").between(
        *(m * MINUTE_US for m in lag_minutes)
    )
    window_duration = f"{window_minutes} minutes"
    slide_duration = f"{slide_minutes} minutes"

    def compute_window_totals(df: DataFrame) -> DataFrame:
        return (
            df.filter(is_on_time)
            .groupBy(
                F.window("ts", slide_duration).start.alias("slide_start"), "event_type"
            )
            .agg(
                F.count("*").alias("n_events"), finite_sum("value").alias("total_value")
            )
            .withColumn(
                "window_start",
                F.window("slide_start", window_duration, slide_duration).start,
            )
            .select("window_start", "event_type", "n_events", "total_value")
        )

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(batch):
            quarantine.append(batch.filter(~is_on_time), batch_id)
            totals.merge(compute_window_totals(batch), batch_id)

    totals.columns, quarantine.columns = (
        compute_window_totals(events).schema,
        events.schema,
    )
    return run.for_each_batch(events, write_batch)


def word_occurrences(texts: DataFrame) -> DataFrame:
    """Explode the text in `record` into partial counts to be summed per `queue` and `word`."""
    # Distinct words come first and count towards n_messages; all words follow for n_occurrences.
    return (
        texts.select("queue", words("record").alias("words"))
        .selectExpr("*", "array_distinct(words) AS once")
        .selectExpr("*", "size(once) AS n_once")
        .selectExpr("queue", "n_once", "posexplode(once || words) AS (place, word)")
        .selectExpr(
            "queue",
            "word",
            "bigint(place >= n_once) AS n_occurrences",
            "bigint(place < n_once) AS n_messages",
        )
    )


def key_occurrences(df: DataFrame, key: str) -> DataFrame:
    """Build input for a `counter_table`: each row increments its key's count and the total."""
    return df.selectExpr(
        f"stack(2, false, {key}, true, null) AS (is_total, key)", "1L AS n"
    )
