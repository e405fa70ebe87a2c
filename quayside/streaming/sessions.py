"""Incremental sessionisation that handles duplicate and arbitrarily late events.

Spark's session windows require a watermark and drop late events. Instead, each batch combines its
new events with the same users' stored sessions, merging intervals that fall within the session gap.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.clock import MINUTE_US
from quayside.operators.ordered import top_row_per_key, slice_by_size
from quayside.session import cached, checkpointed
from quayside.sinks.table import BatchId, KeyedTable, Table
from quayside.streaming.runner import Run

SESSION_KEY = ["user_id", "start"]


class SessionTable:
    """Stores sessions at `path`, with a count of the events matching each of `count_conditions`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        count_conditions: Mapping[str, Column],
        gap_us: int = 30 * MINUTE_US,
    ):
        self._counted = count_conditions
        self._gap_us = gap_us
        self._seen = Table(spark, f"{path}/events")
        # A session merged into another remains as a tombstone row with a null `end`.
        self._table = KeyedTable(
            spark,
            f"{path}/sessions",
            lambda df: top_row_per_key(df, SESSION_KEY, "revision"),
            ", ".join(
                f"{name} bigint"
                for name in (*SESSION_KEY, "end", *count_conditions, "revision")
            ),
        )

    def keep(self, events_df: DataFrame, run: Run) -> StreamingQuery:
        """Update sessions from an event stream with user_id and ts, deduplicated on all columns."""
        self._seen.columns = events_df.schema
        return run.for_each_batch(events_df, self._add)

    def read(self) -> DataFrame:
        timestamp_exprs = [
            f"timestamp_micros({name}) AS session_{name}" for name in ("start", "end")
        ]
        sessions_df = self._table.read().filter("end IS NOT NULL")
        return sessions_df.selectExpr("user_id", *timestamp_exprs, *self._counted)

    def _add(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Upsert sessions before recording events, so a failed batch's events stay new on retry."""
        # Semi-join first so Spark can broadcast a small batch instead of shuffling the full history.
        seen_df = self._seen.read().join(batch_df, ["user_id", "ts"], "semi")[
            batch_df.columns
        ]
        with cached(batch_df), cached(batch_df.subtract(seen_df)) as new_events_df:
            if not self._table.has_applied(batch_id):
                self._table.merge(self._changes(new_events_df), batch_id)
            self._seen.append(new_events_df, batch_id)

    def _changes(self, new_events_df: DataFrame) -> DataFrame:
        ts_us = F.unix_micros("ts")
        counts = [
            condition.cast("long").alias(name)
            for name, condition in self._counted.items()
        ]
        event_intervals_df = new_events_df.select(
            "user_id", ts_us.alias("start"), ts_us.alias("end"), *counts
        )
        existing_df = (
            self._table.read()
            .filter("end IS NOT NULL")
            .join(new_events_df, "user_id", "semi")
        )
        totals = [F.sum(name).alias(name) for name in self._counted]
        intervals = event_intervals_df.unionByName(
            existing_df.drop("revision")
        ).groupBy(*SESSION_KEY)
        intervals = checkpointed(intervals.agg(F.max("end").alias("end"), *totals))

        new_session_start = F.expr(f"if(start - reach <= {self._gap_us}, null, start)")
        sessionised_df = (
            slice_by_size(intervals, ["user_id"], "start")
            .running(inclusive=False, reach=(F.max, "end"))
            .map_once(lambda df: df.withColumn("opens", new_session_start))
            .running(session=(F.max, "opens"))
            .rows
        )
        # Aggregate each interval into its session, and emit a tombstone at the interval's own start
        # if that differs from the session start.
        exploded_df = sessionised_df.withColumn(
            "start", F.explode(F.array_distinct(F.array("session", "start")))
        )
        sum_exprs = (
            f"sum(if(start = session, {name}, 0)) AS {name}" for name in self._counted
        )
        return exploded_df.groupBy(*SESSION_KEY).agg(
            *map(F.expr, ("max(if(start = session, end, null)) AS end", *sum_exprs)),
            F.lit(self._table.n_versions).cast("long").alias("revision"),
        )
