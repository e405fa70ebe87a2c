"""Analyze receiver channel history: failovers, outages and restart lineage."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.clock import micros_between
from quayside.operators.lookup import lookup_join
from quayside.operators.ordered import slice_by_time
from quayside.session import new_folder
from quayside.sinks.table import Table

FAILURE_REASONS = ("store_failed", "connection_lost")
MAX_TIMESTAMP_US = 2**63 - 1
JUMPS_PER_STEP = 3


def failover_report(
    channels: DataFrame, configs: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Report channels, lost connections, messages and max reconnect time by queue and host role."""
    role = (
        F.when(_is_same_host("host", "hostname"), "primary")
        .when(_is_same_host("host", "alternative_host"), "alternative")
        .otherwise("unknown")
    )
    predecessors = channels.selectExpr(
        "channel_id AS prev_channel_id", "closed_at AS prev_closed_at"
    )
    with_counts = channels.join(
        deliveries.groupBy("channel_id").count(), "channel_id", "left"
    )
    with_hosts = lookup_join(
        with_counts, configs.select("queue", "hostname", "alternative_host"), "queue"
    )
    return (
        lookup_join(with_hosts, predecessors, "prev_channel_id")
        .groupBy("queue", role.alias("host_role"))
        .agg(
            F.expr("count(*) AS n_channels"),
            F.expr("count_if(close_reason = 'connection_lost') AS n_lost"),
            F.expr("coalesce(sum(count), 0) AS n_messages"),
            F.max(micros_between("prev_closed_at", "opened_at")).alias(
                "max_reconnect_us"
            ),
        )
    )


def find_consumer_outages(channels: DataFrame) -> DataFrame:
    """Find the gaps between active periods during which a queue had no open channel.

    An outage ends whenever a channel opens after all earlier channels have closed.
    """
    open_intervals = (
        channels.filter("closed_at IS NULL OR closed_at > opened_at")
        .groupBy("queue", F.unix_micros("opened_at").alias("opened"))
        .agg(
            F.expr(
                f"max(coalesce(unix_micros(closed_at), {MAX_TIMESTAMP_US}L)) AS closed"
            )
        )
    )
    return (
        slice_by_time(open_intervals, ["queue"], "opened")
        .running(inclusive=False, served_until=(F.max, "closed"))
        .rows.filter("opened > served_until")
        .selectExpr(
            "queue",
            "timestamp_micros(served_until) AS down_at",
            "timestamp_micros(opened) AS up_at",
            "opened - served_until AS down_us",
        )
    )


def build_restart_lineage(channels: DataFrame) -> DataFrame:
    """Find each channel's root ancestor and count the restarts and failures along the path.

    A link is valid if the predecessor exists and opened earlier, which rules out cycles. Each
    iteration follows the paths already computed for a channel's ancestors (pointer jumping), so a
    chain of n channels takes log(n) iterations. Only unresolved paths are rewritten each time.
    """
    predecessors = channels.select(
        F.col("channel_id").alias("prev_channel_id"),
        F.col("opened_at").alias("prev_opened_at"),
        F.col("close_reason").isin(*FAILURE_REASONS).alias("prev_failed"),
    )
    links = (
        lookup_join(channels, predecessors, "prev_channel_id")
        .withColumn("is_linked", F.expr("(prev_opened_at < opened_at) IS TRUE"))
        .selectExpr(
            "channel_id",
            "if(is_linked, prev_channel_id, channel_id) AS ancestor",
            "bigint(is_linked) AS n_restarts",
            "bigint(is_linked AND prev_failed IS TRUE) AS n_failures",
            "NOT is_linked AS is_done",
        )
    )
    # Use a table: a checkpoint would retain the plan's size estimate, which each iteration squares.
    paths = Table(channels.sparkSession, new_folder(channels.sparkSession, "lineage"))
    paths.commit(paths.stage(links, partition_by="is_done"))
    while pending_parts := [part for part in paths.parts if part.partition == "false"]:
        ancestor_paths = paths.read().selectExpr(
            "channel_id AS ancestor", "struct(*) AS onward"
        )
        extended_paths = paths.read_parts(pending_parts)
        for _ in range(JUMPS_PER_STEP):
            extended_paths = lookup_join(
                extended_paths, ancestor_paths, "ancestor"
            ).selectExpr(
                "channel_id",
                "onward.ancestor",
                "n_restarts + onward.n_restarts AS n_restarts",
                "n_failures + onward.n_failures AS n_failures",
                "onward.is_done",
            )
        paths.commit(paths.stage(extended_paths, partition_by="is_done"), pending_parts)
    return paths.read().drop("is_done").withColumnRenamed("ancestor", "root_channel_id")


def _is_same_host(left_col: str, right_col: str) -> Column:
    """Compare two hostname columns, ignoring case for ASCII letters only."""
    case_mapping = string.ascii_uppercase, string.ascii_lowercase
    return F.translate(left_col, *case_mapping) == F.translate(right_col, *case_mapping)
