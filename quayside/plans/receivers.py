"""Receiver monitoring jobs covering logs, host failover, outages and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import channels, receiver_logs
from quayside.plans.catalog import Catalog
from quayside.session import checkpointed, materialise


def parse_receiver_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse receiver logs into a typed table, writing unparseable lines to a separate table."""
    lines = checkpointed(
        receiver_logs.classify_lines(Catalog(spark, data_dir)["receiver_logs"])
    )
    materialise(receiver_logs.get_unparsed_lines(lines), "stray-log-lines")
    return materialise(receiver_logs.parse_entries(lines), "log-entries")


def receiver_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store operations, empty polls, rejected messages and failures per queue and day."""
    lines = receiver_logs.classify_lines(Catalog(spark, data_dir)["receiver_logs"])
    return receiver_logs.health_report(lines)


def failover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage and reconnection time for each queue and host."""
    catalog = Catalog(spark, data_dir)
    return channels.failover_report(
        catalog["channels"], catalog["queue_configs"], catalog["activity_messages"]
    )


def consumer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a queue had no connected receiver."""
    return channels.find_consumer_outages(Catalog(spark, data_dir)["channels"])


def restart_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each channel's restart lineage, to detect receivers stuck in a restart loop."""
    return channels.build_restart_lineage(Catalog(spark, data_dir)["channels"])
