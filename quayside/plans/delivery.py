"""Jobs that audit message delivery: block storage, acknowledgements and message loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import acks, blocks, duplicates
from quayside.plans.catalog import Catalog


def assign_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to a block based on its queue's count and age limits."""
    tables = Catalog(spark, data_dir)
    limits = blocks.configured_limits(tables["queue_configs"])
    return blocks.assign_blocks(tables["activity_messages"], limits)


def compare_block_limits(
    spark: SparkSession,
    data_dir: str,
    max_counts: Sequence[int] = (10, 100, 12_500),
    max_ages_ms: Sequence[int] = (10_000, 1_800_000),
) -> DataFrame:
    """Simulate block limits on recorded traffic to compare write frequency and buffer size."""
    deliveries = Catalog(spark, data_dir)["activity_messages"]
    return blocks.compare_limits(deliveries, max_counts, max_ages_ms)


def ack_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first cumulative ack covering each delivery, and the ack latency."""
    tables = Catalog(spark, data_dir)
    coverage = acks.ack_coverage(tables["activity_messages"], tables["acks"])
    return coverage.select(
        "seq", "channel_id", "delivery_tag", "ack_tag", "acked_at", "wait_us"
    )


def ack_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the broker's recorded acks with those expected from each receiver's settings."""
    tables = Catalog(spark, data_dir)
    return acks.ack_rule_audit(
        tables["activity_messages"],
        tables["acks"],
        tables["channels"],
        tables["queue_configs"],
    )


def unacked_at_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that messages still unacknowledged when their channel closed were redelivered."""
    tables = Catalog(spark, data_dir)
    return acks.unacked_at_close(
        tables["activity_messages"], tables["acks"], tables["channels"]
    )


def peak_unacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each queue's peak of unacknowledged messages and bytes, to size memory and prefetch."""
    tables = Catalog(spark, data_dir)
    return acks.peak_unacked(
        tables["activity_messages"], tables["acks"], tables["channels"]
    )


def overdue_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where messages were acknowledged after the age limit or never acknowledged."""
    tables = Catalog(spark, data_dir)
    return acks.overdue_acks(
        tables["activity_messages"], tables["acks"], tables["queue_configs"]
    )


def delivery_tag_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries missing from the log; any that were acknowledged are permanently lost."""
    tables = Catalog(spark, data_dir)
    return acks.delivery_tag_gaps(tables["activity_messages"], tables["acks"])


def acknowledged_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undecodable messages that were acknowledged and therefore exist only in quarantine."""
    tables = Catalog(spark, data_dir)
    decoded = tables.decoded("activity_messages", fields=())
    return acks.count_acknowledged_rejects(decoded, tables["acks"])


def learn_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of block store-and-ack latency against message count and size in bytes."""
    tables = Catalog(spark, data_dir)
    acked_blocks = acks.infer_acknowledged_blocks(
        tables["activity_messages"], tables["acks"]
    )
    return acks.fit_ack_latency(acked_blocks)


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries per queue and day, and the accuracy of the broker's redelivered flag."""
    return duplicates.redelivery_report(Catalog(spark, data_dir)["activity_messages"])


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published and ingested messages to find lost, duplicated and corrupted orders."""
    tables = Catalog(spark, data_dir)
    return duplicates.reconcile_publishes(tables["publishes"], tables["order_messages"])
