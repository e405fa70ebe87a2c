"""Jobs that analyse traffic volume and timing, for planning receiver capacity and limits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import duplicates, sketches, traffic
from quayside.operators.decoding import records
from quayside.plans.catalog import Catalog
from quayside.session import materialise

FORECAST_DAY = date(2024, 3, 10)


def queue_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each order queue's hourly backlog, to detect lagging receivers."""
    catalog = Catalog(spark, data_dir)
    return duplicates.hourly_backlog(catalog["publishes"], catalog["order_messages"])


def queue_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each queue's ten longest idle gaps, during which partial blocks remain unflushed."""
    return traffic.longest_idle_gaps(Catalog(spark, data_dir)["activity_messages"])


def event_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order events arrive, to help choose a watermark delay."""
    catalog = Catalog(spark, data_dir)
    decoder = catalog.decoder("activity_messages", fields=["ts"])
    return traffic.disorder_report(catalog["activity_messages"], decoder, "ts")


def forecast_queue_traffic(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each queue's hourly traffic for `day` from the preceding days."""
    return traffic.forecast_hourly_traffic(
        Catalog(spark, data_dir)["activity_messages"], day
    )


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily payload sketches per queue, and use them to estimate distinct payload counts."""
    daily_sketches = sketches.daily_payload_sketches(
        Catalog(spark, data_dir)["activity_messages"]
    )
    return sketches.distinct_payloads(materialise(daily_sketches, "payload-sketches"))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from event time to delivery per queue."""
    decoded = Catalog(spark, data_dir).decoded("activity_messages", fields=["ts"])
    return sketches.lag_quantiles(records(decoded, "queue", "received_at"), "ts")
