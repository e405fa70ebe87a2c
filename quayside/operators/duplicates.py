"""Remove and count duplicates from at-least-once delivery, and reconcile messages with publishes.

Duplicates are only counted and reduced, with partial aggregation before the shuffle, so even a
body that makes up a third of the log causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.binary import body_key, body_size
from quayside.functions.clock import received_day, utc_hour
from quayside.operators.lookup import lookup_join


def deduplicate_records(decoded: DataFrame, key: str) -> DataFrame:
    """Deduplicate on the record field `key`, keeping the record with the lowest seq.

    `n_copies` counts the records per key and `n_bodies` counts their distinct bodies. `n_bodies`
    exceeds 1 when a key was reused for different content.
    """
    per_body = (
        decoded.filter("error IS NULL")
        .groupBy(F.col("record")[key].alias("key"), body_key())
        .agg(
            F.expr("min_by((seq, queue, record), seq) AS first"),
            F.expr("count(*) AS n"),
        )
    )
    return (
        per_body.groupBy("key")
        .agg(
            F.expr("min_by(first, first.seq) AS first"),
            F.expr("sum(n) AS n_copies"),
            F.expr("count(*) AS n_bodies"),
        )
        .select("first.seq", "first.queue", "first.record.*", "n_copies", "n_bodies")
    )


def redelivery_report(deliveries: DataFrame) -> DataFrame:
    """Count duplicate bodies and broker-flagged redeliveries per queue and day.

    To avoid a join, duplicates are counted as non-empty messages minus first occurrences.
    """
    messages = deliveries.select(
        "seq",
        "queue",
        "redelivered",
        "body",
        received_day(),
        body_size().alias("n_bytes"),
    )
    first_occurrences = (
        messages.filter("n_bytes > 0")
        .groupBy("queue", body_key(), "n_bytes")
        .agg(
            *(
                F.min_by(name, "seq").alias(name)
                for name in ("received_day", "redelivered")
            )
        )
    )
    columns = ["queue", "received_day", "redelivered", "n_bytes"]
    return (
        messages.selectExpr(*columns, "1 AS message", "int(n_bytes > 0) AS repeat")
        .unionByName(
            first_occurrences.selectExpr(*columns, "0 AS message", "-1 AS repeat")
        )
        .groupBy("queue", "received_day")
        .agg(
            F.expr("sum(message) AS n_messages"),
            F.expr("sum(repeat) AS n_repeats"),
            F.expr("sum(repeat * n_bytes) AS repeat_bytes"),
            F.expr("sum(if(redelivered, message, 0)) AS n_flagged"),
            F.expr("sum(if(redelivered, 0, repeat)) AS n_unflagged_repeats"),
        )
    )


def reconcile_publishes(publishes: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare published and received counts per queue and body MD5 digest."""
    status_expr = """CASE WHEN n_received = 0 THEN 'missing'
                     WHEN n_published = 0 THEN 'unexpected'
                     WHEN n_received > n_published THEN 'duplicated'
                     WHEN n_received < n_published THEN 'short'
                     ELSE 'ok' END"""
    return (
        _distinct_publishes(publishes)
        .unionByName(_landed_digests(messages), allowMissingColumns=True)
        .groupBy("queue", "body_md5")
        .agg(
            F.expr("count(publish_id) AS n_published"),
            F.expr("count(received_at) AS n_received"),
        )
        .withColumn("status", F.expr(status_expr))
    )


def hourly_backlog(publishes: DataFrame, messages: DataFrame) -> DataFrame:
    """Report published and consumed counts and the end-of-hour backlog per queue and hour.

    A publish counts as consumed when its body is first received, but never before its publish time.
    """
    first_arrivals = (
        _landed_digests(messages)
        .groupBy("queue", "body_md5")
        .agg(F.min("received_at").alias("at"))
    )
    events_expr = (
        "stack(2, published_at, 1, if(at < published_at, published_at, at), 0)"
    )
    hourly_window = Window.partitionBy("queue").orderBy("hour_start")
    return (
        lookup_join(_distinct_publishes(publishes), first_arrivals, "queue", "body_md5")
        .selectExpr("queue", f"{events_expr} AS (moved_at, published)")
        .filter("moved_at IS NOT NULL")
        .groupBy("queue", utc_hour("moved_at").alias("hour_start"))
        .agg(
            F.expr("sum(published) AS n_published"),
            F.expr("sum(1 - published) AS n_taken"),
        )
        .withColumn(
            "backlog", F.sum(F.expr("n_published - n_taken")).over(hourly_window)
        )
    )


def _distinct_publishes(publishes: DataFrame) -> DataFrame:
    with_digest = publishes.filter("body_md5 IS NOT NULL")
    columns = ["publish_id", "queue", "published_at", "lower(body_md5) AS body_md5"]
    return with_digest.selectExpr(*columns).distinct()


def _landed_digests(messages: DataFrame) -> DataFrame:
    with_body = messages.filter("body IS NOT NULL")
    return with_body.selectExpr("queue", "received_at", "md5(body) AS body_md5")
