"""Audit deliveries against the broker's acknowledgement trace.

Acks are cumulative: each covers every delivery on its channel up to its tag. A range join would
pair each delivery with all later acks. Instead, deliveries and acks are unioned and ordered by tag
per channel, and a reverse running minimum propagates each ack to the deliveries it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.binary import body_key, body_size
from quayside.functions.clock import limit_in_micros, micros_between, received_day
from quayside.operators.blocks import LIMIT_COLUMNS, describe_blocks
from quayside.operators.decoding import rejected
from quayside.operators.lookup import lookup_join, with_settings
from quayside.operators.ordered import slice_by_time, slice_by_width
from quayside.session import materialise

DELIVERY_KEY = ["channel_id", "delivery_tag"]
MAX_DELIVERY_TAG = 2**63 - 1

# Two predictors are treated as collinear when 1 - r^2 does not exceed this value.
COLLINEARITY_TOLERANCE = 1e-12


def ack_coverage(deliveries: DataFrame, acks: DataFrame) -> DataFrame:
    """Add each delivery's earliest covering ack and wait time, breaking ties by lowest tag.

    `ack_tag`, `acked_at` and `wait_us` are null for unacknowledged deliveries.
    """
    ack = F.struct("acked_at", F.col("delivery_tag").alias("ack_tag"))
    with_acks = _with_min_covering_ack(deliveries, _deduplicate_acks(acks), ack)
    wait_us = micros_between("received_at", "least.acked_at").alias("wait_us")
    return with_acks.select(
        *deliveries.columns, "least.ack_tag", "least.acked_at", wait_us
    )


def overdue_acks(
    deliveries: DataFrame, acks: DataFrame, configs: DataFrame
) -> DataFrame:
    """Count deliveries never acked or acked after the queue's age limit, per queue and day."""
    wait_times = _with_min_covering_ack(
        deliveries, _deduplicate_acks(acks), F.col("acked_at")
    ).select(
        "queue", received_day(), micros_between("received_at", "least").alias("wait_us")
    )
    return (
        with_settings(wait_times, configs, "max_age_ms")
        .groupBy("queue", "received_day")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("count_if(wait_us IS NULL) AS n_never_acked"),
            F.count_if(F.col("wait_us") > limit_in_micros("max_age_ms")).alias(
                "n_overdue"
            ),
            F.expr("max(wait_us) AS max_wait_us"),
        )
    )


def peak_unacked(
    deliveries: DataFrame, acks: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return the peak number of in-flight messages and bytes per queue.

    Closing a channel releases all its deliveries, so it is treated as an ack of MAX_DELIVERY_TAG.
    """
    close_events = channels.filter("closed_at IS NOT NULL").selectExpr(
        "channel_id", f"{MAX_DELIVERY_TAG}L AS delivery_tag", "closed_at AS acked_at"
    )
    delivery_sizes = deliveries.select(
        *DELIVERY_KEY, "queue", "received_at", body_size().alias("n_bytes")
    )
    events_sql = """CASE WHEN least IS NULL THEN array((received_at AS at, 1 AS sign))
                    WHEN least <= received_at THEN array((received_at AS at, 0 AS sign))
                    ELSE array((received_at AS at, 1 AS sign), (least AS at, -1 AS sign)) END"""
    deltas = (
        _with_min_covering_ack(
            delivery_sizes,
            _deduplicate_acks(acks).unionByName(close_events),
            F.col("acked_at"),
        )
        .selectExpr("queue", "n_bytes", f"inline({events_sql})")
        .groupBy("queue", F.unix_micros("at").alias("instant"))
        .agg(F.expr("sum(sign) AS messages"), F.expr("sum(sign * n_bytes) AS bytes"))
    )
    # Compute local peaks per time slice, then offset them by the running total of earlier slices.
    time_slices = slice_by_time(deltas, ["queue"], "instant")
    slice_window = Window.partitionBy(*time_slices.groups).orderBy("instant")
    queue_window = Window.partitionBy("queue").orderBy(*time_slices.groups)
    metrics = ["messages", "bytes"]
    return (
        time_slices.rows.withColumns(
            {f"held_{name}": F.sum(name).over(slice_window) for name in metrics}
        )
        .groupBy(*time_slices.groups)
        .agg(
            F.expr("max((held_messages AS n, -instant AS before)) AS peak"),
            F.expr("max(held_bytes) AS peak_bytes"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .withColumns(
            {
                f"earlier_{name}": F.sum(name).over(queue_window) - F.col(name)
                for name in metrics
            }
        )
        .groupBy("queue")
        .agg(
            F.expr(
                "max((earlier_messages + peak.n AS n, peak.before AS before)) AS peak"
            ),
            F.expr("max(earlier_bytes + peak_bytes) AS peak_bytes"),
        )
        .selectExpr(
            "queue",
            "peak.n AS peak_messages",
            "if(peak.n > 0, timestamp_micros(-peak.before), null) AS peak_at",
            "peak_bytes",
        )
    )


def ack_rule_audit(
    deliveries: DataFrame, acks: DataFrame, channels: DataFrame, configs: DataFrame
) -> DataFrame:
    """Reconcile the ack trace with the acks expected from each channel's settings,
    and report each mismatched tag as `missing` or `unexpected`."""
    channel_starts = channels.selectExpr(
        "channel_id", "queue", "unix_micros(opened_at) AS anchor"
    )
    rules = with_settings(
        channel_starts, configs, *LIMIT_COLUMNS, "acknowledge"
    ).filter("acknowledge")
    blocks = describe_blocks(
        deliveries,
        lambda df: df.join(rules, "channel_id", "left"),
        keys=["channel_id"],
        order="delivery_tag",
    )
    expected_acks = blocks.filter("closed_by IS NOT NULL").withColumnRenamed(
        "last", "delivery_tag"
    )
    mismatches = (
        expected_acks.selectExpr(*DELIVERY_KEY, "true AS is_due")
        .unionByName(acks.selectExpr(*DELIVERY_KEY, "false AS is_due"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.expr("bool_or(is_due) AS is_due"),
            F.expr("bool_or(NOT is_due) AS is_sent"),
        )
        .filter("is_due != is_sent")
    )
    channel_queues = channels.select("channel_id", "queue")
    return lookup_join(
        mismatches, channel_queues, "channel_id", how="inner"
    ).selectExpr(
        *DELIVERY_KEY, "queue", "if(is_due, 'missing', 'unexpected') AS finding"
    )


def unacked_at_close(
    deliveries: DataFrame, acks: DataFrame, channels: DataFrame
) -> DataFrame:
    """Count each closed channel's unacked messages and those redelivered on another channel.

    Duplicate bodies are not matched one-to-one. A body's two latest redeliveries on distinct
    channels are enough to check for redelivery after any channel closed.
    """
    closed_channels = (
        channels.filter("closed_at IS NOT NULL")
        .selectExpr("channel_id", "queue AS channel_queue", "closed_at", "close_reason")
        .join(_get_last_acks(acks), "channel_id", "left")
    )
    keyed_deliveries = deliveries.select(
        *DELIVERY_KEY, "queue", body_key().alias("body_key")
    )
    tag_slices = slice_by_width(keyed_deliveries, ["channel_id"], "delivery_tag")
    closed_slices = (
        tag_slices.rows.select(*tag_slices.groups)
        .distinct()
        .join(closed_channels, "channel_id")
    )
    unacked = (
        tag_slices.rows.join(closed_slices, tag_slices.groups)
        .filter("last_ack IS NULL OR delivery_tag > last_ack")
        .groupBy(*closed_channels.columns, "queue", "body_key")
        .count()
    )
    recency_window = Window.partitionBy("queue", "body_key").orderBy(
        F.desc("at"), "channel_id"
    )
    redeliveries = (
        deliveries.filter("redelivered")
        .groupBy("queue", body_key().alias("body_key"), "channel_id")
        .agg(F.max("received_at").alias("at"))
        .withColumn("place", F.row_number().over(recency_window))
        .filter("place <= 2")
        .groupBy("queue", "body_key")
        .agg(
            F.expr("max(channel_id) FILTER (WHERE place = 1) AS latest_channel"),
            F.expr("max(at) AS latest_at"),
            F.expr("max(at) FILTER (WHERE place = 2) AS second_at"),
        )
    )
    is_redelivered = (
        "if(latest_channel = channel_id, second_at, latest_at) >= closed_at"
    )
    return (
        lookup_join(unacked, redeliveries, "queue", "body_key")
        .groupBy("channel_id", F.col("channel_queue").alias("queue"), "close_reason")
        .agg(
            F.expr("sum(count) AS n_unacked"),
            F.expr(f"sum(if({is_redelivered}, count, 0)) AS n_returned"),
        )
        .withColumn("n_missing", F.expr("n_unacked - n_returned"))
    )


def count_acknowledged_rejects(decoded: DataFrame, acks: DataFrame) -> DataFrame:
    """Count rejected deliveries and how many of them were acked, per queue and error.

    Blocks are acked as a whole, so acked rejects leave the broker and exist only in quarantine.
    """
    is_acked = F.expr("delivery_tag <= last_ack")
    rejects = rejected(decoded).select(
        *DELIVERY_KEY, "queue", "error", body_size().alias("n_bytes")
    )
    return (
        lookup_join(rejects, _get_last_acks(acks), "channel_id")
        .groupBy("queue", "error")
        .agg(
            F.count("*").alias("n_rejected"),
            F.count_if(is_acked).alias("n_acked"),
            F.sum(F.when(is_acked, F.col("n_bytes")).otherwise(0)).alias("acked_bytes"),
        )
    )


def delivery_tag_gaps(deliveries: DataFrame, acks: DataFrame) -> DataFrame:
    """Find ranges of delivery tags missing from the log, and count the acked tags in each."""
    logged_tags = deliveries.select(*DELIVERY_KEY).filter("delivery_tag >= 1")
    last_acks = _get_last_acks(acks.filter("delivery_tag >= 1"))
    tag_slices = slice_by_width(logged_tags, ["channel_id"], "delivery_tag")
    inner_ranges = tag_slices.running(
        inclusive=False, previous=(F.max, "delivery_tag")
    ).rows.selectExpr(
        "channel_id",
        "coalesce(previous, 0) AS previous",
        "delivery_tag - 1 AS last_tag",
    )
    last_logged = logged_tags.groupBy("channel_id").agg(
        F.max("delivery_tag").alias("previous")
    )
    trailing_ranges = last_acks.join(last_logged, "channel_id", "left").selectExpr(
        "channel_id", "coalesce(previous, 0) AS previous", "last_ack AS last_tag"
    )
    gaps = inner_ranges.unionByName(trailing_ranges).filter("last_tag > previous")
    return lookup_join(gaps, last_acks, "channel_id").selectExpr(
        "channel_id",
        "previous + 1 AS first_tag",
        "last_tag",
        "last_tag - previous AS n_missing",
        "greatest(least(last_tag, coalesce(last_ack, 0)) - previous, 0) AS n_acked",
    )


def infer_acknowledged_blocks(deliveries: DataFrame, acks: DataFrame) -> DataFrame:
    """Infer blocks from the ack trace, with their size and latency from last message to ack.

    An ack superseded by a higher tag does not close a block. Blocks whose last message is missing
    from the log are excluded, since their latency is unknown.
    """
    effective_acks = (
        slice_by_width(_deduplicate_acks(acks), ["channel_id"], "delivery_tag")
        .running(descending=True, inclusive=False, overtaken_at=(F.min, "acked_at"))
        .rows.filter("overtaken_at IS NULL OR overtaken_at > acked_at")
    )
    effective_acks = materialise(
        effective_acks.select(*DELIVERY_KEY, "acked_at"), "effective-acks"
    )
    delivery_sizes = deliveries.select(
        *DELIVERY_KEY, "received_at", body_size().alias("n_bytes")
    )
    latency_ms = micros_between("received_at", "least.acked_at") / 1000
    return (
        _with_min_covering_ack(
            delivery_sizes, effective_acks, F.struct("delivery_tag", "acked_at")
        )
        .groupBy("channel_id", F.col("least.delivery_tag").alias("ack_tag"))
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("sum(n_bytes) AS n_bytes"),
            F.max(
                F.when(F.expr("delivery_tag = least.delivery_tag"), latency_ms)
            ).alias("ms"),
        )
        .filter("ms IS NOT NULL")
    )


def fit_ack_latency(blocks: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ack latency on message count and kilobytes.

    Coefficients are null if the fit is not unique. With two predictors the normal equations have
    a closed-form solution, so a single aggregation is enough.
    """
    moments = blocks.selectExpr(
        "count(*) AS n_blocks",
        "avg(n_messages) AS m",
        "avg(n_bytes) AS b",
        "avg(ms) AS y",
        "var_pop(n_messages) AS mm",
        "var_pop(n_bytes) AS bb",
        "var_pop(ms) AS yy",
        "covar_pop(n_messages, n_bytes) AS mb",
        "covar_pop(n_messages, ms) AS ym",
        "covar_pop(n_bytes, ms) AS yb",
    )
    determinant = f"if(mm * bb - mb * mb > {COLLINEARITY_TOLERANCE} * mm * bb, mm * bb - mb * mb, null)"
    return moments.selectExpr(
        "*",
        f"(ym * bb - yb * mb) / {determinant} AS per_message",
        f"(yb * mm - ym * mb) / {determinant} AS per_byte",
    ).selectExpr(
        "n_blocks",
        "y - per_message * m - per_byte * b AS base_ms",
        "per_message AS ms_per_message",
        "per_byte * 1000 AS ms_per_kb",
        "sqrt(abs(yy - per_message * ym - per_byte * yb)) AS rmse_ms",
    )


def _deduplicate_acks(acks: DataFrame) -> DataFrame:
    return acks.groupBy(*DELIVERY_KEY).agg(F.min("acked_at").alias("acked_at"))


def _get_last_acks(acks: DataFrame) -> DataFrame:
    return acks.groupBy("channel_id").agg(F.max("delivery_tag").alias("last_ack"))


def _with_min_covering_ack(
    deliveries: DataFrame, acks: DataFrame, value: Column
) -> DataFrame:
    """Add `least`: the minimum of `value` over the acks that cover each delivery."""
    ack_values = acks.select(*DELIVERY_KEY, value.alias("ack"))
    events = deliveries.unionByName(ack_values, allowMissingColumns=True)
    tag_slices = slice_by_width(events, ["channel_id"], "delivery_tag")
    return tag_slices.running(descending=True, least=(F.min, "ack")).rows.filter(
        "ack IS NULL"
    )
