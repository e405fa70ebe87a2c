"""Jobs that process decoded streams. Each consumes its entire log and returns its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.binary import body_size
from quayside.operators.blocks import configured_limits
from quayside.operators.decoding import records
from quayside.operators.sketches import frequent_keys
from quayside.plans.catalog import Catalog, Workspace
from quayside.session import overriding, materialise
from quayside.streaming import joins, stateful, totals
from quayside.streaming.replay import Replay, compute_chunk_boundaries
from quayside.streaming.sessions import SessionTable

ACTIVITY = "activity_messages"
ORDERS = "order_messages"

# Users with a 1% share must be reported and those with 0.5% must not. The threshold lies between
# the two, allowing for the sketch undercounting by less than 0.1%.
HOT_USER_MIN_SHARE = 0.0075


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of accepted and rejected messages per queue and 10-second window."""
    workspace = Workspace(spark, "ingest-metrics")
    metrics = totals.summed_table(
        spark, workspace / "metrics", ["queue", "window_start"]
    )
    decoded = Catalog(spark, data_dir).decoded_stream(ACTIVITY, fields=())
    totals.maintain_ingest_metrics(decoded, metrics, workspace.drain())
    return metrics.read()


def stream_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate over sliding one-hour event-time windows, quarantining out-of-range timestamps."""
    workspace = Workspace(spark, "event-windows")
    fields = ["event_id", "ts", "event_type", "value"]
    decoded = Catalog(spark, data_dir).decoded_stream(ACTIVITY, fields=fields)
    events = records(decoded, "seq", "queue", "received_at")
    windows = totals.summed_table(
        spark, workspace / "windows", ["window_start", "event_type"]
    )
    totals.maintain_event_windows(
        events, windows, workspace.table("untimely"), workspace.drain()
    )
    return windows.read()


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running occurrence and message counts per text queue and word."""
    workspace = Workspace(spark, "word-counts")
    texts = Catalog(spark, data_dir).decoded_stream("text_messages")
    counts = totals.summed_table(spark, workspace / "counts", ["queue", "word"])
    totals.merge_stream(totals.word_occurrences(texts), counts, workspace.drain())
    return counts.read()


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sensor readings into a table holding the latest reading per device."""
    workspace = Workspace(spark, "latest-readings")
    fields = ["device_id", "taken_at", "counter", "charge"]
    decoded = Catalog(spark, data_dir).decoded_stream("sensor_messages", fields=fields)
    latest = totals.latest_table(spark, workspace / "latest", "device_id", "taken_at")
    totals.merge_stream(records(decoded, "seq", "queue"), latest, workspace.drain())
    return latest.read().select("device_id", "seq", "queue", *fields[1:])


def approx_hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users with about 1% or more of all events) using a fixed-size sketch."""
    workspace = Workspace(spark, "hot-users")
    events = records(
        Catalog(spark, data_dir).decoded_stream(ACTIVITY, fields=["user_id"])
    )
    counters = totals.counter_table(spark, workspace / "counters")
    totals.merge_stream(
        totals.key_occurrences(events, "user_id"), counters, workspace.drain()
    )
    return frequent_keys(counters.read(), HOT_USER_MIN_SHARE).withColumnRenamed(
        "key", "user_id"
    )


def stream_block_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally group each receiver's stream into blocks, and maintain a block manifest."""
    workspace = Workspace(spark, "block-manifest")
    catalog = Catalog(spark, data_dir)
    size_col = body_size().alias("n_bytes")
    sizes = catalog[ACTIVITY].select(
        "seq", "queue", "channel_id", "received_at", size_col
    )
    replay = _build_ordered_replay(catalog, F.col("seq"), sizes)
    manifest = workspace.table("manifest")
    limits = configured_limits(catalog["queue_configs"])
    job = partial(stateful.keep_block_manifest, replay.streams[0], limits, manifest)
    replay.feed(job, workspace / "progress")
    return stateful.read_block_manifest(manifest, workspace.drain())


def stream_block_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each streamed message with its receiver's block ID and its position in the block."""
    workspace = Workspace(spark, "block-labels")
    catalog = Catalog(spark, data_dir)
    replay = _build_ordered_replay(catalog, F.col("seq"), catalog[ACTIVITY])
    labelled = workspace.table("labelled")
    limits = configured_limits(catalog["queue_configs"])
    job = partial(
        stateful.label_blocks, replay.streams[0], limits, catalog["channels"], labelled
    )
    replay.feed(job, workspace / "progress")
    return labelled.read()[
        "seq", "queue", "channel_id", "block_id", "block_pos", "closed_by"
    ]


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a queue's recent messages fail to decode, and clear it on recovery."""
    workspace = Workspace(spark, "reject-alerts")
    catalog = Catalog(spark, data_dir)
    outcomes = catalog.decoded(ACTIVITY, fields=()).select(
        "seq", "queue", "received_at", "error"
    )
    replay = _build_ordered_replay(catalog, F.col("seq"), outcomes)
    alerts = workspace.table("alerts")
    job = partial(
        stateful.keep_reject_alerts, replay.streams[0], lambda decoded: decoded, alerts
    )
    replay.feed(job, workspace / "progress")
    return alerts.read()


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in a stream, retaining state for only one hour."""
    workspace = Workspace(spark, "unique-event-stream")
    catalog = Catalog(spark, data_dir)
    decoded = catalog.decoded(ACTIVITY, fields=["event_id", "event_type", "value"])
    events = records(decoded, "seq", "queue", "received_at")
    deduplicated = workspace.table("events")
    replay = _build_ordered_replay(catalog, F.unix_micros("received_at"), events)
    job = partial(
        stateful.suppress_repeats, replay.streams[0], "event_id", deduplicated
    )
    replay.feed(job, workspace / "progress")
    return deduplicated.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise user events with a 30-minute inactivity gap, regardless of arrival order."""
    workspace = Workspace(spark, "user-sessions")
    fields = ["user_id", "event_id", "ts", "event_type"]
    events = records(Catalog(spark, data_dir).decoded_stream(ACTIVITY, fields=fields))
    count_conditions = {
        "n_events": F.lit(True),
        "n_purchases": F.expr("event_type <=> 'purchase'"),
    }
    sessions = SessionTable(spark, workspace.path, count_conditions)
    sessions.keep(events, workspace.drain())
    return sessions.read()


def stream_join_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchases to their order creation events when the two arrive within an hour."""
    workspace = Workspace(spark, "purchase-join")
    catalog = Catalog(spark, data_dir)

    def prepare_input(log_name: str, fields: list[str], condition: str) -> DataFrame:
        df = records(catalog.decoded(log_name, fields=fields), "seq", "received_at")
        return materialise(df.filter(f"{condition} AND order_id IS NOT NULL"), log_name)

    join_inputs = [
        prepare_input(
            ACTIVITY,
            ["event_id", "event_type", "value", "order_id"],
            "event_type = 'purchase'",
        ),
        prepare_input(ORDERS, ["order_id", "op", "total"], "op = 'CREATE'"),
    ]
    splits = joins.hot_key_splits(*join_inputs, "order_id", 3600)
    replay = _build_ordered_replay(catalog, F.unix_micros("received_at"), *join_inputs)
    joined = joins.join_within(
        *replay.streams, "order_id", 3600, "1 minute", splits
    ).selectExpr(
        "left.seq AS activity_seq",
        "right.seq AS order_seq",
        "left.event_id",
        "left.value",
        "right.order_id",
        "right.total",
    )
    writer = joined.writeStream.format("parquet").option("path", workspace / "pairs")
    with overriding(spark, joins.join_settings(spark)):
        replay.feed(lambda run: run.start(writer), workspace / "progress")
    return spark.read.schema(joined.schema).parquet(workspace / "pairs")


def _build_ordered_replay(
    catalog: Catalog, order_by: Column, *logs: DataFrame
) -> Replay:
    """Build a chunked replay of the logs, each chunk spanning about one activity log batch."""
    return Replay(
        logs,
        order_by,
        compute_chunk_boundaries(
            catalog[ACTIVITY], order_by, catalog.n_bytes(ACTIVITY)
        ),
    )
