"""Maintenance jobs that backfill, repair, merge and compact stored tables."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.binary import body_size
from quayside.functions.clock import received_day
from quayside.operators import maintenance
from quayside.operators.decoding import records
from quayside.operators.duplicates import deduplicate_records
from quayside.operators.lookup import broadcast_if_small
from quayside.plans.catalog import TABLE_SCHEMAS, Catalog, Workspace, union_logs
from quayside.session import materialise
from quayside.sinks.table import Table
from quayside.sources.logs import stream_log
from quayside.sources.settings import QueueSettings
from quayside.streaming.ingest import Destination, ingest, land
from quayside.streaming.replay import Replay
from quayside.streaming.totals import latest_table

logger = logging.getLogger(__name__)

MIN_LANDED_FILES = 64
LANDING_CUTOFFS = (
    datetime(2024, 3, 6, 12, tzinfo=UTC),
    datetime(2024, 3, 8, 12, tzinfo=UTC),
)
EXPIRE_BEFORE = datetime(2024, 3, 7, 12, tzinfo=UTC)


def backfill_versioned_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the typed activity table by day, then rerun the first day to show idempotency."""
    catalog = Catalog(spark, data_dir)
    events = Workspace(spark, "backfill").table("events")
    messages = catalog["activity_messages"]
    decoder = catalog.decoder("activity_messages")
    maintenance.backfill(messages, decoder, events)
    maintenance.backfill(
        messages, decoder, events, maintenance.list_stored_days(events)[:1]
    )
    return events.read().select(
        "seq", "received_day", "queue", "magic", "error", "record.*"
    )


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of deduplicated activity events, with the delivery count of each."""
    decoded = Catalog(spark, data_dir).decoded("activity_messages")
    deduplicated = materialise(
        deduplicate_records(decoded, "event_id"), "unique-events"
    )
    return deduplicated.select(
        "event_id",
        "seq",
        "queue",
        "ts",
        "event_type",
        "user_id",
        "value",
        "n_copies",
        "n_bodies",
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, schema_name: str = "draft_canary"
) -> DataFrame:
    """Ingest activity, add a writer schema, and recover the quarantined messages it can decode."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, "quarantine-replay")
    log_name = "activity_messages"
    destination = Destination.at(spark, workspace.path)
    ingest(
        catalog.stream(log_name),
        catalog.decoder(log_name),
        destination,
        workspace.drain(),
    )
    old_rejects = destination.quarantine.read().selectExpr(
        "seq", "queue", "error AS old_error"
    )

    new_schema = catalog.registry[schema_name]
    writers = catalog.registry.writers("activity") | {
        new_schema.magic: new_schema.definition
    }
    decoder = catalog.decoder(log_name, writers=writers)
    maintenance.replay_quarantine(destination.records, destination.quarantine, decoder)

    remaining_rejects = destination.quarantine.read().selectExpr(
        "seq", "error AS new_error"
    )
    events = destination.read().select(
        "seq", "record.event_id", "record.event_type", "record.value"
    )
    return old_rejects.join(
        remaining_rejects.unionByName(events, allowMissingColumns=True), "seq"
    )


def upsert_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order changes, one day at a time, into a table of each order's latest revision.

    Deleted orders are retained as tombstones, so that an older revision cannot reinsert them.
    """
    workspace = Workspace(spark, "current-orders")
    fields = ["order_id", "revision", "op", "changed_at", "user_id", "total", "lines"]
    decoded = Catalog(spark, data_dir).decoded("order_messages", fields=fields)
    changes = records(decoded.select("*", received_day()), "seq", "received_day")

    increments = workspace.table("increments")
    increments.commit(increments.stage(changes, partition_by="received_day"))
    current_orders = latest_table(
        spark, workspace / "orders", "order_id", "revision", "changed_at"
    )
    current_orders.columns = changes.schema
    for partition in increments.parts:
        current_orders.merge(increments.read_parts([partition]))

    active_orders = current_orders.read().filter("op != 'DELETE'")
    return active_orders.selectExpr(
        "order_id",
        "seq",
        "revision",
        "changed_at",
        "user_id",
        "total",
        "size(lines) AS n_lines",
    )


def compact_landed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land activity as small files, compact them by day, and summarise the compacted log."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, "compaction")
    log = _land_log(
        catalog,
        workspace,
        "activity_messages",
        _rows_per_small_file(catalog["activity_messages"]),
    )
    maintenance.compact_log(log)
    return (
        log.read()
        .groupBy(received_day(), "queue")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("count_if(body IS NULL) AS n_null"),
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
            F.sum(body_size()).alias("n_bytes"),
            F.expr("coalesce(sum(crc32(body)), 0) AS crc_sum"),
        )
    )


def replay_across_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a consumer, compact its log, resume it, and replay the full log with a new consumer."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, "compacted-replay")
    orders = catalog["order_messages"]
    log = workspace.table("log")
    destinations = {
        name: Destination.at(spark, workspace / name) for name in ("follower", "replay")
    }

    def consume(consumer: str, run_no: int) -> None:
        stream = stream_log(spark, log.path).withColumn("run_no", F.lit(run_no))
        decoder = catalog.decoder("order_messages")
        ingest(
            stream,
            decoder,
            destinations[consumer],
            workspace.drain(f"{consumer}/progress"),
        )

    replay = Replay([orders], F.col("received_at"), LANDING_CUTOFFS)
    rows_per_file = _rows_per_small_file(orders)
    for chunk_index in replay:
        land(
            stream_log(spark, replay.paths[0]),
            log.path,
            workspace.drain(),
            rows_per_file,
        )
        if chunk_index == 0:
            consume("follower", run_no=1)
        elif chunk_index == 1:
            for table in (log, destinations["follower"].records):
                maintenance.compact_log(table)
                table.clean_up()
    consume("follower", run_no=2)
    consume("replay", run_no=1)

    columns = ["seq", "queue", "run_no", "error", "record.order_id", "record.revision"]
    ingested = union_logs(
        list(destinations), lambda name: destinations[name].read_all().select(*columns)
    )
    return ingested.withColumnRenamed("log_name", "consumer")


def expire_landed_log(
    spark: SparkSession, data_dir: str, cutoff: datetime = EXPIRE_BEFORE
) -> DataFrame:
    """Expire old messages whose decoded records are stored, and count deleted and retained rows."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, "expiry")
    log_name = "activity_messages"
    queue_configs = broadcast_if_small(catalog["queue_configs"])
    log = _land_log(catalog, workspace, log_name)
    destination = Destination.at(spark, workspace.path)
    destination.store(
        catalog.decoder(log_name)(log.read().join(queue_configs, "queue", "semi"))
    )
    maintenance.compact_log(log)
    maintenance.expire_log(log, destination.records, cutoff)
    log.clean_up()
    _land_log(catalog, workspace, log_name)
    return _summarise_retention(
        [received_day(), "queue"], catalog[log_name], log.read()
    ).selectExpr(
        "received_day",
        "queue",
        "n_before - n_kept AS n_deleted",
        "n_kept",
        "kept_bytes",
        "crc_sum",
    )


def erase_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the data of users in abuse tickets from three landed logs and their record tables."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, "erasure")
    abuse_tickets = catalog["ticket_messages"].filter("queue = 'ticket.abuse'")
    user_ids = records(catalog.decoder("ticket_messages")(abuse_tickets)).select(
        "user_id"
    )
    users_to_erase = materialise(user_ids, "users")

    def erase_from_log(log_name: str) -> DataFrame:
        log = _land_log(catalog, workspace, log_name)
        destination = Destination.at(spark, workspace / log_name)
        destination.store(catalog.decoder(log_name)(log.read()))
        decoder = catalog.decoder(log_name, fields=["user_id"])
        erasure = maintenance.erase(log, destination.records, decoder, users_to_erase)
        logger.info(
            "%s keeps %d messages that could not be checked",
            log_name,
            erasure.n_unchecked,
        )
        record_counts = (
            destination.read().groupBy("queue").agg(F.count("*").alias("n_records"))
        )
        return _summarise_retention(["queue"], catalog[log_name], log.read()).join(
            record_counts, "queue", "left"
        )

    return union_logs(
        ["activity_messages", "order_messages", "ticket_messages"], erase_from_log
    ).selectExpr(
        *("log_name", "queue", "n_before - n_kept AS n_erased"),
        *("coalesce(n_records, 0) AS n_records", "n_kept", "crc_sum"),
    )


def _land_log(
    catalog: Catalog, workspace: Workspace, log_name: str, rows_per_file: int = 0
) -> Table:
    """Incrementally land a log in this workspace, skipping messages that were already landed."""
    land(
        catalog.stream(log_name),
        workspace / f"{log_name}/log",
        workspace.drain(f"{log_name}/progress"),
        rows_per_file,
    )
    return Table(
        workspace.spark, workspace / f"{log_name}/log", TABLE_SCHEMAS[log_name]
    )


def _rows_per_small_file(messages: DataFrame) -> int:
    return min(messages.count() // MIN_LANDED_FILES + 1, QueueSettings.max_count)


def _summarise_retention(
    group_keys: list, original: DataFrame, retained: DataFrame
) -> DataFrame:
    sizes = retained.select(
        *group_keys, body_size().alias("size"), F.crc32("body").alias("crc")
    )
    combined = original.select(*group_keys).unionByName(sizes, allowMissingColumns=True)
    return combined.groupBy(*combined.columns[: len(group_keys)]).agg(
        F.expr("count_if(size IS NULL) AS n_before"),
        F.expr("count(size) AS n_kept"),
        F.expr("coalesce(sum(size), 0) AS kept_bytes"),
        F.expr("coalesce(sum(crc), 0) AS crc_sum"),
    )
