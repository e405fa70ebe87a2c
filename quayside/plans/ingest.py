"""Streaming ingestion jobs that write a message log to durable tables and return the result."""

from __future__ import annotations

import hmac
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quayside.functions.binary import body_size
from quayside.functions.documents import read_document
from quayside.operators.decoding import accepted, decode_with_factory, parse_with
from quayside.plans.catalog import (
    LOGS,
    DEFAULT_LOG_SETTINGS,
    TICKET_SCHEMA,
    Catalog,
    Workspace,
    union_logs,
    decode_tickets,
)
from quayside.session import create_small_df
from quayside.sinks.table import Table
from quayside.sources.file_queue import Receipts
from quayside.sources.logs import (
    DELIVERY_LOG_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    read_log,
    stream_log,
)
from quayside.sources.registry import SchemaRegistry
from quayside.sources.settings import QueueSettings, load_settings
from quayside.streaming.archive import archive_records, read_archive
from quayside.streaming.configured import ConfiguredIngest, ingest_queues
from quayside.streaming.ingest import Destination, consume, ingest, land, land_in_blocks
from quayside.streaming.replay import Replay, compute_chunk_boundaries

UPGRADE_AT = FIXED_AT = datetime(2024, 3, 8, tzinfo=UTC)

# An example key, for the sample tables only.
TOKEN_KEY = b"plaivo-skunrt"
PSEUDONYMISED_TICKET_SCHEMA = StructType(
    [field for field in TICKET_SCHEMA if field.name != "user_id"]
).add("user_token", StringType())


def ingest_raw_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land activity messages as raw bytes, so they can be reprocessed with any decoder."""
    workspace = Workspace(spark, "raw-ingest")
    land(
        Catalog(spark, data_dir).stream("activity_messages"),
        workspace / "log",
        workspace.drain(),
    )
    landed = read_log(spark, workspace / "log", DELIVERY_LOG_SCHEMA)
    return landed.withColumn("body_hex", F.hex("body")).drop("body")


def ingest_text_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest text messages as strings, decoding each with its queue's charset."""
    ingested = _ingest_log(spark, data_dir, "text_messages")
    return ingested.selectExpr("seq", "queue", "received_at", "record AS value")


def ingest_avro_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest unframed Avro orders into a typed, nested table."""
    return _ingest_log(spark, data_dir, "order_messages").selectExpr(
        "seq",
        "queue",
        "record.order_id",
        "record.revision",
        "record.op",
        "record.changed_at",
        "record.user_id",
        "record.total",
        "record.due_on",
        "record.gift",
        "record.ship_to.*",
        "record.voucher.member0 AS voucher_number",
        "record.voucher.member1 AS voucher_text",
        "size(record.lines) AS n_lines",
        "size(record.attrs) AS n_attrs",
    )


def ingest_framed_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sensor readings, rejecting those that do not start with their queue's magic byte."""
    return _ingest_log(spark, data_dir, "sensor_messages").selectExpr(
        "seq",
        "queue",
        "record.device_id",
        "record.taken_at",
        "record.wall_clock",
        "hex(record.serial) AS serial_hex",
        "record.counter",
        "record.charge",
        "size(record.samples) AS n_samples",
        "hex(record.extra) AS extra_hex",
    )


def ingest_versioned_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest activity events of all schema versions into one table with the latest schema."""
    ingested = _ingest_log(spark, data_dir, "activity_messages")
    return ingested.select("seq", "queue", "magic", "record.*")


def ingest_custom_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tickets using a Python decoder for optionally compressed JSON."""
    return _ingest_log(spark, data_dir, "ticket_messages").select(
        "seq", "queue", "record.*"
    )


def ingest_configured_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the queue settings, ingest each valid queue with its decoder, and count the rows."""
    workspace = Workspace(spark, "configured-ingest")
    catalog = Catalog(spark, data_dir)
    job = ingest_queues(
        spark,
        logs={log_name: catalog.path(log_name) for log_name in LOGS},
        settings_path=catalog.path("queue_configs"),
        schemas_path=catalog.path("avro_schemas"),
        output=workspace / "tables",
        run=workspace.drain(),
        decoders={"custom": decode_tickets},
    )
    return job.report()


def ingest_after_settings_fix(
    spark: SparkSession, data_dir: str, fixed_at: datetime = FIXED_AT
) -> DataFrame:
    """Ingest the valid queues, then fix the misconfigured ones and ingest their backlog."""
    workspace = Workspace(spark, "settings-fix")
    catalog = Catalog(spark, data_dir)
    replay = Replay(
        [catalog[log_name] for log_name in LOGS], F.col("received_at"), [fixed_at]
    )
    create_job = partial(
        ConfiguredIngest,
        spark,
        dict(zip(LOGS, replay.paths)),
        registry=catalog.registry,
        output=workspace / "tables",
        decoders={"custom": decode_tickets},
    )
    settings = {
        config.queue: config for config in load_settings(catalog["queue_configs"])
    }
    initial_job = create_job(list(settings.values()))
    defaults = {
        k: getattr(QueueSettings, k)
        for k in ("hostname", "port", "max_count", "max_age_ms")
    }
    for queue, log_name in catalog.first_logs(LOGS).items():
        if queue not in settings or initial_job.problems[queue]:
            invalid_config = settings.get(queue, QueueSettings(queue))
            settings[queue] = replace(
                invalid_config, **defaults, **DEFAULT_LOG_SETTINGS[log_name]
            )

    jobs = [initial_job, create_job(list(settings.values()))]
    run_outcomes = []
    for chunk_index in replay:
        jobs[chunk_index].start(workspace.drain())
        new_outcomes = jobs[chunk_index].outcomes(since_start=True)
        run_outcomes.append(
            new_outcomes.withColumn("is_early", F.lit(chunk_index == 0))
        )

    # Emit a message under run 1 once per row that run wrote for its seq, or under run 2 if none.
    n_early_expr = (
        "count(if(is_early, seq, null)) OVER (PARTITION BY log_name, seq) AS n_early"
    )
    run_no_expr = (
        "explode(if(n_early > 0, array_repeat(1, int(n_early)), array(2))) AS run_no"
    )
    combined = reduce(DataFrame.union, run_outcomes).selectExpr("*", n_early_expr)
    return combined.selectExpr("log_name", "seq", "queue", run_no_expr, "error")


def ingest_named_decoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tickets, notes and log entries in one job, selecting a named decoder per queue."""
    workspace = Workspace(spark, "named-decoders")
    catalog = Catalog(spark, data_dir)
    log_names = ["text_messages", "ticket_messages"]
    decode_text = catalog.decoder("text_messages")
    decoders = {
        "ticket": decode_tickets,
        "note": lambda messages: parse_with(decode_text(messages), _parse_note),
        "entry": lambda messages: parse_with(decode_text(messages), _parse_entry),
    }
    settings = [
        QueueSettings(queue, decoder=_get_decoder_name(queue))
        for queue in catalog.first_logs(log_names)
    ]
    paths = {log_name: catalog.path(log_name) for log_name in log_names}
    job = ConfiguredIngest(
        spark, paths, settings, SchemaRegistry([]), workspace / "tables", decoders
    )
    job.start(workspace.drain())

    decoder_rows = [(config.queue, config.decoder) for config in settings]
    decoder_lookup = create_small_df(
        spark, decoder_rows, "queue string, decoder string"
    )
    rejects = job.quarantine.read().selectExpr(
        *("log_name", "seq", "queue", "error", "bigint(null) AS ticket_id"),
        *(f"string(null) AS {name}" for name in ("subject", "level", "message")),
        "CAST(null AS array<string>) AS lines",
    )
    record_dfs = [table.read() for table in job.records.values() if table.parts]
    flattened_dfs = [
        df.select("log_name", "seq", "queue", "record.*") for df in record_dfs
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), flattened_dfs, rejects
    )
    return combined.join(F.broadcast(decoder_lookup), "queue").selectExpr(
        *("log_name", "seq", "queue", "decoder", "error"),
        *("ticket_id", "subject", "level", "message", "array_size(lines) AS n_lines"),
    )


def ingest_with_decoder_factory(
    spark: SparkSession, data_dir: str, key: bytes = TOKEN_KEY
) -> DataFrame:
    """Ingest tickets using a decoder that is built per task and pseudonymises user IDs."""
    workspace = Workspace(spark, "decoder-factory")
    destination = Destination.at(spark, workspace.path)
    decoder = partial(
        decode_with_factory,
        factory=_make_pseudonymising_decoder,
        record_type=PSEUDONYMISED_TICKET_SCHEMA,
        key=key,
    )
    ingest(
        Catalog(spark, data_dir).stream("ticket_messages"),
        decoder,
        destination,
        workspace.drain(),
    )
    return destination.read_all()[
        "seq", "queue", "error", "record.ticket_id", "record.user_token"
    ]


def ingest_from_stored_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land activity in bounded blocks, and decode them incrementally in a second streaming job."""
    workspace = Workspace(spark, "stored-blocks")
    catalog = Catalog(spark, data_dir)
    messages = catalog["activity_messages"]
    blocks = workspace.table("blocks")
    boundaries = compute_chunk_boundaries(
        messages, F.col("seq"), catalog.n_bytes("activity_messages")
    )
    replay = Replay([messages], F.col("seq"), boundaries[len(boundaries) // 2 :][:1])
    destination = Destination.at(spark, workspace.path)
    for _ in replay:
        land_in_blocks(
            stream_log(spark, replay.paths[0]), blocks, workspace.drain("intake")
        )
        stream = stream_log(
            spark, blocks.path, f"{MESSAGE_LOG_SCHEMA}, block_id string"
        )
        decoder = catalog.decoder("activity_messages")
        ingest(
            stream,
            decoder,
            destination,
            workspace.drain("decoding"),
            batch_column="batch_no",
        )
    fields = ["record.event_id", "record.event_type", "record.value"]
    return destination.read_all().select(
        "seq", "queue", "error", *fields, "block_id", "batch_no"
    )


def archive_avro_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events, orders and readings as Avro files partitioned by day, and read them back."""
    workspace = Workspace(spark, "avro-archive")
    catalog = Catalog(spark, data_dir)
    # Expressions for each record's ID, timestamp, item count, event type and total.
    exprs_by_log = {
        "activity_messages": ["event_id", "ts", "null", "event_type", "null"],
        "order_messages": ["order_id", "changed_at", "size(lines)", "null", "total"],
        "sensor_messages": ["device_id", "taken_at", "size(samples)", "null", "null"],
    }

    def archive_log(log_name: str) -> DataFrame:
        decoded = catalog.decoded_stream(log_name)
        path = workspace / f"archive/{log_name}"
        archive_records(
            decoded,
            path,
            workspace.table(f"quarantine/{log_name}"),
            workspace.drain(log_name),
        )
        archived = read_archive(spark, path, accepted(decoded).schema).select(
            "*", "record.*"
        )
        aliases = ["record_id", "record_at", "n_items", "event_type", "total"]
        columns = (
            f"{expr} AS {alias}" for expr, alias in zip(exprs_by_log[log_name], aliases)
        )
        return archived.selectExpr("seq", "queue", "received_day", *columns)

    return union_logs(list(exprs_by_log), archive_log)


def bounded_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a backlog in size-limited blocks, and return each message's block ID."""
    workspace = Workspace(spark, "bounded-intake")
    log = workspace.table("log")
    land_in_blocks(
        Catalog(spark, data_dir).stream("activity_messages"), log, workspace.drain()
    )
    return log.read().selectExpr("seq", "queue", "length(body) AS n_bytes", "block_id")


def read_without_ack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate on a copy of the text queues that messages remain until acknowledged.

    Four new consumers read in sequence. The first two do not acknowledge the messages, the third
    does, and the fourth receives none.
    """
    workspace = Workspace(spark, "peek")
    messages = Catalog(spark, data_dir)["text_messages"]
    messages.write.parquet(workspace / "queues")
    stream = stream_log(spark, workspace / "queues")
    receipts = Receipts(spark, workspace / "receipts")

    reads = []
    for read_no, acknowledge in enumerate([False, False, True, True], start=1):
        delivered = workspace.table(f"read-{read_no}")
        consume(
            stream,
            receipts,
            delivered,
            workspace.drain(f"progress-{read_no}"),
            acknowledge,
        )
        reads.append(delivered.read().withColumn("read_no", F.lit(read_no)))

    queues = messages.select("queue").distinct()
    queue_read_pairs = queues.selectExpr(
        "queue", f"explode(sequence(1, {len(reads)})) AS read_no"
    )
    return (
        reduce(DataFrame.unionByName, reads)
        .unionByName(queue_read_pairs, allowMissingColumns=True)
        .groupBy("read_no", "queue")
        .agg(F.count("seq").alias("n_messages"), F.sum(body_size()).alias("n_bytes"))
    )


def ingest_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: stop an order ingest, inject a failure between its two writes, and resume.

    The result contains every message exactly once, stored or rejected, as in an uninterrupted run.
    """
    workspace = Workspace(spark, "recovery-drill")
    catalog = Catalog(spark, data_dir)
    orders = catalog["order_messages"]
    decoder = catalog.decoder("order_messages")
    boundaries = compute_chunk_boundaries(
        orders, F.col("seq"), catalog.n_bytes("order_messages")
    )
    replay = Replay([orders], F.col("seq"), boundaries)
    (stream,), destination = replay.streams, Destination.at(spark, workspace.path)
    failing_destination = Destination(
        _OfflineTable(spark, workspace / "records"), destination.quarantine
    )

    for chunk_index in replay:
        if chunk_index == replay.n_instalments - 1:
            try:
                ingest(stream, decoder, failing_destination, workspace.drain())
            except StreamingQueryException as exc:
                if _OfflineTable.MESSAGE not in str(exc):
                    raise
            else:
                if not orders.isEmpty():
                    raise RuntimeError("the drill's crash did not happen")
        ingest(stream, decoder, destination, workspace.drain())

    ingested = destination.read().selectExpr(
        "seq", "queue", "'stored' AS outcome", "record.order_id", "record.revision"
    )
    quarantine = destination.quarantine.read()
    rejects = quarantine.selectExpr("seq", "queue", "'rejected' AS outcome", "error")
    return ingested.unionByName(rejects, allowMissingColumns=True)


def upgrade_reader_schema(
    spark: SparkSession, data_dir: str, upgrade_at: datetime = UPGRADE_AT
) -> DataFrame:
    """Ingest activity with reader schema v2, stop, and resume with v3 into the same table."""
    workspace = Workspace(spark, "reader-upgrade")
    catalog = Catalog(spark, data_dir)
    old_schemas = [catalog.registry[name] for name in ("activity_v1", "activity_v2")]
    old_decoder = catalog.decoder(
        "activity_messages",
        writers={schema.magic: schema.definition for schema in old_schemas},
        reader=catalog.schema("activity_v2"),
    )
    messages = catalog["activity_messages"]
    replay = Replay([messages], F.col("received_at"), [upgrade_at])
    destination = Destination.at(spark, workspace.path)
    decoders = [old_decoder, catalog.decoder("activity_messages")]
    for chunk_index in replay:
        stream = replay.streams[0].withColumn("run_no", F.lit(chunk_index + 1))
        ingest(stream, decoders[chunk_index], destination, workspace.drain())
    fields = ["event_id", "event_type", "value", "props", "origin", "order_id"]
    return destination.read().select(
        "seq", "run_no", *(f"record.{name}" for name in fields)
    )


def _ingest_log(spark: SparkSession, data_dir: str, log_name: str) -> DataFrame:
    workspace = Workspace(spark, f"ingest-{log_name}")
    catalog = Catalog(spark, data_dir)
    destination = Destination.at(spark, workspace.path)
    ingest(
        catalog.stream(log_name),
        catalog.decoder(log_name),
        destination,
        workspace.drain(),
    )
    return destination.read()


def _get_decoder_name(queue: str) -> str:
    if queue.startswith("ticket."):
        return "ticket"
    return "note" if queue in ("text.desk", "text.print") else "entry"


def _parse_note(text: Column) -> Column:
    return F.struct(F.split(text, "\n").alias("lines"))


def _parse_entry(text: Column) -> Column:
    field_names = ["level", "component", "millis", "message"]
    parts = F.split(text, r"\|", 4)
    entry = F.struct(*(parts[i].alias(name) for i, name in enumerate(field_names)))
    return F.when(F.size(parts) == len(field_names), entry)


def _make_pseudonymising_decoder(key: bytes) -> Callable[[bytes], dict]:
    base_hmac = hmac.new(key, digestmod="sha256")

    def decode(body: bytes) -> dict:
        ticket = read_document(body) | {"user_token": None}
        if (user_id := ticket.get("user_id")) is not None:
            if type(user_id) is not int or not -(2**63) <= user_id < 2**63:
                raise ValueError("not a user id")
            user_hmac = base_hmac.copy()
            user_hmac.update(b"%d" % user_id)
            ticket["user_token"] = user_hmac.hexdigest()
        return ticket

    return decode


class _OfflineTable(Table):
    MESSAGE = "the record table is offline for the recovery drill"

    def stage(self, *args, **kwargs):
        raise OSError(self.MESSAGE)
