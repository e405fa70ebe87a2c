"""Catalog of job input tables, with their schemas and the decoder for each log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from quayside.functions.documents import read_document
from quayside.operators.decoding import (
    Decoder,
    decode_avro,
    decode_text,
    decode_versioned,
    decode_with,
)
from quayside.operators.lookup import with_settings
from quayside.session import collect_small, new_folder
from quayside.sinks.files import Folder
from quayside.sinks.table import Table
from quayside.sources.logs import DELIVERY_LOG_SCHEMA, MESSAGE_LOG_SCHEMA, stream_log
from quayside.sources.registry import REGISTRY_SCHEMA, SchemaRegistry
from quayside.sources.settings import MAX_QUEUES, QUEUE_CONFIGS_SCHEMA
from quayside.streaming.runner import Run

AVRO_LOGS = ("activity_messages", "order_messages", "sensor_messages", "trace_messages")
LOGS = (*AVRO_LOGS, "text_messages", "ticket_messages")

# The intended decoder settings for each log.
DEFAULT_LOG_SETTINGS = {
    "activity_messages": {"decoder": "versioned", "schema_name": "activity_v3"},
    "order_messages": {"decoder": "avro", "schema_name": "order_v1"},
    "sensor_messages": {"decoder": "framed", "schema_name": "reading_v1"},
    "trace_messages": {"decoder": "avro", "schema_name": "span_v1"},
    "text_messages": {"decoder": "text", "schema_name": None},
    "ticket_messages": {"decoder": "custom", "schema_name": None},
}

TABLE_SCHEMAS = {
    **dict.fromkeys(LOGS, MESSAGE_LOG_SCHEMA),
    "activity_messages": DELIVERY_LOG_SCHEMA,
    "queue_configs": QUEUE_CONFIGS_SCHEMA,
    "avro_schemas": REGISTRY_SCHEMA,
    "channels": """channel_id bigint, queue string, prev_channel_id bigint, host string,
        opened_at timestamp, closed_at timestamp, close_reason string""",
    "acks": "channel_id bigint, delivery_tag bigint, acked_at timestamp",
    "publishes": """publish_id bigint, queue string, producer string, published_at timestamp,
        body_md5 string""",
    "receiver_logs": "log_id bigint, line_no bigint, line string",
}

TICKET_SCHEMA = (
    StructType()
    .add("ticket_id", LongType(), nullable=False)
    .add("user_id", LongType())
    .add("subject", StringType())
    .add("urgent", BooleanType())
    .add("tags", ArrayType(StringType(), containsNull=False))
)


def decode_tickets(messages: DataFrame) -> DataFrame:
    """Decode optionally compressed JSON documents and validate them against the ticket schema."""
    return decode_with(messages, read_document, TICKET_SCHEMA)


class Catalog:
    """The tables in `data_dir`, each a Parquet file or folder called `<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def n_bytes(self, name: str) -> int:
        return Folder(self.spark, self.path(name)).n_bytes()

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, log: str) -> DataFrame:
        return stream_log(self.spark, self.path(log), TABLE_SCHEMAS[log])

    def first_logs(self, logs: Sequence[str]) -> dict[str, str]:
        """Map each queue in `logs` to the alphabetically first log that contains it."""
        queues = union_logs(logs, lambda log: self[log].select("queue")).groupBy(
            "queue"
        )
        return dict(collect_small(queues.agg(F.min("log_name")), MAX_QUEUES, "queues"))

    @cached_property
    def registry(self) -> SchemaRegistry:
        return SchemaRegistry.from_table(self["avro_schemas"])

    def schema(self, name: str) -> str:
        return self.registry[name].definition

    def with_settings(self, df: DataFrame, *names: str) -> DataFrame:
        return with_settings(df, self["queue_configs"], *names)

    def decoder(self, log: str, **avro_options) -> Decoder:
        """Return the decoder for `log`. `avro_options` are ignored for non-Avro logs."""
        match log:
            case "activity_messages":
                writers = self.registry.writers("activity")
                reader = self.schema("activity_v3")
                defaults = {"writers": writers, "reader": reader}
                return partial(decode_versioned, **defaults | avro_options)
            case "order_messages":
                return partial(
                    decode_avro, schema=self.schema("order_v1"), **avro_options
                )
            case "trace_messages":
                defaults = {"schema": self.schema("span_v1"), "as_tree": True}
                return partial(decode_avro, **defaults | avro_options)
            case "sensor_messages":
                defaults = {
                    "schema": self.schema("reading_v1"),
                    "magic": F.col("magic_byte"),
                }
                return self._using(
                    "magic_byte", partial(decode_avro, **defaults | avro_options)
                )
            case "text_messages":
                return self._using(
                    "charset", partial(decode_text, charset=F.col("charset"))
                )
            case "ticket_messages":
                return decode_tickets
        raise KeyError(log)

    def decoded(self, log: str, **avro_options) -> DataFrame:
        return self.decoder(log, **avro_options)(self[log])

    def decoded_stream(self, log: str, **avro_options) -> DataFrame:
        return self.decoder(log, **avro_options)(self.stream(log))

    def outcomes(self) -> DataFrame:
        """Return the messages from all logs, each with its `log_name` and decoding `error`."""
        columns = ["seq", "queue", "received_at", "body", "error"]
        return union_logs(
            LOGS, lambda log: self.decoded(log, fields=()).select(*columns)
        )

    def _using(self, setting: str, decoder: Decoder) -> Decoder:
        return lambda messages: decoder(self.with_settings(messages, setting)).drop(
            setting
        )


def union_logs(logs: Sequence[str], load_log: Callable[[str], DataFrame]) -> DataFrame:
    """Union `load_log(log)` across `logs`, prepending a `log_name` column."""
    log_dfs = [load_log(log).selectExpr(f"'{log}' AS log_name", "*") for log in logs]
    return reduce(DataFrame.unionByName, log_dfs)


class Workspace:
    """A new shared folder for the tables and streaming checkpoints of a single job run."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_folder(spark, label)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self / name)

    def drain(self, name: str = "progress") -> Run:
        """Return a streaming run that processes all available input and then stops."""
        return Run(self / name, drain=True)
