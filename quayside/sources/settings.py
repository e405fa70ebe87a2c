"""Per-queue settings for the broker connection, block limits and decoding."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from quayside.functions.avro_schema import SchemaError, can_read, parse_schema
from quayside.functions.text import UTF_8
from quayside.session import collect_small
from quayside.sources.registry import SchemaRegistry

QUEUE_CONFIGS_SCHEMA = """queue string, hostname string, port int, alternative_host string,
    username string, base_delay int, store_time_interval bigint, max_elements_per_store int,
    acknowledge_receipt boolean, decoder string, schema_name string, magic_byte int,
    charset string"""

# Maps each setting to its column in the queue config table.
CONFIG_COLUMNS = {
    "queue": "queue",
    "hostname": "hostname",
    "port": "port",
    "alternative_host": "alternative_host",
    "username": "username",
    "retry_delay_ms": "base_delay",
    "max_age_ms": "store_time_interval",
    "max_count": "max_elements_per_store",
    "acknowledge": "acknowledge_receipt",
    "decoder": "decoder",
    "schema_name": "schema_name",
    "magic_byte": "magic_byte",
    "charset": "charset",
}

AVRO_DECODERS = ("avro", "framed", "versioned")
BUILT_IN_DECODERS = ("raw", "text", *AVRO_DECODERS)
MAX_QUEUES = 100_000


@dataclass(frozen=True)
class QueueSettings:
    """Settings for a single queue. The defaults also apply to queues without a config."""

    queue: str
    hostname: str = "localhost"
    port: int = 5672
    alternative_host: str | None = None
    username: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    retry_delay_ms: int = 5
    max_age_ms: int = 1_800_000
    max_count: int = 12_500
    acknowledge: bool = True
    decoder: str = "raw"
    schema_name: str | None = None
    magic_byte: int = 0
    charset: str = UTF_8

    @property
    def hosts(self) -> list[str]:
        return [host for host in (self.hostname, self.alternative_host) if host]

    def receiver_problems(self) -> list[str]:
        """Validate the connection settings and block limits, and return any errors."""
        checks = {
            "empty hostname": not self.hostname,
            "port out of range": not 1 <= self.port <= 65_535,
            "count limit below 1": self.max_count < 1,
            "age limit below 1": self.max_age_ms < 1,
        }
        return [error for error, failed in checks.items() if failed]

    def decoder_problems(
        self, registry: SchemaRegistry, custom_decoders: Collection[str]
    ) -> list[str]:
        """Return any errors that prevent decoding the queue with a built-in or custom decoder."""
        if self.decoder not in AVRO_DECODERS:
            return (
                []
                if self.decoder in (*BUILT_IN_DECODERS, *custom_decoders)
                else ["unknown decoder"]
            )
        if self.schema_name not in registry:
            return ["unknown schema"]
        schema = registry[self.schema_name]
        versions = (
            registry.of_subject(schema.subject) if self.decoder == "versioned" else []
        )
        try:
            reader_schema = parse_schema(schema.definition)
            return [
                f"cannot resolve {version.schema_name}"
                for version in versions
                if not can_read(parse_schema(version.definition), reader_schema)
            ]
        except SchemaError:
            return ["invalid schema"]

    def problems(
        self, registry: SchemaRegistry, custom_decoders: Collection[str] = ()
    ) -> list[str]:
        return self.receiver_problems() + self.decoder_problems(
            registry, custom_decoders
        )


def load_settings(
    configs_df: DataFrame, passwords: Mapping[str, str] | None = None
) -> list[QueueSettings]:
    """Load the settings for every configured queue.

    Passwords are looked up by username in `passwords` and are never read from a table.
    """
    settings_df = configs_df.selectExpr(
        *(f"{column} AS {name}" for name, column in CONFIG_COLUMNS.items())
    )
    return [
        QueueSettings(
            **{
                name: value for name, value in row.asDict().items() if value is not None
            },
            password=(passwords or {}).get(row.username),
        )
        for row in sorted(
            collect_small(settings_df, MAX_QUEUES, "queues"), key=lambda row: row.queue
        )
    ]
