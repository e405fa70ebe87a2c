"""Ingest every configured queue with its own decoder."""

from __future__ import annotations

import hashlib
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import decoding
from quayside.operators.decoding import Decoder, accepted, rejected
from quayside.session import cached, create_small_df
from quayside.sinks.files import Folder
from quayside.sinks.table import BatchId, MultiTableAppend, Part, Table
from quayside.sources.file_queue import CachingFilter, Receipts, build_receipts
from quayside.sources.logs import (
    MESSAGE_LOG_SCHEMA,
    SOURCE_COLUMN,
    read_log,
    stream_log,
)
from quayside.sources.registry import REGISTRY_SCHEMA, SchemaRegistry
from quayside.sources.settings import (
    AVRO_DECODERS,
    BUILT_IN_DECODERS,
    QUEUE_CONFIGS_SCHEMA,
    QueueSettings,
    load_settings,
)
from quayside.streaming.ingest import drop_accepted_bodies
from quayside.streaming.runner import Run

logger = logging.getLogger(__name__)

DECODED_COLUMNS = ["log_name", "seq", "queue", "received_at", "body", "record", "error"]


class ConfiguredIngest:
    """Ingests the valid queues in `settings` from `logs` (name to path) into tables at `output`.

    Writes one table per record type under `records/`, plus `quarantine` and `receipts` tables.
    Messages from invalid or unconfigured queues stay pending until their settings are fixed.
    `decoders` holds custom decoders, which a queue selects by name just like built-in ones.

    Every stored message gets a receipt, even if its queue has acknowledgements disabled. A batch's
    rows and receipts are committed together, so crashes and settings changes cause no duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        logs: Mapping[str, str],
        settings: Sequence[QueueSettings],
        registry: SchemaRegistry,
        output: str,
        decoders: Mapping[str, Decoder] | None = None,
    ):
        self._spark = spark
        self._logs = logs
        self._registry = registry
        self._output = output
        self._decoders = decoders or {}
        if name_conflicts := set(self._decoders) & set(BUILT_IN_DECODERS):
            raise ValueError(
                f"these decoders are built in: {', '.join(sorted(name_conflicts))}"
            )
        self.problems = {
            queue.queue: queue.problems(registry, self._decoders) for queue in settings
        }
        self._queues = [queue for queue in settings if not self.problems[queue.queue]]
        self.quarantine = Table(
            spark,
            f"{output}/quarantine",
            f"log_name string, {MESSAGE_LOG_SCHEMA}, error string",
        )
        self._receipts = Receipts(spark, f"{output}/receipts")
        self._tables = {"quarantine": self.quarantine, "receipts": self._receipts.table}
        record_types = sorted(set(map(record_type, self._queues)))
        self.records = {name: self._table(f"records/{name}") for name in record_types}
        self._parts_at_start: set[Part] = set()

    def start(self, run: Run) -> list[StreamingQuery]:
        """Start one query per log, reading each message once."""
        for queue, errors in self.problems.items():
            if errors:
                logger.warning("queue %s is not ingested: %s", queue, ", ".join(errors))
        for log_name in self._logs:
            self._joint_append(log_name).complete()
        self._parts_at_start = {
            part for table in self._tables.values() for part in table.parts
        }
        queue_names = sorted(queue.queue for queue in self._queues)
        queries = []
        filter_pending = self._receipts.caching_sieve(only_acknowledged=False)
        # A checkpoint never revisits processed files, so a different set of queues needs a new
        # checkpoint. The receipts prevent stored messages from being ingested again.
        queues_hash = hashlib.sha256(repr(queue_names).encode()).hexdigest()[:16]
        for log_name, path in self._logs.items() if queue_names else ():
            log_run = replace(
                run,
                checkpoint=f"{run.checkpoint}/{quote(log_name, safe='')}-{queues_hash}",
            )
            stream_df = stream_log(
                self._spark, path, f"{MESSAGE_LOG_SCHEMA}, {SOURCE_COLUMN} string"
            )
            messages_df = stream_df.filter(F.col("queue").isin(queue_names)).withColumn(
                "log_name", F.lit(log_name)
            )
            queries.append(
                log_run.launch_batches(
                    messages_df, partial(self._store, log_name, filter_pending)
                )
            )
        run.finish(*queries)
        return queries

    def outcomes(self, since_start: bool = False) -> DataFrame:
        """Return the log_name, seq, queue and error of every stored message.

        With `since_start`, skip files that were already in the tables at the last `start` call.
        """
        excluded_parts = self._parts_at_start if since_start else set()

        def read_table(table: Table) -> DataFrame:
            if excluded_parts.isdisjoint(table.parts):
                return table.read()
            return table.read_parts(
                [part for part in table.parts if part not in excluded_parts]
            )

        record_dfs = [
            read_table(table)
            for table in self.records.values()
            if set(table.parts) - excluded_parts
        ]
        outcome_dfs = [
            df.selectExpr(*DECODED_COLUMNS[:3], "string(null) AS error")
            for df in record_dfs
        ]
        return reduce(
            DataFrame.union,
            outcome_dfs,
            read_table(self.quarantine).select(*DECODED_COLUMNS[:3], "error"),
        )

    def report(self) -> DataFrame:
        """Return the `status` and total, accepted and rejected message counts per log and queue."""
        group_keys = ["log_name", "queue"]
        log_dfs = [
            read_log(self._spark, path).select(F.lit(name).alias("log_name"), "queue")
            for name, path in self._logs.items()
        ]
        dfs_by_metric = {
            "n_messages": log_dfs,
            "n_accepted": [
                table.read() for table in self.records.values() if table.parts
            ],
            "n_rejected": [self.quarantine.read()],
        }
        tagged_dfs = [
            df.selectExpr(*group_keys, f"'{name}' AS place")
            for name, dfs in dfs_by_metric.items()
            for df in dfs
        ]
        status_df = create_small_df(
            self._spark,
            [
                (queue, "invalid" if errors else "ok")
                for queue, errors in self.problems.items()
            ],
            "queue string, status string",
        )
        return (
            reduce(DataFrame.unionByName, tagged_dfs)
            .groupBy(*group_keys)
            .agg(
                *(
                    F.expr(f"count_if(place = '{name}') AS {name}")
                    for name in dfs_by_metric
                )
            )
            .join(F.broadcast(status_df), "queue", "left")
            .selectExpr(
                *group_keys,
                "coalesce(status, 'unconfigured') AS status",
                "n_messages",
                "if(status = 'ok', n_accepted, null) AS n_accepted",
                "if(status = 'ok', n_rejected, null) AS n_rejected",
            )
        )

    def _table(self, name: str) -> Table:
        return self._tables.setdefault(
            name, Table(self._spark, f"{self._output}/{name}")
        )

    def _joint_append(self, log_name: str) -> MultiTableAppend:
        commit_folder = Folder(
            self._spark, f"{self._output}/commits/{quote(log_name, safe='')}"
        )
        return MultiTableAppend(commit_folder, self._table)

    def _store(
        self,
        log_name: str,
        filter_pending: CachingFilter,
        batch_df: DataFrame,
        batch_id: BatchId,
    ) -> None:
        if self._receipts.table.has_applied(batch_id):
            return
        with filter_pending(batch_df) as messages_df:
            receipt_parts, batch_queues = self._stage_receipts(messages_df)
            routes = defaultdict(list)
            staged_parts = defaultdict(list)
            for queue in self._queues:
                if queue.queue in batch_queues:
                    routes[f"records/{record_type(queue)}", queue.decoder].append(queue)
            for (table_name, _), queues in routes.items():
                routed_df = messages_df.filter(
                    F.col("queue").isin([queue.queue for queue in queues])
                )
                with cached(
                    drop_accepted_bodies(
                        self._decode(queues, routed_df)[DECODED_COLUMNS]
                    )
                ) as decoded_df:
                    staged_parts["quarantine"] += self.quarantine.stage(
                        rejected(decoded_df)
                    )
                    staged_parts[table_name] += self._table(table_name).stage(
                        accepted(decoded_df)
                    )
            staged_parts["receipts"] = receipt_parts
            self._joint_append(log_name).commit(staged_parts, batch_id)

    def _stage_receipts(self, messages_df: DataFrame) -> tuple[list[Part], set[str]]:
        """Stage a batch's receipts and collect its queue names in the same pass.

        Receipts only acknowledge messages once committed, which happens after the messages commit.
        """
        receipts_df = build_receipts(
            messages_df, _queue_setting_column(self._queues, "acknowledge")
        )
        observation = Observation()
        queues_metric = F.collect_set("queue").alias("queues")
        parts = self._receipts.table.stage(
            receipts_df.observe(observation, queues_metric)
        )
        return parts, set(observation.get["queues"])

    def _decode(self, queues: list[QueueSettings], messages_df: DataFrame) -> DataFrame:
        decoder = queues[0].decoder
        if decoder == "raw":
            return decoding.decode_raw(messages_df)
        if decoder == "text":
            return decoding.decode_text(
                messages_df, _queue_setting_column(queues, "charset")
            )
        if decoder in self._decoders:
            return self._decoders[decoder](messages_df)
        schema = self._registry[queues[0].schema_name]
        if decoder == "versioned":
            writer_schemas = self._registry.writers(schema.subject)
            return decoding.decode_versioned(
                messages_df, writer_schemas, schema.definition, as_tree=True
            )
        magic_byte = (
            _queue_setting_column(queues, "magic_byte") if decoder == "framed" else None
        )
        return decoding.decode_avro(
            messages_df, schema.definition, magic=magic_byte, as_tree=True
        )


def ingest_queues(
    spark: SparkSession,
    logs: Mapping[str, str],
    settings_path: str,
    schemas_path: str,
    output: str,
    run: Run,
    decoders: Mapping[str, Decoder] | None = None,
) -> ConfiguredIngest:
    """Load and validate the settings and schema tables, then start a ConfiguredIngest."""
    settings = load_settings(
        spark.read.schema(QUEUE_CONFIGS_SCHEMA).parquet(settings_path)
    )
    registry = SchemaRegistry.from_table(
        spark.read.schema(REGISTRY_SCHEMA).parquet(schemas_path)
    )
    job = ConfiguredIngest(spark, logs, settings, registry, output, decoders)
    job.start(run)
    return job


def record_type(queue: QueueSettings) -> str:
    """Return the name of the table that stores a queue's records."""
    is_avro = queue.decoder in AVRO_DECODERS
    return quote(f"avro.{queue.schema_name}" if is_avro else queue.decoder, safe="")


def _queue_setting_column(queues: list[QueueSettings], setting: str) -> Column:
    """Build a column holding the value of `setting` for each row's queue."""
    queues_by_value: dict[int | str, list[str]] = {}
    for queue in queues:
        queues_by_value.setdefault(getattr(queue, setting), []).append(queue.queue)
    return F.coalesce(
        *(
            F.when(F.col("queue").isin(names), value)
            for value, names in queues_by_value.items()
        )
    )
