"""Data quality jobs that analyse decoding failures and producer schema drift."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import formats, payload_models, rejects
from quayside.operators.decoding import decode_avro, rejected
from quayside.plans.catalog import AVRO_LOGS, LOGS, Catalog, union_logs
from quayside.session import new_folder, materialise


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected messages per log, queue and reason."""
    return rejects.outcome_report(
        Catalog(spark, data_dir).outcomes(), ["log_name", "queue"]
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable messages from all logs in one table, with their payload and error."""
    quarantine = materialise(
        rejected(Catalog(spark, data_dir).outcomes()), "quarantine"
    )
    return quarantine.withColumn("body_hex", F.hex("body")).drop("body")


def poison_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undecodable activity payloads that are repeatedly redelivered."""
    poison_df = rejects.find_poison_messages(
        _activity_outcomes(Catalog(spark, data_dir))
    )
    return poison_df.select(F.hex("body").alias("body_hex"), "*").drop("body")


def reject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive decoding failures on a channel, which suggest a faulty release."""
    catalog = Catalog(spark, data_dir)
    decoder = catalog.decoder("activity_messages", fields=())
    return rejects.find_reject_bursts(catalog["activity_messages"], decoder)


def sample_rejects(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a small, deterministic sample of rejected messages per queue and reason."""
    sample = rejects.sample_rejects(
        _activity_outcomes(Catalog(spark, data_dir)), seed=seed
    )
    return sample.withColumn("body_hex", F.hex("body")).drop("body")


def cluster_rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rejected messages by byte-level similarity, so each failure mode is triaged once."""
    return payload_models.cluster_faults(rejected(Catalog(spark, data_dir).outcomes()))


def trailing_bytes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Avro messages that decode with trailing bytes, which usually means a schema mismatch."""
    catalog = Catalog(spark, data_dir)

    def find_trailing_bytes(log_name: str) -> DataFrame:
        flagged = catalog.decoded(log_name, fields=(), count_trailing=True).filter(
            "n_trailing > 0"
        )
        return flagged.selectExpr(
            "seq", "queue", "length(body) AS n_bytes", "n_trailing"
        )

    return union_logs(AVRO_LOGS, find_trailing_bytes)


def schema_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema version usage per queue and day, to track migration to new versions."""
    catalog = Catalog(spark, data_dir)
    versions = catalog.registry.of_subject("activity")
    return formats.version_adoption(_activity_outcomes(catalog), versions)


def schema_rollout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check draft reader schemas against the writer schemas in use, and count affected records."""
    catalog = Catalog(spark, data_dir)
    writers, drafts = (
        catalog.registry.of_subject(subject) for subject in ("activity", "draft")
    )
    return formats.rollout_impact(_activity_outcomes(catalog), writers, drafts)


def magic_byte_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor queues whose configured magic byte differs from the one their producers send."""
    catalog = Catalog(spark, data_dir)
    messages = catalog.with_settings(catalog["sensor_messages"], "magic_byte")
    decoder = partial(decode_avro, schema=catalog.schema("reading_v1"), fields=())
    return formats.magic_byte_audit(messages, decoder)


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types in tickets, to detect drift from the decoder's schema."""
    return formats.json_field_drift(Catalog(spark, data_dir)["ticket_messages"])


def text_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text is invalid in each queue's charset and is corrupted by decoding."""
    catalog = Catalog(spark, data_dir)
    return formats.text_encoding_audit(
        catalog.with_settings(catalog["text_messages"], "charset")
    )


def learn_payload_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts a payload's source log, and score non-empty messages.

    A quarter of the payloads are held out, selected by hash so duplicates stay in the same split.
    """
    catalog = Catalog(spark, data_dir)
    messages = union_logs(
        LOGS,
        lambda log_name: catalog[log_name]
        .filter("length(body) > 0")
        .select("seq", "body"),
    )
    messages = messages.withColumn("held_out", F.md5("body") < "4")
    model = payload_models.train_format_model(
        messages.filter("NOT held_out"), "log_name"
    )
    model.save(new_folder(spark, "format-model"))
    predictions = payload_models.predict_format(messages, model)
    return predictions.selectExpr(
        "log_name", "seq", "held_out", "format AS predicted_log"
    )


def _activity_outcomes(catalog: Catalog) -> DataFrame:
    return catalog.decoded("activity_messages", fields=())
