"""Profile producer payloads: schema versions, magic bytes, JSON fields and text encodings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.avro_schema import can_read, parse_schema, problem_fields
from quayside.functions.binary import first_byte
from quayside.functions.clock import received_day
from quayside.functions.documents import read_field_types
from quayside.functions.text import CHARSETS, UTF_8, is_well_formed, to_text
from quayside.operators.decoding import Decoder, accepted, decode_with, unframe
from quayside.operators.lookup import lookup_join
from quayside.session import checkpointed, create_small_df
from quayside.sources.registry import RegisteredSchema


def version_adoption(
    decoded: DataFrame, versions: Sequence[RegisteredSchema]
) -> DataFrame:
    """Report the schema name, message counts and traffic share per day, queue and magic byte."""
    schema_names = create_small_df(
        decoded.sparkSession,
        [(version.magic, version.schema_name) for version in versions],
        "magic int, schema_name string",
    )
    # Each window partition has at most 256 rows, one per magic byte.
    daily_total = F.sum("n_messages").over(Window.partitionBy("received_day", "queue"))
    return (
        decoded.filter("magic IS NOT NULL")
        .groupBy(received_day(), "queue", "magic")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("count_if(error IS NULL) AS n_accepted"),
        )
        .join(F.broadcast(schema_names), "magic", "left")
        .select(
            "received_day", "queue", "magic", "schema_name", "n_messages", "n_accepted"
        )
        .withColumn("share", F.col("n_messages") / daily_total)
    )


def rollout_impact(
    decoded: DataFrame,
    writers: Sequence[RegisteredSchema],
    readers: Sequence[RegisteredSchema],
) -> DataFrame:
    """Report compatibility and affected traffic for each proposed reader and current writer."""
    parsed_schemas = {
        schema: parse_schema(schema.definition) for schema in (*writers, *readers)
    }
    compatibility = create_small_df(
        decoded.sparkSession,
        [
            (
                writer.magic,
                reader.schema_name,
                writer.schema_name,
                can_read(parsed_schemas[writer], parsed_schemas[reader]),
                ",".join(
                    problem_fields(parsed_schemas[writer], parsed_schemas[reader])
                ),
            )
            for reader in readers
            for writer in writers
        ],
        """magic int, reader_schema string, writer_schema string, compatible boolean,
           problem_fields string""",
    )
    traffic = (
        decoded.filter("error IS NULL")
        .groupBy("magic")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("queue").alias("n_queues"),
            F.max("received_at").alias("last_at"),
        )
    )
    impact = compatibility.join(traffic, "magic", "left").drop("magic")
    return impact.fillna(0, ["n_records", "n_queues"])


def magic_byte_audit(messages: DataFrame, payload_decoder: Decoder) -> DataFrame:
    """Compare each queue's `magic_byte` with the first byte that has the most decodable payloads.

    Ties go to the configured byte, then to the lowest. This detects misconfigurations such as
    setting the number 2 instead of the character "2".
    """
    non_empty = messages.filter("length(body) > 0")
    unframed = unframe(non_empty, magic=first_byte())
    best_magic_expr = (
        "max_by(magic, (n, magic = magic_byte, -magic)) FILTER (WHERE n > 0)"
    )
    return (
        payload_decoder(unframed)
        .groupBy("queue", "magic_byte", "magic")
        .agg(F.expr("count_if(error IS NULL) AS n"))
        .groupBy("queue", "magic_byte")
        .agg(
            F.expr("sum(if(magic = magic_byte, n, 0)) AS n_accepted"),
            F.expr(f"{best_magic_expr} AS best_magic_byte"),
            F.expr("max(n) AS n_accepted_with_best"),
        )
    )


def json_field_drift(messages: DataFrame) -> DataFrame:
    """Report the count and share of documents per queue, top-level key and JSON type."""
    documents = accepted(decode_with(messages, read_field_types, "map<string, string>"))
    # Append a null-key sentinel to each document to count fields and documents in a single pass.
    entries_expr = "array_append(map_entries(record), (string(null) AS key, string(null) AS value))"
    fields_expr = f"inline({entries_expr}) AS (field_name, json_type)"
    counts = checkpointed(
        documents.selectExpr("queue", "received_at", fields_expr)
        .groupBy("queue", "field_name", "json_type")
        .agg(
            F.count("*").alias("n_documents"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    totals = counts.filter("field_name IS NULL").selectExpr(
        "queue", "n_documents AS n_all"
    )
    with_totals = lookup_join(counts.filter("field_name IS NOT NULL"), totals, "queue")
    return with_totals.selectExpr(*counts.columns, "n_documents / n_all AS share")


def text_encoding_audit(messages: DataFrame) -> DataFrame:
    """Validate bodies against the `charset` column and report encoding statistics per queue."""
    body, charset = F.col("body"), F.col("charset")
    return (
        messages.withColumn(
            "charset", F.when(charset.isin(*CHARSETS), charset).otherwise(UTF_8)
        )
        .withColumn(
            "text", F.when(is_well_formed(body, charset), to_text(body, charset))
        )
        .groupBy("queue", "charset")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("count(*) - count(body) AS n_null"),
            F.expr("count(body) - count(text) AS n_ill_formed"),
            F.expr("count_if(octet_length(text) > length(text)) AS n_non_ascii"),
            F.expr("coalesce(sum(length(text)), 0) AS n_code_points"),
        )
    )
