"""Jobs that decode an ingested message log into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.binary import body_key
from quayside.functions.clock import utc_date
from quayside.functions.numbers import finite_sum, is_finite
from quayside.operators.decoding import (
    decode_avro,
    decode_raw,
    parse_with,
    records,
    unframe,
)
from quayside.plans.catalog import Catalog
from quayside.session import cached, materialise

# level|component|millis|message, where only the message may contain additional pipes.
DELIMITED_PATTERN = r"\A(DEBUG|INFO|WARN|ERROR)\|[^|]*\|[0-9]{1,9}\|"


def event_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and sum their finite values per type, directly from a mixed-version log."""
    fields = ["event_type", "value", "props"]
    events = records(
        Catalog(spark, data_dir).decoded("activity_messages", fields=fields)
    )
    return events.groupBy("event_type").agg(
        F.count("*").alias("n_events"),
        F.count("props").alias("n_with_props"),
        finite_sum("value").alias("total_value"),
    )


def decode_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass ticket bodies through without decompressing them, for a downstream consumer to parse."""
    decoded = decode_raw(Catalog(spark, data_dir)["ticket_messages"])
    return decoded.selectExpr("seq", "queue", "hex(record) AS payload_hex", "error")


def unframe_payloads(spark: SparkSession, data_dir: str, magic: int = 0) -> DataFrame:
    """Validate and strip the magic byte of each sensor message without decoding the payload."""
    unframed = unframe(Catalog(spark, data_dir)["sensor_messages"], magic)
    return unframed.selectExpr(
        "seq", "queue", "magic", "hex(record) AS payload_hex", "error"
    )


def decode_pinned_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode activity messages with schema version 2 only, requiring the magic byte ASCII '2'."""
    tables = Catalog(spark, data_dir)
    decoded = decode_avro(
        tables["activity_messages"], tables.schema("activity_v2"), magic=ord("2")
    )
    return decoded.select("seq", "magic", "error", "record.*")


def decode_narrow_reader(
    spark: SparkSession, data_dir: str, reader: str = "draft_slim"
) -> DataFrame:
    """Project a subset of renamed fields from all activity versions using a reader schema."""
    tables = Catalog(spark, data_dir)
    return records(
        tables.decoded("activity_messages", reader=tables.schema(reader)), "seq"
    )


def decode_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested order lines and write them as a child table."""
    fields = ["order_id", "revision", "lines"]
    orders = records(
        Catalog(spark, data_dir).decoded("order_messages", fields=fields), "seq"
    )
    lines = orders.selectExpr(
        "seq", "order_id", "revision", "posexplode(lines) AS (place, line)"
    )
    order_lines = lines.selectExpr(
        "seq", "place + 1 AS line_no", "order_id", "revision", "line.*"
    )
    return materialise(order_lines, "order-lines")


def decode_order_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order's attribute map into key-value rows."""
    fields = ["order_id", "attrs"]
    orders = records(
        Catalog(spark, data_dir).decoded("order_messages", fields=fields), "seq"
    )
    entries = orders.selectExpr(
        "seq", "order_id", "explode(attrs) AS (attr_key, attr_value)"
    )
    return entries.select("seq", "attr_key", "order_id", "attr_value")


def decode_recursive_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten traces of any depth into one row per span, with a reference to its parent."""
    traces = Catalog(spark, data_dir).decoded("trace_messages")
    spans = traces.select("seq", F.inline("record"))
    return spans.select(
        "seq", "node_no", "parent_no", "depth", "fields.*", "n_children"
    )


def decode_with_depth_limit(
    spark: SparkSession, data_dir: str, max_depth: int = 5
) -> DataFrame:
    """Store traces as a nested table of fixed depth, rejecting those that exceed `max_depth`."""
    decoded = Catalog(spark, data_dir).decoded("trace_messages", max_depth=max_depth)
    with cached(decoded.select("seq", "error", "record")) as traces:
        accepted = materialise(traces.filter("error IS NULL"), "nested-traces")
        rejects = materialise(
            traces.filter("error IS NOT NULL").drop("record"), "refused-traces"
        )

    levels = ["array(record)"]
    for _ in range(1, max_depth):
        levels.append(f"flatten({levels[-1]}.children)")
    sizes = [f"size({level})" for level in levels]
    summaries = accepted.selectExpr(
        "seq",
        "error",
        "record.span_id AS root_span_id",
        "record.name AS root_name",
        f"{' + '.join(sizes)} AS n_spans",
        f"size(array_remove(array({', '.join(sizes)}), 0)) AS n_levels",
    )
    return summaries.unionByName(rejects, allowMissingColumns=True)


def decode_custom_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode text messages and parse their pipe-delimited fields, entirely within the JVM."""
    texts = Catalog(spark, data_dir).decoded("text_messages")
    return parse_with(texts, _parse_delimited).select("seq", "error", "record.*")


def sensor_sample_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the samples of deduplicated sensor readings per device and day."""
    fields = ["device_id", "taken_at", "samples"]
    decoded = Catalog(spark, data_dir).decoded("sensor_messages", fields=fields)
    # Reduce each reading to summary statistics before the deduplication shuffle.
    readings = (
        records(decoded.withColumn("body_key", body_key()), "body_key")
        .withColumns(
            {
                "finite": F.filter("samples", is_finite),
                "taken_day": utc_date("taken_at"),
            }
        )
        .selectExpr(
            *("body_key", "device_id", "taken_day"),
            "size(finite) AS n_finite",
            "size(samples) AS n_all",
            "array_min(finite) AS low",
            "array_max(finite) AS high",
            "aggregate(finite, 0D, (total, sample) -> total + sample) AS total",
        )
        .distinct()
    )
    return readings.groupBy("device_id", "taken_day").agg(
        F.expr("count(*) AS n_readings"),
        F.expr("sum(n_finite) AS n_samples"),
        F.expr("sum(n_all - n_finite) AS n_non_finite"),
        F.expr("double(min(low)) AS min_sample"),
        F.expr("double(max(high)) AS max_sample"),
        F.expr("try_divide(sum(total), sum(n_finite)) AS mean_sample"),
    )


def _parse_delimited(text: Column) -> Column:
    parts = F.split(text, r"\|", 4)
    fields = F.struct(
        parts[0].alias("level"),
        parts[1].alias("component"),
        parts[2].try_cast("int").alias("millis"),
        parts[3].alias("message"),
    )
    return F.when(text.rlike(DELIMITED_PATTERN), fields)
