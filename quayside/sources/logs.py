"""Batch and streaming readers for message logs: Parquet files with one row per delivery.

Logs written by this library are `Table`s. Any other file or directory is read as plain Parquet.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.sinks.table import ORIGIN_COLUMN, Table
from quayside.sources.appends import stream_appends

MESSAGE_LOG_SCHEMA = "seq bigint, queue string, received_at timestamp, body binary"
DELIVERY_LOG_SCHEMA = (
    f"{MESSAGE_LOG_SCHEMA}, channel_id bigint, delivery_tag bigint, redelivered boolean"
)

# Identifies the file or table append in which a message was first written.
SOURCE_COLUMN = "source_file"

MAX_BYTES_PER_BATCH = "spark.quayside.maxBytesPerBatch"
BATCH_BYTES_PER_CORE = 128 << 20


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes. Defaults to one input split per core."""
    default = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    return int(spark.conf.get(MAX_BYTES_PER_BATCH, str(default)))


def require_columns(schema: StructType, columns: str = MESSAGE_LOG_SCHEMA) -> None:
    """Raise ValueError unless `schema` contains the given columns with matching types."""
    actual_types = {field.name: field.dataType for field in schema}
    expected_schema = StructType.fromDDL(columns)
    if missing := [
        f.simpleString()
        for f in expected_schema
        if actual_types.get(f.name) != f.dataType
    ]:
        raise ValueError(f"not a message log: it lacks {', '.join(missing)}")


def with_source_file(log_df: DataFrame) -> DataFrame:
    """Add SOURCE_COLUMN from file metadata if it is missing.

    Logs that are not read directly from files must already include it in their `columns`.
    """
    return (
        log_df
        if SOURCE_COLUMN in log_df.columns
        else log_df.withColumn(SOURCE_COLUMN, F.col("_metadata.file_path"))
    )


def read_log(
    spark: SparkSession, path: str, columns: str = MESSAGE_LOG_SCHEMA
) -> DataFrame:
    """Read all messages in a log. `columns` may include SOURCE_COLUMN."""
    column_names, file_schema = _parse_declared_columns(columns)
    if (table := Table(spark, path, file_schema)).exists():
        return table.read_parts(table.parts, True).withColumnRenamed(
            ORIGIN_COLUMN, SOURCE_COLUMN
        )[column_names]
    messages_df = spark.read.schema(file_schema).parquet(path, recursiveFileLookup=True)
    return (
        with_source_file(messages_df) if SOURCE_COLUMN in column_names else messages_df
    )


def stream_log(
    spark: SparkSession, path: str, columns: str = MESSAGE_LOG_SCHEMA
) -> DataFrame:
    """Stream existing and new messages from a log. `columns` may include SOURCE_COLUMN.

    The file schema is validated up front because Spark would read missing columns as nulls.
    """
    column_names, file_schema = _parse_declared_columns(columns)
    if (table := Table(spark, path, file_schema)).exists():
        require_columns(table.read_parts(table.parts[-1:]).schema, file_schema.toDDL())
        appended_df = stream_appends(table, file_schema, get_batch_bytes(spark))
        return appended_df.withColumnRenamed(ORIGIN_COLUMN, SOURCE_COLUMN)[column_names]
    try:
        require_columns(
            spark.read.parquet(path, recursiveFileLookup=True).schema,
            file_schema.toDDL(),
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if table.folder.is_file():
        # The file stream source requires a directory or glob, so convert the file name to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    reader = spark.readStream.schema(file_schema).option(
        "maxBytesPerTrigger", get_batch_bytes(spark)
    )
    messages_df = reader.parquet(path, recursiveFileLookup=True)
    return (
        with_source_file(messages_df) if SOURCE_COLUMN in column_names else messages_df
    )


def _parse_declared_columns(columns: str) -> tuple[list[str], StructType]:
    schema = StructType.fromDDL(columns)
    return schema.names, StructType(
        [field for field in schema if field.name != SOURCE_COLUMN]
    )
