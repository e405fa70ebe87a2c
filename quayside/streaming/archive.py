"""Archive of decoded records in Avro container files, which embed their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.functions.clock import received_day
from quayside.operators.decoding import accepted, rejected
from quayside.session import cached
from quayside.sinks.files import Folder
from quayside.sinks.table import BatchId, Table
from quayside.streaming.ingest import drop_accepted_bodies
from quayside.streaming.runner import Run

# Spark bundles this data source, but only the optional Avro module registers its short name.
AVRO_FILE_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def archive_records(
    decoded_df: DataFrame, path: str, quarantine: Table, run: Run
) -> StreamingQuery:
    """Archive a decoded stream partitioned by received_day, and quarantine rejected messages.

    Each batch writes its own subpartition within a day, which is overwritten on retry.
    """
    Folder(decoded_df.sparkSession, path).make()
    quarantine.columns = rejected(decoded_df).schema

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(drop_accepted_bodies(batch_df)) as df:
            quarantine.append(rejected(df), batch_id)
            batch_col = F.lit(f"{batch_id.query}-{batch_id.number}").alias("batch")
            writer = (
                accepted(df)
                .select("*", received_day(), batch_col)
                .write.format(AVRO_FILE_FORMAT)
            )
            writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                "received_day", "batch"
            )
            writer.save(path, mode="overwrite")

    return run.for_each_batch(decoded_df, write_batch)


def read_archive(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read archived records with their received_day. `schema` is required only if there are none."""
    reader = spark.read.format(AVRO_FILE_FORMAT)
    if schema is not None:
        reader = reader.schema(schema.toNullable().add("received_day", "date"))
    return reader.load(path).drop("batch")
