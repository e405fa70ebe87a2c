"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"

# These settings do not affect results; they only improve performance, clean up or reduce noise.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unlike Spark's default INT96, TIMESTAMP_MICROS has statistics, so time filters can skip files.
# Concurrent output writers avoid a sort before partitioned writes.
WRITE_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Cap the row count because a single task reads each row group, however well it compresses.
ROWS_PER_GROUP = 250_000


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the recommended settings, overridden by `settings`."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("quayside").config(map=options).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, initialising it if needed."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quayside-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, rows_per_file: int = 0
) -> None:
    """Write a DataFrame as Parquet to a path that must not exist yet."""
    with overriding(rows.sparkSession, WRITE_SETTINGS):
        writer = rows.write.option("maxRecordsPerFile", rows_per_file)
        writer.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
        writer.parquet(path, partitionBy=partition_by)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, a table has accurate size statistics, so Spark broadcasts it only if small.
    """
    spark = rows.sparkSession
    path = new_folder(spark, prefix)
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_small(rows: DataFrame, max_rows: int, description: str) -> list:
    """Collect a small config table to the driver, raising ValueError if it exceeds `max_rows`."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(
            f"more than {max_rows} {description}; split them over several jobs"
        )
    return collected


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows on the driver, assumed to be small enough to broadcast."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
