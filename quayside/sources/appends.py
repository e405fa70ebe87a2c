"""Streaming source for rows appended to a table, unaffected by compaction and clean-up.

Spark streams the table's version files, so a consumer's checkpoint tracks appends rather than data
files. Each micro-batch resolves its appends to the data files that currently hold their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sinks.files import TaskFolder
from quayside.sinks.table import ORIGIN_COLUMN, VERSIONS_DIR, TableSnapshot, Table

MAX_APPENDS_PER_BATCH = 1_000
ROWS_PER_CHUNK = 4_096


def stream_appends(table: Table, schema: StructType, batch_bytes: int) -> DataFrame:
    """Stream each appended row once, unless since deleted, with `schema` plus ORIGIN_COLUMN.

    Each micro-batch reads whole appends in commit order, totalling roughly `batch_bytes` as long
    as the average append size stays the same.
    """
    table.create()
    table_uri, schema = table.folder.uri(), schema.toNullable().add(
        ORIGIN_COLUMN, "string"
    )
    arrow_schema = to_arrow_schema(schema)

    def find_data_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        appends = {
            row["number"]: row["changes"]
            for batch in batches
            for row in batch.to_pylist()
        }
        folder = TaskFolder(table_uri)
        for part in (
            TableSnapshot(min(appends)).caught_up(folder).parts if appends else ()
        ):
            change_ids = [
                c
                for version, ids in appends.items()
                if part.oldest <= version <= part.newest
                for c in ids
            ]
            if change_ids and (files := folder.parquet_files(part.folder)):
                yield pa.record_batch(
                    {"file": files, "changes": [change_ids] * len(files)}
                )

    def read_data_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(table_uri)
        for file_entry in (row for batch in batches for row in batch.to_pylist()):
            with folder.open(file_entry["file"]) as file:
                for chunk in pq.ParquetFile(file).iter_batches(
                    ROWS_PER_CHUNK, columns=schema.names
                ):
                    if ORIGIN_COLUMN in chunk.schema.names:
                        chunk = chunk.filter(
                            pc.is_in(
                                chunk[ORIGIN_COLUMN], pa.array(file_entry["changes"])
                            )
                        )
                    else:
                        origin = pa.repeat(file_entry["changes"][0], len(chunk))
                        chunk = chunk.append_column(ORIGIN_COLUMN, origin)
                    yield chunk.select(schema.names).cast(arrow_schema)

    avg_append_bytes = (
        sum(part.n_bytes for part in table.parts) // max(table.n_versions, 1) + 1
    )
    versions_df = (
        table.spark.readStream.schema(
            "number bigint, is_append boolean, changes array<string>"
        )
        .option(
            "maxFilesPerTrigger",
            min(batch_bytes // avg_append_bytes + 1, MAX_APPENDS_PER_BATCH),
        )
        .json(table.folder / VERSIONS_DIR, pathGlobFilter="*.json")
    )
    files_df = versions_df.where("is_append").coalesce(1)
    files_df = files_df.mapInArrow(
        find_data_files, "file string, changes array<string>"
    )
    return files_df.repartition(table.spark.sparkContext.defaultParallelism).mapInArrow(
        read_data_files, schema
    )
