"""Parquet tables with atomic, idempotent commits.

With plain Parquet, rows are briefly missing during an overwrite, and a retried append duplicates
them. Here Spark writes each change to a new directory, and a small numbered version file then
commits it. The version file lists only the new directories for an append, and all of them for a
rewrite. Only `clean_up` deletes files. Only one process may write to a table at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.session import create_small_df, write_parquet
from quayside.sinks.files import Folder, TaskFolder, count_numbered_files

VERSIONS_DIR = "_versions"

# Change directories use partition-style names so that real partitions can be nested under them.
CHANGE_COLUMN = "quayside_change"

# Rewritten rows keep the ID of the change that first added them, so streams can still find them.
ORIGIN_COLUMN = "quayside_origin"

MAX_INCREMENTS = 32

# Change directories created by this process. These are the only ones it may delete.
_local_changes: set[str] = set()


class Part(NamedTuple):
    """An immutable directory of Parquet files. `schema` is its Spark schema as JSON.

    Its rows were first added in versions `oldest` through `newest`.
    """

    folder: str
    n_bytes: int
    schema: str
    oldest: int = 0
    newest: int = 0

    @property
    def partition(self) -> str | None:
        """The partition value of this part, or None if it is unpartitioned."""
        return self.folder.partition("/")[2].partition("=")[2] or None


class BatchId(NamedTuple):
    """Identifies a micro-batch by streaming query ID (stable across restarts) and batch number."""

    query: str
    number: int


class TableSnapshot(NamedTuple):
    """Table state after `n_versions` commits: its parts and each query's last committed batch."""

    n_versions: int = 0
    parts: tuple[Part, ...] = ()
    batches: dict[str, int] = {}

    def caught_up(self, folder: Folder | TaskFolder) -> TableSnapshot:
        n_versions = count_numbered_files(folder, _version_file, self.n_versions)
        versions, parts = [], self.parts
        for version_number in reversed(range(self.n_versions, n_versions)):
            versions.append(json.loads(folder.read_text(_version_file(version_number))))
            if not versions[-1]["is_append"]:
                parts = ()
                break
        parts += tuple(
            Part(*part) for version in reversed(versions) for part in version["parts"]
        )
        return (
            TableSnapshot(n_versions, parts, versions[0]["batches"])
            if versions
            else self
        )


class Table:
    """A versioned table at `path`. Pass `columns` to read it as empty before the first write.

    A write may include the ID of its micro-batch. Replaying that batch is then a no-op, which
    gives exactly-once output when `foreachBatch` retries. Multiple streams in one process may
    append through the same instance.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.folder = Folder(spark, path)
        self._listing = TableSnapshot()
        self._lock = threading.RLock()

    @property
    def parts(self) -> list[Part]:
        """The parts of the latest version, oldest first."""
        return list(self._latest().parts)

    @property
    def n_versions(self) -> int:
        return self._latest().n_versions

    def exists(self) -> bool:
        return self.folder.exists(VERSIONS_DIR)

    def create(self) -> None:
        """Initialise the table directory so that it can be streamed before the first commit."""
        self.folder.make(VERSIONS_DIR)

    def has_applied(self, batch_id: BatchId | None) -> bool:
        return bool(batch_id) and batch_id.number <= self._latest().batches.get(
            batch_id.query, -1
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version, which stays valid until the next `clean_up`."""
        return self.read_parts(self.parts)

    def read_parts(self, parts: Sequence[Part], with_origin: bool = False) -> DataFrame:
        """Read the given parts using the schema of the last one.

        The partition column is included only if every part has it. Set `with_origin` when reading
        rows to rewrite them: without ORIGIN_COLUMN, streaming readers will miss those rows.
        """
        if not parts:
            if self.columns is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            df = create_small_df(self.spark, [], self.columns)
            return df.withColumn(ORIGIN_COLUMN, F.lit("")) if with_origin else df
        partitioned_parts = [part for part in parts if part.partition]
        if 0 < len(partitioned_parts) < len(parts):
            unpartitioned_df = self.read_parts(
                [part for part in parts if not part.partition], with_origin
            )
            return unpartitioned_df.union(
                self.read_parts(partitioned_parts, with_origin).select(
                    *unpartitioned_df.columns
                )
            )
        schema = StructType.fromJson(json.loads(parts[-1].schema)).add(
            ORIGIN_COLUMN, "string"
        )
        reader = self.spark.read.schema(schema.add(CHANGE_COLUMN, "string")).option(
            "basePath", self.path
        )
        df = reader.parquet(*(self.folder / part.folder for part in parts))
        if with_origin:
            return df.withColumn(
                ORIGIN_COLUMN, F.coalesce(ORIGIN_COLUMN, CHANGE_COLUMN)
            ).drop(CHANGE_COLUMN)
        return df.drop(ORIGIN_COLUMN, CHANGE_COLUMN)

    def append(
        self, rows: DataFrame, batch_id: BatchId | None = None, rows_per_file: int = 0
    ) -> None:
        if not self.has_applied(batch_id):
            self.commit(
                self.stage(rows, rows_per_file=rows_per_file), batch_id=batch_id
            )

    def replace(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        if not self.has_applied(batch_id):
            old_parts = self.parts
            self.commit(self.stage(rows), old_parts, batch_id)

    def stage(
        self, rows: DataFrame, partition_by: str | None = None, rows_per_file: int = 0
    ) -> list[Part]:
        """Write rows to the table directory. They are not visible to readers until committed."""
        change_dir = f"{CHANGE_COLUMN}=c{uuid.uuid4().hex}"
        _local_changes.add(change_dir)
        write_parquet(rows, self.folder / change_dir, partition_by, rows_per_file)
        part_dirs = self._partitions(change_dir) if partition_by else [change_dir]
        self.columns = schema = StructType(
            [field for field in rows.schema if field.name != ORIGIN_COLUMN]
        )
        return [
            Part(name, self.folder.n_bytes(name), schema.json()) for name in part_dirs
        ]

    def commit(
        self,
        added: Sequence[Part],
        removed: Sequence[Part] = (),
        batch_id: BatchId | None = None,
    ) -> None:
        """Publish a new version that includes the `added` parts and excludes the `removed` ones."""
        with self._lock:
            (version_number, current_parts, batches), removed_parts = (
                self._latest(),
                set(removed),
            )
            if not removed_parts <= set(current_parts):
                raise RuntimeError(
                    f"another writer has replaced these rows of {self.path}"
                )
            min_version = min(
                (part.oldest for part in removed_parts), default=version_number
            )
            max_version = max(
                (part.newest for part in removed_parts), default=version_number
            )
            parts = [
                part._replace(oldest=min_version, newest=max_version) for part in added
            ]
            if removed_parts:
                parts += [part for part in current_parts if part not in removed_parts]
            version = {
                "number": version_number,
                "is_append": not removed_parts,
                "changes": sorted(
                    {_get_change_dir(part.folder).partition("=")[2] for part in added}
                ),
                "parts": sorted(parts, key=lambda part: part.newest),
                "batches": batches | dict([batch_id] if batch_id else []),
            }
            self.folder.publish_text(_version_file(version_number), json.dumps(version))

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions, failed writes and in-progress writes."""
        return [self.folder / name for name in self._unused()]

    def clean_up(self) -> list[str]:
        """Delete unreferenced directories written by this process, and return the remaining ones.

        Call this only when no write is in progress and no reader is using an earlier version.
        """
        for name in self._unused():
            if _get_change_dir(name) in _local_changes:
                self.folder.remove(name)
                if name != _get_change_dir(name) and not self._partitions(
                    _get_change_dir(name)
                ):
                    self.folder.remove(_get_change_dir(name))
        return self.unused_folders()

    def _unused(self) -> list[str]:
        active_dirs = {part.folder for part in self.parts}
        names = self.folder.names() if self.folder.exists() else []
        change_dirs = [
            name
            for name in names
            if name.startswith(CHANGE_COLUMN) and name not in active_dirs
        ]
        part_dirs = [
            name
            for change_dir in change_dirs
            for name in self._partitions(change_dir) or [change_dir]
        ]
        return [name for name in part_dirs if name not in active_dirs]

    def _partitions(self, change_dir: str) -> list[str]:
        return [
            f"{change_dir}/{name}"
            for name in self.folder.names(change_dir)
            if "=" in name
        ]

    def _latest(self) -> TableSnapshot:
        with self._lock:
            self._listing = self._listing.caught_up(self.folder)
            return self._listing


class KeyedTable(Table):
    """A merge-on-read table with one row per key, updated incrementally.

    `combine` reduces rows to one per key and must be commutative and associative, such as a sum
    or keeping the latest record. Increments are appended and combined at read time; the table is
    compacted only once there are MAX_INCREMENTS of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        columns: StructType | str | None = None,
    ):
        super().__init__(spark, path, columns)
        self.combine = combine

    def read(self) -> DataFrame:
        parts = self.parts
        df = self.read_parts(parts)
        return self.combine(df) if len(parts) > 1 else df

    def merge(self, increment_df: DataFrame, batch_id: BatchId | None = None) -> None:
        if len(parts := self.parts) < MAX_INCREMENTS:
            self.append(self.combine(increment_df), batch_id)
        else:
            self.replace(
                self.combine(increment_df.unionByName(self.read_parts(parts))), batch_id
            )


class MultiTableAppend:
    """Appends one batch to multiple tables, with recovery from a crash between commits.

    Staged parts are recorded in a write-ahead log in `folder` before any table is committed.
    """

    def __init__(self, folder: Folder, get_table: Callable[[str], Table]):
        self._folder = folder
        self._table_named = get_table

    def commit(self, staged_parts: dict[str, list[Part]], batch_id: BatchId) -> None:
        """Commit the staged parts, keyed by table name, in the given order."""
        commit_number = count_numbered_files(self._folder, str)
        self._folder.publish_text(
            str(commit_number), json.dumps([staged_parts, batch_id])
        )
        self.complete()

    def complete(self) -> None:
        """Finish the last commit if it was interrupted."""
        if n_commits := count_numbered_files(self._folder, str):
            staged_parts, raw_batch_id = json.loads(
                self._folder.read_text(str(n_commits - 1))
            )
            for name, parts in staged_parts.items():
                if not (table := self._table_named(name)).has_applied(
                    BatchId(*raw_batch_id)
                ):
                    table.commit(
                        [Part(*part) for part in parts], batch_id=BatchId(*raw_batch_id)
                    )


def _version_file(version: int) -> str:
    return f"{VERSIONS_DIR}/{version:012d}.json"


def _get_change_dir(part_dir: str) -> str:
    return part_dir.partition("/")[0]
