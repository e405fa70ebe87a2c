"""Utilities for working with small files on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI, which resolves identically in every process."""
        return self._files.makeQualified(self._to_path(self / name)).toUri().toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._to_path(self / name))

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._to_path(self / name))

    def names(self, name: str = "") -> list[str]:
        entries = self._files.listStatus(self._to_path(self / name))
        return sorted(entry.getPath().getName() for entry in entries)

    def n_bytes(self, name: str = "") -> int:
        return self._files.getContentSummary(self._to_path(self / name)).getLength()

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._to_path(self / name))

    def move(self, name: str, new_name: str) -> None:
        source = self._to_path(self / name)
        target = self._to_path(self / new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(f"cannot move {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        self._files.delete(self._to_path(self / name), True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. Fails if the file already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.tmp"
        stream = self._files.create(self._to_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class TaskFolder:
    """A directory accessed through PyArrow in a Python task, using the URI from `Folder.uri`."""

    def __init__(self, uri: str):
        self.files, self.path = pyarrow.fs.FileSystem.from_uri(
            uri.replace("s3a:", "s3:", 1)
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return (
            self.files.get_file_info(self / name).type != pyarrow.fs.FileType.NotFound
        )

    def open(self, name: str) -> pa.NativeFile:
        return self.files.open_input_file(self / name)

    def read_text(self, name: str) -> str:
        with self.open(name) as file:
            return file.read().decode()

    def parquet_files(self, name: str) -> list[str]:
        entries = self.files.get_file_info(pyarrow.fs.FileSelector(self / name))
        visible_files = (e.base_name for e in entries if e.base_name[0] not in "._")
        return sorted(
            f"{name}/{file}" for file in visible_files if file.endswith(".parquet")
        )


def count_numbered_files(
    folder: Folder | TaskFolder, get_file_name: Callable[[int], str], min_count: int = 0
) -> int:
    """Count the files numbered 0, 1, 2, ... by exponential search, avoiding a directory listing."""
    count, step = min_count, 1
    while step:
        if folder.exists(get_file_name(count + step - 1)):
            count, step = count + step, step * 2
        else:
            step //= 2
    return count
