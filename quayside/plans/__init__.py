"""Ready-made jobs. Each takes a session and a folder of tables (see `catalog`), and returns its
result as a DataFrame. Tables that a job writes go to a new folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "ingest",
    "decode",
    "upkeep",
    "delivery",
    "quality",
    "traffic",
    "receivers",
    "streams",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def reference_sql() -> dict[str, str]:
    """Return DuckDB reference queries keyed by job name, for jobs that can be expressed in SQL."""
    files = sorted(
        (resources.files(__name__) / "sql").iterdir(), key=lambda file: file.name
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
