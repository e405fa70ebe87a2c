"""Registry of named Avro schemas. A magic byte identifies each version of a subject."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from quayside.session import collect_small

REGISTRY_SCHEMA = "schema_name string, subject string, magic int, definition string"
MAX_SCHEMAS = 10_000


class RegisteredSchema(NamedTuple):
    schema_name: str
    subject: str
    magic: int | None
    definition: str


class SchemaRegistry:
    """In-memory schema lookup, loaded at query build time since schemas determine column types."""

    def __init__(self, schemas: Iterable[RegisteredSchema]):
        self._schemas = {schema.schema_name: schema for schema in schemas}

    @classmethod
    def from_table(cls, registry_df: DataFrame) -> SchemaRegistry:
        rows = collect_small(
            registry_df.select(*RegisteredSchema._fields), MAX_SCHEMAS, "schemas"
        )
        return cls(RegisteredSchema(*row) for row in rows)

    def __contains__(self, name: str | None) -> bool:
        return name in self._schemas

    def __getitem__(self, name: str) -> RegisteredSchema:
        return self._schemas[name]

    def of_subject(self, subject: str) -> list[RegisteredSchema]:
        return [
            schema for schema in self._schemas.values() if schema.subject == subject
        ]

    def writers(self, subject: str) -> dict[int, str]:
        """Return the writer schema definitions for a subject, keyed by magic byte."""
        return {
            s.magic: s.definition
            for s in self.of_subject(subject)
            if s.magic is not None
        }
