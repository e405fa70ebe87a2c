"""Column functions that decode unframed Avro records.

These replace `from_avro`, which needs an extra jar, takes a single writer schema and cannot
report the number of trailing bytes. Each returns `struct<record, n_trailing>`, which is null
when the payload is null or malformed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import BooleanType, DataType, IntegerType, StructType

from quayside.functions import avro_arrays, avro_trees
from quayside.functions.avro_arrays import Cursor
from quayside.functions.avro_schema import (
    AvroType,
    SchemaError,
    require_readable,
    spark_type,
)
from quayside.functions.batched import make_arrow_udf


@dataclass(frozen=True)
class OutputSpec:
    """Maps a reader schema to a column. If `record_type` is None, records decode to `true`."""

    reader: AvroType
    record_type: DataType | None
    read: Callable[[Cursor, AvroType], pa.Array]


def build_output_spec(
    reader: AvroType, fields: Sequence[str] | None = None, as_tree: bool = False
) -> OutputSpec:
    """Build a spec that projects `fields`, optionally flattening recursive records to node arrays.

    Catalyst cannot prune columns inside a UDF, so callers list the fields they need. Fields with
    range checks are always decoded, so projection never changes which messages are accepted.
    """
    is_tree = reader.is_recursive
    if is_tree and not (as_tree and reader.kind == "record"):
        raise SchemaError(
            "a recursive schema needs a depth limit, or must be decoded as a tree"
        )
    decode_schema = output_schema = (
        avro_trees.node_record(reader) if is_tree else reader
    )
    if fields is not None:
        if unknown_fields := set(fields) - {
            f.name for f in decode_schema.stored_fields
        }:
            raise SchemaError(
                f"the reader schema has no field {', '.join(sorted(unknown_fields))}"
            )
        decode_fields = [
            f for f in decode_schema.fields if f.name in fields or f.type.has_ranges
        ]
        decode_schema = replace(decode_schema, fields=decode_fields)
        output_schema = replace(
            decode_schema, fields=[f for f in decode_fields if f.name in fields]
        )

    def project(values: pa.Array) -> pa.Array:
        if len(output_schema.fields) == len(decode_schema.fields):
            return values
        columns = [values.field(f.name) for f in output_schema.stored_fields]
        return avro_arrays.build_struct_array(columns, output_schema, len(values))

    def read_batch(cursor: Cursor, writer: AvroType) -> pa.Array:
        if is_tree and decode_schema.fields:
            return avro_trees.read_nodes(cursor, writer, decode_schema, project)
        return project(avro_arrays.read(cursor, writer, decode_schema))

    if output_schema.kind == "record" and not output_schema.stored_fields:
        return OutputSpec(reader, None, read_batch)
    return OutputSpec(
        reader,
        (avro_trees.tree_type if is_tree else spark_type)(output_schema),
        read_batch,
    )


def read_records(payload: Column, writer: AvroType, spec: OutputSpec) -> Column:
    """Decode payloads that share one writer schema."""
    require_readable(writer, spec.reader, "the writer schema")
    return _decode(payload, spec.record_type, lambda cursor: spec.read(cursor, writer))


def read_versioned_records(
    body: Column, writers: Mapping[int, AvroType], spec: OutputSpec
) -> Column:
    """Decode all versions in one pass, selecting the writer schema by the leading magic byte."""
    for magic_byte, writer in writers.items():
        require_readable(
            writer, spec.reader, f"the writer schema with magic byte {magic_byte}"
        )
    writers_by_magic = dict(writers) or {-1: spec.reader}

    def read_batch(cursor: Cursor) -> pa.Array:
        return avro_arrays.read_by_writer_index(
            cursor, cursor.data[cursor.advance(1)], writers_by_magic, spec.read
        )

    return _decode(body, spec.record_type, read_batch)


def _decode(
    payload: Column,
    record_type: DataType | None,
    read_batch: Callable[[Cursor], pa.Array],
) -> Column:
    def decode_avro(payloads: pa.Array) -> pa.Array:
        cursor = Cursor.over(payloads)
        values = read_batch(cursor)
        if record_type is None:
            values = pa.repeat(True, len(payloads))
        n_trailing = (cursor.end - cursor.at).astype(np.int32)
        return pa.StructArray.from_arrays(
            [values, n_trailing],
            ["record", "n_trailing"],
            mask=pa.array(cursor.malformed),
        )

    result_type = StructType().add(
        "record", BooleanType() if record_type is None else record_type
    )
    return make_arrow_udf(decode_avro, result_type.add("n_trailing", IntegerType()))(
        payload
    )
