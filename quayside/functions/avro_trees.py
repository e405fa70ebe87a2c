"""Decode recursive Avro records of any depth into flat arrays of nodes.

Nodes are listed in serialization order. Fields that only contain child nodes are replaced by the
children's `parent_no` and `parent_field`. Any other recursive field is kept as raw Avro bytes, so
no data is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions import avro_arrays
from quayside.functions.avro_arrays import Cursor
from quayside.functions.avro_offsets import make_skipper
from quayside.functions.avro_schema import AvroType, spark_type

NODE_COLUMNS = {
    "node_no": IntegerType(),
    "parent_no": IntegerType(),
    "parent_field": StringType(),
    "depth": IntegerType(),
    "n_children": IntegerType(),
}

# A node's location is [node number, parent number, parent field index, depth, *field offsets].
N_LINK_COLUMNS = 4


def node_record(schema: AvroType) -> AvroType:
    """Return the schema of a single node of a recursive record, without its children."""
    node_fields = [
        field for field in schema.fields if not _is_node_container(field.type, schema)
    ]
    bytes_type = AvroType("bytes")
    return replace(
        schema,
        fields=[
            replace(f, type=bytes_type) if f.type.is_recursive else f
            for f in node_fields
        ],
    )


def tree_type(node: AvroType) -> DataType:
    columns = {**NODE_COLUMNS, "fields": spark_type(node)}
    return ArrayType(StructType([StructField(*column) for column in columns.items()]))


def read_nodes(
    cursor: Cursor,
    writer_schema: AvroType,
    node: AvroType,
    project: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Read one tree per cursor position, resolving each node's fields against the `node` schema."""
    rows, locations = _locate_nodes(cursor, writer_schema)
    node_no, parent_no, parent_field_idx, depth = (
        locations[:, :N_LINK_COLUMNS].astype(np.int32).T
    )
    field_offsets = locations[:, N_LINK_COLUMNS:]

    field_arrays = []
    for field in node.fields:
        writer_field = writer_schema.source_of(field)
        if writer_field is None:
            field_arrays.append(avro_arrays.build_default_array(field, len(rows)))
            continue
        index = writer_schema.fields.index(writer_field)
        buffer_order = np.argsort(field_offsets[:, index], kind="stable")
        start = field_offsets[buffer_order, index]
        stop = field_offsets[buffer_order, index + 1]
        if writer_field.type.is_recursive:
            column = avro_arrays.extract_byte_ranges(cursor.data, start, stop)
        else:
            column = avro_arrays.read(
                cursor.select(rows, start), writer_field.type, field.type
            )
        field_arrays.append(column.take(np.argsort(buffer_order, kind="stable")))

    is_root = parent_no < 0
    parent_indices = (np.arange(len(rows)) - node_no + parent_no)[~is_root]
    columns = [
        node_no,
        pa.array(parent_no, mask=is_root),
        pa.array([field.name for field in writer_schema.fields]).take(
            pa.array(parent_field_idx, mask=is_root)
        ),
        depth,
        np.bincount(parent_indices, minlength=len(rows)).astype(np.int32),
        project(avro_arrays.build_struct_array(field_arrays, node, len(rows))),
    ]
    nodes = pa.StructArray.from_arrays(columns, [*NODE_COLUMNS, "fields"])
    return pa.ListArray.from_arrays(
        avro_arrays.list_offsets(rows, len(cursor.at)), nodes
    )


def _is_node_container(avro_type: AvroType, node: AvroType) -> bool:
    """Return whether a type is an array of nodes, a nullable node or a nullable array of nodes."""
    if avro_type.kind == "union":
        return len(avro_type.members) == 1 and _is_node_container(
            avro_type.members[0], node
        )
    return avro_type is node or (
        avro_type.kind == "array" and avro_type.parts[0] is node
    )


def _locate_nodes(cursor: Cursor, schema: AvroType) -> tuple[np.ndarray, np.ndarray]:
    nodes: list[list[int]] = []
    ancestors: list[list[int]] = []

    def scan_node(body: memoryview, offset: int) -> int:
        parent = ancestors[-1]
        node = [
            len(nodes),
            parent[0],
            len(parent) - N_LINK_COLUMNS - 1,
            len(ancestors),
            offset,
        ]
        nodes.append(node)
        ancestors.append(node)
        for skip_field in field_skippers:
            offset = skip_field(body, offset)
            node.append(offset)
        ancestors.pop()
        return offset

    def scan_tree(body: memoryview, offset: int, locations: list) -> int:
        nodes.clear()
        ancestors[:] = [[-1]]
        offset = scan_node(body, offset)
        locations.extend(chain.from_iterable(nodes))
        return offset

    field_skippers = [
        make_skipper(
            field.type,
            {schema: scan_node} if _is_node_container(field.type, schema) else {},
        )
        for field in schema.fields
    ]
    rows, locations = cursor.locate(scan_tree)
    width = N_LINK_COLUMNS + len(field_skippers) + 1
    return rows[::width], np.fromiter(locations, np.int64, len(locations)).reshape(
        -1, width
    )
