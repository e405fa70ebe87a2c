"""Avro schema parsing, Spark type mapping and reader/writer compatibility checks.

Everything here runs once, while the query is being built, so an unusable schema fails before
any message is read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from decimal import Decimal
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SPARK_TYPES = {
    "null": NullType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
    "enum": StringType(),
    "fixed": BinaryType(),
}

# Date and timestamp logical types, mapped to (underlying Avro type, Spark type, multiplier to
# convert to Spark's unit of days or microseconds).
TIME_TYPES = {
    "date": ("int", DateType(), 1),
    "timestamp-millis": ("long", TimestampType(), 1000),
    "timestamp-micros": ("long", TimestampType(), 1),
    "local-timestamp-millis": ("long", TimestampNTZType(), 1000),
    "local-timestamp-micros": ("long", TimestampNTZType(), 1),
}

# Writer-to-reader type promotions allowed by the Avro specification.
PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}

NAMED_KINDS = ("record", "enum", "fixed")
MAX_DECIMAL_PRECISION = 38


class SchemaError(ValueError):
    """A schema is invalid, has no Spark type, or is incompatible with the reader schema."""


@dataclass(eq=False)
class AvroField:
    name: str
    type: AvroType
    aliases: tuple[str, ...] = ()
    has_default: bool = False
    default: Any = None


@dataclass(eq=False)
class AvroType:
    """An Avro schema node. `parts` holds a union's branches or an array's or map's item type."""

    kind: str
    names: tuple[str, ...] = ()
    fields: list[AvroField] = field(default_factory=list)
    parts: list[AvroType] = field(default_factory=list)
    symbols: tuple[str, ...] = ()
    default_symbol: str | None = None
    size: int = 0
    logical: str | None = None
    precision: int = 0
    scale: int = 0

    @property
    def members(self) -> list[AvroType]:
        """The union branches that are neither null nor truncated by a depth limit."""
        return [
            part for part in self.parts if part.kind != "null" and not part.is_cut_off
        ]

    @property
    def stored_fields(self) -> list[AvroField]:
        """The record fields that become output columns."""
        return [f for f in self.fields if not f.type.is_cut_off]

    @property
    def is_cut_off(self) -> bool:
        """Whether a depth limit truncates this type to at most null or an empty collection."""
        non_null_parts = [part for part in self.parts if part.kind != "null"]
        return self.kind == "too_deep" or (bool(non_null_parts) and not self.members)

    @property
    def is_recursive(self) -> bool:
        return any(nested in nested.descendants() for nested in self.descendants())

    @property
    def has_ranges(self) -> bool:
        """Whether well-formed bytes can still decode to an out-of-range value."""
        return any(avro_type.logical for avro_type in (self, *self.descendants()))

    def descendants(self) -> Iterator[AvroType]:
        seen, stack = set(), [self]
        while stack:
            parent = stack.pop()
            for child in (*parent.parts, *(f.type for f in parent.fields)):
                if child not in seen:
                    seen.add(child)
                    stack.append(child)
                    yield child

    def source_of(self, reader_field: AvroField) -> AvroField | None:
        """Return the writer field matching `reader_field` by name, falling back to its aliases."""
        fields_by_name = {f.name: f for f in self.fields}
        return next(
            (
                fields_by_name[name]
                for name in (reader_field.name, *reader_field.aliases)
                if name in fields_by_name
            ),
            None,
        )


def parse_schema(schema_json: str) -> AvroType:
    """Parse an Avro schema from JSON. A recursive schema produces a cyclic type graph."""
    try:
        return _parse_type(json.loads(schema_json), "", {})
    except (KeyError, TypeError, AttributeError, json.JSONDecodeError) as error:
        raise SchemaError(f"not a valid Avro schema: {error!r}") from error


def _parse_type(
    node: Any, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    if isinstance(node, list):
        return AvroType(
            "union",
            parts=[_parse_type(branch, namespace, named_types) for branch in node],
        )
    if isinstance(node, str):
        if node in SPARK_TYPES and node not in NAMED_KINDS:
            return AvroType(node)
        return named_types.get(f"{namespace}.{node}") or named_types[node]

    kind = node["type"]
    if kind in ("array", "map"):
        item_node = node["items" if kind == "array" else "values"]
        return AvroType(kind, parts=[_parse_type(item_node, namespace, named_types)])
    if kind not in NAMED_KINDS:
        return _apply_logical_type(_parse_type(kind, namespace, named_types), node)

    prefix, _, name = node["name"].rpartition(".")
    namespace = prefix or node.get("namespace", namespace)
    aliases = [alias.rpartition(".")[2] for alias in node.get("aliases", ())]
    schema = AvroType(kind, names=(name, *aliases))
    if kind == "fixed":
        schema = _apply_logical_type(replace(schema, size=node["size"]), node)
    elif kind == "enum":
        schema = replace(
            schema, symbols=tuple(node["symbols"]), default_symbol=node.get("default")
        )
    named_types[f"{namespace}.{name}" if namespace else name] = schema
    if kind == "record":
        schema.fields = [
            AvroField(
                field_node["name"],
                _parse_type(field_node["type"], namespace, named_types),
                tuple(field_node.get("aliases", ())),
                "default" in field_node,
                field_node.get("default"),
            )
            for field_node in node["fields"]
        ]
    return schema


def _apply_logical_type(schema: AvroType, node: dict) -> AvroType:
    """Apply a logical type, ignoring unknown or invalid ones as the Avro specification requires."""
    logical_type = node.get("logicalType")
    if logical_type in TIME_TYPES and TIME_TYPES[logical_type][0] == schema.kind:
        return replace(schema, logical=logical_type)
    if logical_type == "decimal" and schema.kind in ("bytes", "fixed"):
        precision = node.get("precision", 0)
        scale = node.get("scale", 0)
        if 0 < precision <= MAX_DECIMAL_PRECISION and 0 <= scale <= precision:
            return replace(
                schema, logical=logical_type, precision=precision, scale=scale
            )
    return schema


def limit_depth(
    schema: AvroType, max_depth: int, ancestors: tuple[AvroType, ...] = ()
) -> AvroType:
    """Unroll a recursive schema so each record type nests at most `max_depth` levels deep."""
    if ancestors.count(schema) >= max_depth:
        return AvroType("too_deep")
    if schema.kind == "record":
        ancestors = (*ancestors, schema)
    return replace(
        schema,
        fields=[
            replace(f, type=limit_depth(f.type, max_depth, ancestors))
            for f in schema.fields
        ],
        parts=[limit_depth(part, max_depth, ancestors) for part in schema.parts],
    )


def get_common_type(union: AvroType) -> AvroType | None:
    """Return the common type of a union's branches, or None if the union needs a struct."""
    members = union.members
    if len(members) < 2:
        return members[0] if members else AvroType("null")
    kinds = sorted(member.logical or member.kind for member in members)
    if kinds == ["int", "long"]:
        return AvroType("long")
    return AvroType("double") if kinds == ["double", "float"] else None


def spark_type(schema: AvroType) -> DataType:
    """Convert a non-recursive schema to a Spark type, matching Spark's own Avro data source."""
    if schema.logical == "decimal":
        return DecimalType(schema.precision, schema.scale)
    if schema.logical:
        return TIME_TYPES[schema.logical][1]
    if schema.kind == "array":
        return ArrayType(spark_type(schema.parts[0]))
    if schema.kind == "map":
        return MapType(StringType(), spark_type(schema.parts[0]))
    if schema.kind == "record":
        columns = [(f.name, f.type) for f in schema.stored_fields]
    elif schema.kind == "union":
        if common_type := get_common_type(schema):
            return spark_type(common_type)
        columns = [(f"member{i}", member) for i, member in enumerate(schema.members)]
    else:
        return SPARK_TYPES[schema.kind]
    return StructType(
        [StructField(name, spark_type(avro_type)) for name, avro_type in columns]
    )


def default_value(schema: AvroType, default: Any) -> Any:
    """Convert a field's JSON default to a value of its Spark type; dates and times stay numeric."""
    if default is None:
        return None
    if schema.kind == "union":
        value = default_value(schema.members[0], default)
        return value if get_common_type(schema) else {"member0": value}
    if schema.kind == "record":
        field_defaults = {f.name: f.default for f in schema.fields} | default
        return {
            f.name: default_value(f.type, field_defaults[f.name]) for f in schema.fields
        }
    if schema.kind == "array":
        return [default_value(schema.parts[0], item) for item in default]
    if schema.kind == "map":
        return [
            (key, default_value(schema.parts[0], item)) for key, item in default.items()
        ]
    if schema.logical == "decimal":
        return Decimal(
            f"{int.from_bytes(default.encode('latin-1'), signed=True)}E-{schema.scale}"
        )
    if schema.logical:
        return default * TIME_TYPES[schema.logical][2]
    if schema.kind in ("bytes", "fixed"):
        return default.encode("latin-1")
    return float(default) if schema.kind in ("float", "double") else default


def resolve_union_branch(
    writer: AvroType, union: AvroType, in_progress: tuple = ()
) -> AvroType | None:
    """Return the reader union's branch for `writer`, preferring an exact match to a promotion."""
    compatible_branches = [
        branch
        for branch in union.parts
        if (not writer.names or writer.names[0] in branch.names)
        and can_read(writer, branch, in_progress)
    ]
    return min(
        compatible_branches, key=lambda branch: branch.kind != writer.kind, default=None
    )


def can_read(writer: AvroType, reader: AvroType, in_progress: tuple = ()) -> bool:
    """Return whether every `writer` value resolves to `reader` under Avro schema resolution.

    `in_progress` holds the record pairs already being compared, to prevent infinite recursion.
    """
    if writer is reader or writer.kind == "too_deep" or (writer, reader) in in_progress:
        return True
    if writer.kind == "union":
        return all(can_read(branch, reader, in_progress) for branch in writer.parts)
    if reader.kind == "union":
        return resolve_union_branch(writer, reader, in_progress) is not None
    if writer.logical and reader.logical:
        same_unit = (writer.logical, writer.scale) == (reader.logical, reader.scale)
        if not same_unit or writer.precision > reader.precision:
            return False
    if writer.kind != reader.kind:
        return reader.kind in PROMOTIONS.get(writer.kind, ())
    if writer.kind == "record":
        return not problem_fields(writer, reader, in_progress)
    if writer.kind == "enum":
        return reader.default_symbol is not None or set(writer.symbols) <= set(
            reader.symbols
        )
    if writer.parts:
        return can_read(writer.parts[0], reader.parts[0], in_progress)
    return writer.size == reader.size


def problem_fields(
    writer: AvroType, reader: AvroType, in_progress: tuple = ()
) -> list[str]:
    """Return sorted names of reader fields that are incompatible, or missing with no default."""
    in_progress = (*in_progress, (writer, reader))

    def is_resolvable(reader_field: AvroField) -> bool:
        writer_field = writer.source_of(reader_field)
        return (
            can_read(writer_field.type, reader_field.type, in_progress)
            if writer_field
            else reader_field.has_default
        )

    return sorted(f.name for f in reader.fields if not is_resolvable(f))


def require_readable(writer: AvroType, reader: AvroType, label: str) -> None:
    """Raise SchemaError listing the incompatible fields if `reader` cannot read `writer`."""
    if not can_read(writer, reader):
        fields = ", ".join(problem_fields(writer, reader)) or "the top-level type"
        raise SchemaError(f"the reader schema cannot resolve {label}: check {fields}")
