"""Read-time schema evolution for record tables whose parts have different reader schemas."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.avro_schema import (
    TIME_TYPES,
    AvroType,
    SchemaError,
    resolve_union_branch,
    default_value,
    parse_schema,
    require_readable,
    get_common_type,
    spark_type,
)
from quayside.operators.decoding import READER_SCHEMA
from quayside.sinks.table import Table


def get_reader_schema(df: DataFrame) -> str | None:
    """Return the Avro reader schema from the `record` column's metadata, if any."""
    return df.schema["record"].metadata.get(READER_SCHEMA)


def require_upgradable(records: Table, decoded: DataFrame) -> None:
    """Raise SchemaError unless all stored records can be read with the schema of `decoded`."""
    for stored_df in _read_by_schema_version(records):
        _conform_to_schema(stored_df, decoded)


def read_records(records: Table) -> DataFrame:
    """Read all stored records with the latest reader schema, using Avro schema resolution."""
    version_dfs = list(_read_by_schema_version(records)) or [records.read()]
    return reduce(
        DataFrame.unionByName,
        [_conform_to_schema(df, version_dfs[-1]) for df in version_dfs],
    )


def _read_by_schema_version(records: Table) -> Iterator[DataFrame]:
    for _, parts in groupby(records.parts, key=lambda part: part.schema):
        yield records.read_parts(list(parts)).drop("received_day")


def _conform_to_schema(stored_df: DataFrame, target_df: DataFrame) -> DataFrame:
    old_type = dict(stored_df.dtypes)["record"]
    new_type = dict(target_df.dtypes)["record"]
    old_schema = get_reader_schema(stored_df)
    new_schema = get_reader_schema(target_df)
    if (old_type, old_schema) == (new_type, new_schema):
        return stored_df
    if None in (old_schema, new_schema):
        raise SchemaError(f"the table holds records of {old_type}, not of {new_type}")
    old_avro_type = parse_schema(old_schema)
    new_avro_type = parse_schema(new_schema)
    require_readable(old_avro_type, new_avro_type, "the stored records")
    for schema, column_type in [(old_avro_type, old_type), (new_avro_type, new_type)]:
        if schema.is_recursive or spark_type(schema).simpleString() != column_type:
            raise SchemaError(
                "recursive or partial records cannot be upgraded; backfill instead"
            )
    record = _convert_value(F.col("record"), old_avro_type, new_avro_type)
    return stored_df.withColumn("record", record).withMetadata(
        "record", {READER_SCHEMA: new_schema}
    )


def _convert_value(value: Column, old_type: AvroType, new_type: AvroType) -> Column:
    """Convert a stored value from `old_type` to `new_type`, preserving nulls."""
    if old_type.kind == "null":
        return F.lit(None).cast(spark_type(new_type))
    if old_type.kind == "union":
        if member := get_common_type(old_type):
            return _convert_value(value, member, new_type)
        members = zip(spark_type(old_type).names, old_type.members)
        return F.coalesce(
            *(_convert_value(value[name], member, new_type) for name, member in members)
        )
    if new_type.kind == "union":
        if member := get_common_type(new_type):
            return _convert_value(value, old_type, member)
        branch = resolve_union_branch(old_type, new_type)
        null_type = AvroType("null")
        fields = [
            _convert_value(value, old_type if m is branch else null_type, m)
            for m in new_type.members
        ]
        return F.when(value.isNotNull(), F.struct(*fields).cast(spark_type(new_type)))
    if new_type.kind == "record":
        fields = [
            (
                _convert_value(value[old_field.name], old_field.type, field.type)
                if (old_field := old_type.source_of(field))
                else _typed_literal(
                    default_value(field.type, field.default), spark_type(field.type)
                )
            )
            for field in new_type.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields).cast(spark_type(new_type)))
    if new_type.kind == "array":
        return F.transform(
            value,
            lambda item: _convert_value(item, old_type.parts[0], new_type.parts[0]),
        )
    if new_type.kind == "map":
        return F.transform_values(
            value,
            lambda _, item: _convert_value(item, old_type.parts[0], new_type.parts[0]),
        )
    if old_type.logical == new_type.logical:
        return value.cast(spark_type(new_type))
    if new_type.logical in TIME_TYPES:
        return _from_epoch(
            value * TIME_TYPES[new_type.logical][2], spark_type(new_type)
        )
    raise SchemaError(
        "stored values cannot change their logical type; backfill instead"
    )


def _typed_literal(value: Any, data_type: DataType) -> Column:
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, StructType):
        return F.struct(
            *(
                _typed_literal(value.get(f.name), f.dataType).alias(f.name)
                for f in data_type
            )
        )
    if isinstance(data_type, ArrayType):
        return F.array(
            *(_typed_literal(item, data_type.elementType) for item in value)
        ).cast(data_type)
    if isinstance(data_type, MapType):
        pairs = [
            (F.lit(key), _typed_literal(item, data_type.valueType))
            for key, item in value
        ]
        return F.create_map(*(column for pair in pairs for column in pair)).cast(
            data_type
        )
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return _from_epoch(F.lit(value), data_type)
    return F.lit(value).cast(data_type)


def _from_epoch(epoch_offset: Column, data_type: DataType) -> Column:
    """Convert days or microseconds since the Unix epoch to a date or timestamp."""
    if isinstance(data_type, DateType):
        return F.date_from_unix_date(epoch_offset)
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(epoch_offset)
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL 1 MICROSECOND") * epoch_offset
    )
