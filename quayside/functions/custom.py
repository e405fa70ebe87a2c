"""Apply a user-defined Python decoder to a column and validate results against a declared type."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, datetime
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_type

from quayside.functions.batched import make_arrow_udf

LONE_SURROGATE = re.compile("[\ud800-\udfff]")

# Python types accepted for each Spark type. Arrow would silently coerce others, e.g. 1.5 to 1.
COMPATIBLE_TYPES = {
    BooleanType: (bool,),
    FloatType: (float, int),
    DoubleType: (float, int),
    DecimalType: (Decimal, int),
    BinaryType: (bytes, bytearray),
    DateType: (date,),
    TimestampType: (datetime,),
    TimestampNTZType: (datetime,),
}
INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}


def apply_decoder(
    payload: Column,
    decoder_factory: Callable[[], Callable[[Any], Any]],
    record_type: DataType,
) -> Column:
    """Decode each payload with a decoder that `decoder_factory` creates once per task.

    The result is null if the decoder raises or its output does not match `record_type`. MemoryError
    and RecursionError do not imply a malformed message, so they fail the task, as does any error
    in `decoder_factory`.
    """
    convert = _make_converter(record_type, nullable=False)
    result_type = ArrayType(record_type).toNullable().elementType
    arrow_type = to_arrow_type(result_type)

    def try_decode(decode: Callable[[Any], Any], value: Any) -> Any:
        try:
            return None if value is None else convert(decode(value))
        except (MemoryError, RecursionError):
            raise
        except Exception:
            return None

    def decode_custom(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = decoder_factory()
        for payloads in batches:
            yield _to_arrow(
                [try_decode(decode, value) for value in payloads.to_pylist()],
                arrow_type,
            )

    return make_arrow_udf(decode_custom, result_type)(payload)


def storable_text(text: str) -> str:
    """Replace lone surrogates with U+FFFD so the text encodes as UTF-8. Raises on non-strings."""
    return text if str.isascii(text) else LONE_SURROGATE.sub("\ufffd", text)


def _make_converter(data_type: DataType, nullable: bool) -> Callable[[Any], Any]:
    """Build a function that converts a value for Arrow, raising if it doesn't match `data_type`."""
    if nullable:
        convert = _make_converter(data_type, nullable=False)
        return lambda value: None if value is None else convert(value)
    if isinstance(data_type, StringType):
        return storable_text
    if isinstance(data_type, ArrayType):
        convert = _make_converter(data_type.elementType, data_type.containsNull)
        return lambda items: [
            convert(item) for item in _require_exact_type(items, (list, tuple))
        ]
    if isinstance(data_type, MapType):
        convert_key = _make_converter(data_type.keyType, nullable=False)
        convert = _make_converter(data_type.valueType, data_type.valueContainsNull)
        return lambda entries: [
            (convert_key(key), convert(value)) for key, value in entries.items()
        ]
    if isinstance(data_type, StructType):
        field_converters = [
            (f.name, _make_converter(f.dataType, f.nullable)) for f in data_type
        ]

        def convert_struct(value: dict | tuple) -> dict:
            if isinstance(value, tuple):
                value = dict(zip(data_type.names, value, strict=True))
            return {
                name: convert(value.get(name)) for name, convert in field_converters
            }

        return convert_struct
    if type(data_type) in INTEGER_BITS:
        limit = 1 << INTEGER_BITS[type(data_type)] - 1

        def validate_integer(value: Any) -> int:
            if type(value) is not int or not -limit <= value < limit:
                raise ValueError("not an integer of this size")
            return value

        return validate_integer
    if type(data_type) not in COMPATIBLE_TYPES:
        raise TypeError(f"a decoder cannot return {data_type.simpleString()}")
    allowed_types = COMPATIBLE_TYPES[type(data_type)]
    return lambda value: _require_exact_type(value, allowed_types)


def _require_exact_type(value: Any, allowed_types: tuple[type, ...]) -> Any:
    if type(value) not in allowed_types:
        raise TypeError(f"unexpected {type(value).__name__}")
    return value


def _to_arrow(values: list, arrow_type: pa.DataType) -> pa.Array:
    """Convert a batch to Arrow, bisecting on failure to null out values that overflow the type."""
    try:
        return pa.array(values, arrow_type)
    except (pa.ArrowException, OverflowError, TypeError):
        if len(values) == 1:
            return pa.nulls(1, arrow_type)
        halves = values[: len(values) // 2], values[len(values) // 2 :]
        return pa.concat_arrays([_to_arrow(half, arrow_type) for half in halves])
