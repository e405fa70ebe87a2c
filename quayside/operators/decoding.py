"""Decoders: functions that add `record` and `error` to a table or stream of messages.

Exactly one of the two is null in each row, so a bad message never stops a job. Decoders stack: one
applied to the output of another reads its `record` in place of `body`, and keeps its errors. None
of them shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quayside.functions import avro
from quayside.functions.avro_schema import AvroType, limit_depth, parse_schema
from quayside.functions.binary import first_byte
from quayside.functions.custom import apply_decoder
from quayside.functions.text import CHARSETS, UTF_8, to_text

Decoder = Callable[[DataFrame], DataFrame]

NULL_BODY = "null_body"
EMPTY_BODY = "empty_body"
BAD_MAGIC = "bad_magic"
MALFORMED = "malformed"

# The key under which a `record` column's metadata holds the Avro schema that it was read with.
READER_SCHEMA = "avro_schema"


def decode_raw(messages: DataFrame) -> DataFrame:
    """The record is the body, unchanged."""
    return _with_decoded_record(messages, F.col(_get_payload_column(messages)))


def decode_text(messages: DataFrame, charset: str | Column = UTF_8) -> DataFrame:
    """The record is the body as a string. Ill-formed bytes become U+FFFD and reject nothing."""
    if isinstance(charset, str) and charset not in CHARSETS:
        raise ValueError(f"charset must be one of {', '.join(CHARSETS)}")
    return _with_decoded_record(
        messages, to_text(F.col(_get_payload_column(messages)), F.lit(charset))
    )


def unframe(messages: DataFrame, magic: int | Column = 0) -> DataFrame:
    """The record is all bytes after the first, which must equal `magic`. Adds that column."""
    checked = _check_magic_byte(messages, [magic])
    return checked.withColumn("record", F.expr("substr(record, 2)"))


def decode_avro(
    messages: DataFrame,
    schema: str,
    reader: str | None = None,
    *,
    magic: int | Column | None = None,
    fields: Sequence[str] | None = None,
    max_depth: int | None = None,
    as_tree: bool = False,
    count_trailing: bool = False,
) -> DataFrame:
    """The record is one bare Avro datum written with `schema`. Bytes after it are ignored.

    Args:
        reader: a compatible schema to resolve the records to. An incompatible one is refused.
        magic: a byte that must precede the datum.
        fields: the only fields to return. With none, the record is `true`.
        max_depth: nest a recursive schema this many levels deep, and reject deeper messages.
        as_tree: return a recursive record, at any depth, as a flat array of its nodes.
        count_trailing: add `n_trailing`, the number of bytes left unread.
    """
    if magic is not None:
        messages = unframe(messages, magic)
    reader = reader or schema
    shape = avro.build_output_spec(_load_schema(reader, max_depth), fields, as_tree)
    outcome = avro.read_records(
        F.col(_get_payload_column(messages)), _load_schema(schema, max_depth), shape
    )
    return _with_avro_result(messages, outcome, reader, count_trailing)


def decode_versioned(
    messages: DataFrame,
    writers: Mapping[int, str],
    reader: str,
    *,
    fields: Sequence[str] | None = None,
    max_depth: int | None = None,
    as_tree: bool = False,
    count_trailing: bool = False,
) -> DataFrame:
    """Like `decode_avro`, with the first byte choosing among `writers`. Adds the column `magic`.

    Every version is resolved to `reader`: fields match by name or alias, numbers widen, absent
    fields take their defaults and surplus ones are dropped.
    """
    messages = _check_magic_byte(messages, list(writers))
    versions = {
        magic: _load_schema(schema, max_depth) for magic, schema in writers.items()
    }
    shape = avro.build_output_spec(_load_schema(reader, max_depth), fields, as_tree)
    outcome = avro.read_versioned_records(F.col("record"), versions, shape)
    return _with_avro_result(messages, outcome, reader, count_trailing)


def decode_with(
    messages: DataFrame, decode: Callable[[Any], Any], record_type: DataType | str
) -> DataFrame:
    """The record is what a Python function makes of the body.

    A message is malformed if the function raises, or if its result is not of `record_type`, where
    a struct is a dict or a tuple. Nothing is coerced. Prefer `parse_with` if built-ins can do it.
    """
    return decode_with_factory(messages, lambda: decode, record_type)


def decode_with_factory(
    messages: DataFrame,
    factory: Callable[..., Callable[[Any], Any]],
    record_type: DataType | str,
    **settings: Any,
) -> DataFrame:
    """Like `decode_with`, for a function that is costly to set up or cannot be shipped.

    `factory(**settings)` builds it once in each task. If that fails, so does the job.
    """
    if isinstance(record_type, str):
        record_type = DataType.fromDDL(record_type)
    build = partial(factory, **settings)
    return parse_with(
        messages, lambda payload: apply_decoder(payload, build, record_type)
    )


def parse_with(messages: DataFrame, parser: Callable[[Column], Column]) -> DataFrame:
    """The record is a column expression of the body. Null marks the message as malformed.

    The expression must not throw, so build it from the `try_` functions.
    """
    parsed = _with_decoded_record(
        messages, parser(F.col(_get_payload_column(messages)))
    )
    return parsed.withColumns(
        {
            "record": F.expr("if(error IS NULL, record, null)"),
            "error": F.expr(
                f"coalesce(error, if(record IS NULL, '{MALFORMED}', null))"
            ),
        }
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """The messages that gave a record, without their bytes."""
    return decoded.filter("error IS NULL").drop("body", "error")


def rejected(decoded: DataFrame) -> DataFrame:
    """The other messages, with their bytes and their error."""
    return decoded.filter("error IS NOT NULL").drop("record")


def records(decoded: DataFrame, *envelope: str) -> DataFrame:
    """The fields of the accepted records as columns, after the chosen columns of their messages."""
    return decoded.filter("error IS NULL").select(*envelope, "record.*")


def _get_payload_column(messages: DataFrame) -> str:
    return "record" if "record" in messages.columns else "body"


def _upstream_error_expr(messages: DataFrame) -> str:
    return (
        "error"
        if "record" in messages.columns
        else f"if(body IS NULL, '{NULL_BODY}', null)"
    )


def _with_decoded_record(messages: DataFrame, record: Column) -> DataFrame:
    return messages.withColumns(
        {"record": record, "error": F.expr(_upstream_error_expr(messages))}
    )


def _check_magic_byte(
    messages: DataFrame, expected: Sequence[int | Column]
) -> DataFrame:
    payload = _get_payload_column(messages)
    is_expected = F.substring(payload, 1, 1).isin(
        [F.unhex(F.hex(F.lit(n))) for n in expected]
    )
    error = F.coalesce(
        F.expr(_upstream_error_expr(messages)),
        F.when(F.length(payload) == 0, EMPTY_BODY).when(~is_expected, BAD_MAGIC),
    )
    record = F.when(is_expected, F.col(payload))
    return messages.withColumns(
        {"magic": first_byte(payload), "record": record, "error": error}
    )


def _load_schema(definition: str, max_depth: int | None) -> AvroType:
    if max_depth is not None and max_depth < 1:
        raise ValueError("max_depth must be at least 1")
    schema = parse_schema(definition)
    return schema if max_depth is None else limit_depth(schema, max_depth)


def _with_avro_result(
    messages: DataFrame, outcome: Column, reader: str, trailing: bool
) -> DataFrame:
    error = f"coalesce({_upstream_error_expr(messages)}, if(avro.n_trailing IS NULL, '{MALFORMED}', null))"
    return messages.withColumn("avro", outcome).select(
        *(name for name in messages.columns if name not in ("record", "error")),
        F.col("avro.record").alias("record", metadata={READER_SCHEMA: reader}),
        F.expr(f"{error} AS error"),
        *(["avro.n_trailing"] if trailing else []),
    )
