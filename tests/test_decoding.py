"""Tests for raw, text, framed and custom decoding."""

import gzip
import random
import threading
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside import (
    accepted,
    decode_raw,
    decode_text,
    decode_with,
    decode_with_factory,
    parse_with,
    rejected,
    unframe,
)
from quayside.functions.documents import read_document
from quayside.functions.text import CHARSETS, is_well_formed
from quayside.session import overriding
from tests.support.rows import make_messages_df, outcomes


def test_decode_raw_preserves_bytes(spark):
    bodies = [b"\x00\xff", b"", None]
    assert outcomes(decode_raw(make_messages_df(spark, bodies))) == [
        b"\x00\xff",
        b"",
        "null_body",
    ]


def test_unframe_distinguishes_ascii_digit_from_byte_value(spark):
    unframed_df = unframe(
        make_messages_df(spark, [b"2hi", b"2", b"\x02hi", b"", None]), ord("2")
    )
    assert outcomes(unframed_df) == [b"hi", b"", "bad_magic", "empty_body", "null_body"]


def test_magic_byte_is_unsigned(spark):
    unframed_df = unframe(
        make_messages_df(spark, [bytes([n, 7]) for n in range(256)]), 0xFE
    )
    assert all(row.magic == row.seq for row in unframed_df.collect())
    assert [row.seq for row in accepted(unframed_df).collect()] == [0xFE]


@pytest.mark.parametrize("charset", CHARSETS)
def test_invalid_byte_replacement_matches_python(spark, charset):
    # Generate deliberately corrupt text from the boundary bytes of UTF-8 and UTF-16 ranges.
    rng = random.Random(1)
    boundary_bytes = bytes.fromhex("0041808f909fa0bfc0c2d8dbdcdfe0edeff0f4f5feff")
    bodies = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(9))) for _ in range(20_000)
    ]
    bodies.append(b"a\x00" * 300_000 + b"\x00\xd8")
    expected = [body.decode(charset, "replace") for body in bodies]
    messages_df = make_messages_df(spark, bodies)

    assert outcomes(decode_text(messages_df, charset)) == expected
    valid_rows = (
        messages_df.filter(is_well_formed(F.col("body"), F.lit(charset)))
        .select("seq")
        .collect()
    )
    assert {seq for (seq,) in valid_rows} == {
        seq for seq, text in enumerate(expected) if text.encode(charset) == bodies[seq]
    }


def test_rejects_unsupported_charset(spark):
    with pytest.raises(ValueError, match="charset"):
        decode_text(make_messages_df(spark, []), "KOI8-R")


def test_chained_decoders_preserve_first_error(spark):
    messages_df = make_messages_df(spark, [b"\x0012", b"\x00x", b"\x0112", b"", None])
    numbers_df = parse_with(
        decode_text(unframe(messages_df)), lambda text: text.try_cast("int")
    )
    doubled_df = decode_with(numbers_df, lambda number: 2 * number, "bigint")
    assert outcomes(doubled_df) == [
        24,
        "malformed",
        "bad_magic",
        "empty_body",
        "null_body",
    ]
    assert {row.body for row in rejected(doubled_df).collect()} == {
        b"\x00x",
        b"\x0112",
        b"",
        None,
    }


def test_parser_does_not_clear_existing_error(spark):
    parsed_df = parse_with(make_messages_df(spark, [None, b""]), lambda _: F.lit(1))
    assert outcomes(parsed_df) == ["null_body", 1]


def test_decoder_error_or_schema_mismatch_rejects_only_affected_message(spark):
    valid_record = {
        "n": 1,
        "price": Decimal("1.50"),
        "day": date(2024, 3, 4),
        "tags": ["a"],
    }
    invalid_records = [
        {"n": 1.0},
        {"n": True},
        {"n": "1"},
        {"n": 2**31},
        {"price": Decimal("123.00")},
        {"price": Decimal("1.505")},
        {"day": "2024-03-04"},
        {"tags": "ab"},
        {"tags": [b"a"]},
        (1, 2),
        None,
    ]
    results = [valid_record, tuple(valid_record.values()), *invalid_records]
    decoded_df = decode_with(
        make_messages_df(spark, [bytes([n]) for n in range(len(results) + 1)]).coalesce(
            1
        ),
        lambda body: results[body[0]],
        "n int, price decimal(4, 2), day date, tags array<string>",
    )
    assert outcomes(decoded_df) == [valid_record, valid_record] + ["malformed"] * (
        len(invalid_records) + 1
    )


def test_read_document_supports_large_numbers_and_multi_member_gzip():
    assert read_document(b'{"a": 1, "b": 1' + b"0" * 9_000 + b"}")["a"] == 1
    assert read_document(b'{"a": "NaN"}') == {"a": "NaN"}
    assert read_document(gzip.compress(b'{"a"') + gzip.compress(b": 2}")) == {"a": 2}
    for invalid_body in (
        b'{"a": -Infinity}',
        gzip.compress(b"{}") + b"junk",
        b"\x1f\x8b",
        b"7",
    ):
        with pytest.raises((ValueError, OSError, EOFError)):
            read_document(invalid_body)


def test_document_exceeding_max_bytes_fails_job(spark):
    body = gzip.compress(b"{" + b" " * 200_000 + b"}")
    assert read_document(body) == {}
    read_with_limit = partial(read_document, max_bytes=100_000)
    with pytest.raises(PySparkException, match="unpacks to more than max_bytes"):
        decode_with(
            make_messages_df(spark, [body]), read_with_limit, "id bigint"
        ).collect()


def test_read_document_supports_arbitrary_nesting_depth():
    opening = '[{"k":' * 20_000
    closing = "}]" * 20_000
    document = read_document(
        f'{{"a":[[]],"b":{opening}"]"{closing},"a":[{{}},[2]]}}'.encode()
    )
    assert document["a"] == [{}, [2]]
    for suffix in ("", f"1,{closing}}}", f"1{closing}}}]", f"1{closing}}},1"):
        malformed_json = f'{{"b":{opening}{suffix}'
        with pytest.raises(ValueError):
            read_document(malformed_json.encode())


def test_factory_builds_one_decoder_per_task(spark):
    def make_decoder(step):
        counter = iter(range(0, 10**6, step))
        lock = threading.Lock()
        return lambda body: next(counter) if lock else None

    messages_df = make_messages_df(spark, [b"x"] * 50).coalesce(1)
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        counter_values = outcomes(
            decode_with_factory(messages_df, make_decoder, "int", step=2)
        )
        assert counter_values == list(range(0, 100, 2))
    with pytest.raises(PySparkException, match="must not be zero"):
        decode_with_factory(messages_df, make_decoder, "int", step=0).collect()
