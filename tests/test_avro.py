"""Tests for Avro decoding: known payloads, schema resolution, recursion, and parity with Java."""

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from quayside import SchemaError, decode_avro, decode_versioned
from quayside.functions.avro_schema import can_read, parse_schema, spark_type
from tests.support.made_up import ORDER_SCHEMA, READING_SCHEMA, SPAN_SCHEMA
from tests.support.rows import make_messages_df, outcomes
from tests.support.slow_avro import array, logical, record, varint, write

CLICK_SCHEMA = record("Click", id="long", kind="string")
CLICK_WITH_SOURCE_SCHEMA = record(
    "Click", id="long", kind="string", src=("string", {"default": "na"})
)
LETTER_ENUM = {"type": "enum", "name": "Letter", "symbols": ["A", "B"]}
MIXED_SCHEMA = record(
    "Mixed",
    b="boolean",
    d="double",
    e=LETTER_ENUM,
    f={"type": "fixed", "name": "Two", "size": 2},
    a=array("int"),
    m={"type": "map", "values": "long"},
    u=["null", "string"],
)
NESTED_SCHEMA = record(
    "Nested",
    n="int",
    rows=array(record("Row", name=["string", "null"], letter=LETTER_ENUM, n="long")),
    grid=array(array("long")),
    attrs={"type": "map", "values": ["null", "string"]},
    last="string",
)


def decode(spark, bodies, schema, reader=None, **options):
    schemas = json.dumps(schema), reader and json.dumps(reader)
    return outcomes(
        decode_avro(make_messages_df(spark, bodies).coalesce(1), *schemas, **options)
    )


def test_decodes_known_payloads(spark):
    expected_by_hex = {
        "020A636C69636B": {"id": 1, "kind": "click"},
        "0100": {"id": -1, "kind": ""},
        "800104C3A9": {"id": 64, "kind": "é"},
        "FEFFFFFFFFFFFFFFFF0100": {"id": 2**63 - 1, "kind": ""},
        "FFFFFFFFFFFFFFFFFF0100": {"id": -(2**63), "kind": ""},
        "FFFFFFFFFFFFFFFFFF7F00": {"id": -(2**63), "kind": ""},
        "020A636C69636BFFFF": {"id": 1, "kind": "click"},
        "0202FF": {"id": 1, "kind": "\N{REPLACEMENT CHARACTER}"},
        "020A636C": "malformed",
        "": "malformed",
        "0201": "malformed",
        "02FEFFFFFFFFFFFFFFFF01": "malformed",
        "FFFFFFFFFFFFFFFFFFFF0100": "malformed",
    }
    assert decode(
        spark, [bytes.fromhex(text) for text in expected_by_hex], CLICK_SCHEMA
    ) == list(expected_by_hex.values())


def test_complex_types_and_negative_block_counts(spark):
    prefix = "01 000000000000F83F 02 6162"
    common_fields = {"b": True, "d": 1.5, "e": "B", "f": b"ab"}
    suffixes = [
        "04020400 02026B0E00 020278",
        "0304020400 00 00",
        "00 04026B02026B0400 00",
        "00 00 04",
    ]
    assert decode(
        spark, [bytes.fromhex(prefix + suffix) for suffix in suffixes], MIXED_SCHEMA
    ) == [
        common_fields | {"a": [1, 2], "m": [("k", 7)], "u": "x"},
        common_fields | {"a": [1, 2], "m": [], "u": None},
        common_fields | {"a": [], "m": [("k", 2)], "u": None},
        "malformed",
    ]


def test_rejects_oversized_block_counts_early(spark):
    bodies = [varint(2**62) + b"\0", varint(-(2**63)) + b"\0\0", b"\0"]
    assert decode(spark, bodies, array("float")) == ["malformed", "malformed", []]


def test_rejects_out_of_range_logical_type_values(spark):
    max_millis = 253_402_300_799_999
    decimal_schema = logical("bytes", "decimal", precision=38, scale=1)
    timestamps = decode(
        spark,
        map(varint, [max_millis, max_millis + 1]),
        logical("long", "timestamp-millis"),
    )
    assert timestamps == [datetime(9999, 12, 31, 23, 59, 59, 999_000, UTC), "malformed"]
    dates = decode(spark, map(varint, [-719_162, -719_163]), logical("int", "date"))
    assert dates == [date(1, 1, 1), "malformed"]
    decimals = decode(
        spark,
        [write(decimal_schema, n) for n in (1 - 10**38, 10**38, -129, b"")],
        decimal_schema,
    )
    assert decimals == [
        Decimal(f"-{'9' * 37}.9"),
        "malformed",
        Decimal("-12.9"),
        "malformed",
    ]


def test_types_match_spark_schema_converter(spark):
    for schema in map(
        json.dumps, (ORDER_SCHEMA, READING_SCHEMA, MIXED_SCHEMA, NESTED_SCHEMA)
    ):
        java_schema = spark._jvm.org.apache.avro.Schema.Parser().parse(schema)
        expected = spark._jvm.org.apache.spark.sql.avro.SchemaConverters.toSqlType(
            java_schema
        )
        assert (
            spark_type(parse_schema(schema)).simpleString()
            == expected.dataType().catalogString()
        )


def random_nested_payload(rng):
    def random_list(make_item):
        return [make_item() for _ in range(rng.choice([0, 1, 2, 3, 9]))]

    def random_long():
        return rng.choice([0, -1, 63, 64, 2**63 - 1, rng.getrandbits(40)])

    name = rng.choice([(0, "naïve"), (1, None), (0, "x" * 70)])
    value = {
        "n": rng.randrange(-(2**31), 2**31),
        "rows": random_list(
            lambda: {"name": name, "letter": rng.choice("AB"), "n": random_long()}
        ),
        "grid": random_list(lambda: random_list(random_long)),
        "attrs": random_list(
            lambda: (rng.choice("abc"), rng.choice([(0, None), (1, "v"), (1, "w")]))
        ),
        "last": "end",
    }
    return write(NESTED_SCHEMA, value, block_size=rng.choice([None, None, 2]))


def test_matches_java_avro_reader(spark):
    java_avro = spark._jvm.org.apache.avro
    reader = java_avro.generic.GenericDatumReader(
        java_avro.Schema.Parser().parse(json.dumps(NESTED_SCHEMA))
    )
    factory = java_avro.io.DecoderFactory.get()
    rng = random.Random(2)
    bodies = [random_nested_payload(rng) for _ in range(300)]
    expected_json = [
        reader.read(None, factory.binaryDecoder(body, None)).toString()
        for body in bodies
    ]
    actual = [
        value | {"attrs": dict(value["attrs"])}
        for value in decode(spark, bodies, NESTED_SCHEMA)
    ]
    assert actual == [json.loads(text) for text in expected_json]


def test_schema_resolution(spark):
    click = bytes.fromhex("020A636C69636B")
    click_with_source = bytes.fromhex("04087669657706776562")
    aliased_schema = record(
        "Click", eid=("double", {"aliases": ["id"]}), kind=["null", "int", "bytes"]
    )
    assert decode(spark, [click], CLICK_SCHEMA, CLICK_WITH_SOURCE_SCHEMA) == [
        {"id": 1, "kind": "click", "src": "na"}
    ]
    assert decode(
        spark, [click_with_source], CLICK_WITH_SOURCE_SCHEMA, CLICK_SCHEMA
    ) == [{"id": 2, "kind": "view"}]
    assert decode(
        spark, [click_with_source[:-1]], CLICK_WITH_SOURCE_SCHEMA, CLICK_SCHEMA
    ) == ["malformed"]
    assert decode(spark, [click], CLICK_SCHEMA, aliased_schema) == [
        {"eid": 1.0, "kind": {"member0": None, "member1": b"click"}}
    ]
    enum_with_default = LETTER_ENUM | {"symbols": ["Z", "B"], "default": "Z"}
    assert decode(spark, [b"\0", b"\2"], LETTER_ENUM, enum_with_default) == ["Z", "B"]


@pytest.mark.parametrize(
    ("writer", "reader"),
    [
        ("long", "int"),
        ("double", "float"),
        (["null", "long"], "long"),
        (array("string"), array("long")),
        (LETTER_ENUM, LETTER_ENUM | {"symbols": ["A"]}),
        (logical("long", "timestamp-millis"), logical("long", "timestamp-micros")),
        (CLICK_SCHEMA, record("Click", Id="long")),
    ],
)
def test_incompatible_schemas(writer, reader):
    assert not can_read(
        parse_schema(json.dumps(writer)), parse_schema(json.dumps(reader))
    )


@pytest.mark.parametrize("definition", ["", '"nothing"', '{"type": "record"}', "7"])
def test_invalid_schemas(definition):
    with pytest.raises(SchemaError):
        parse_schema(definition)


def test_resolves_named_types_in_enclosing_namespace():
    point_schema = record("Point", x="int")
    line_schema = record(
        "geo.Line", start=point_schema, end="Point", via=["null", "geo.Point"]
    )
    type_string = spark_type(parse_schema(json.dumps(line_schema))).simpleString()
    assert (
        type_string == "struct<start:struct<x:int>,end:struct<x:int>,via:struct<x:int>>"
    )


def test_decode_versioned_strips_magic_byte_and_resolves_to_reader_schema(spark):
    writer_schemas = {
        0x32: json.dumps(CLICK_SCHEMA),
        0x83: json.dumps(CLICK_WITH_SOURCE_SCHEMA),
    }
    bodies = map(
        bytes.fromhex, ["8304087669657706776562", "32020A636C69636B", "7F00", "83"]
    )
    messages_df = make_messages_df(spark, [*bodies, b"", None]).coalesce(1)
    assert outcomes(
        decode_versioned(
            messages_df, writer_schemas, json.dumps(CLICK_WITH_SOURCE_SCHEMA)
        )
    ) == [
        {"id": 2, "kind": "view", "src": "web"},
        {"id": 1, "kind": "click", "src": "na"},
        "bad_magic",
        "malformed",
        "empty_body",
        "null_body",
    ]
    with pytest.raises(SchemaError, match="magic byte 50: check src"):
        decode_versioned(
            messages_df, writer_schemas, json.dumps(record("Click", src="string"))
        )


def test_field_projection_does_not_affect_validation(spark):
    schema = record("Dated", id="long", day=logical("int", "date"))
    bodies = [write(schema, {"id": 1, "day": day}) for day in (0, 10**7)]
    assert decode(spark, bodies, schema, fields=["id"]) == [{"id": 1}, "malformed"]
    assert decode(spark, bodies, schema, fields=[]) == [True, "malformed"]
    assert decode(spark, bodies, schema, record("Dated", id="long")) == [{"id": 1}] * 2
    with pytest.raises(SchemaError, match="no field month"):
        decode(spark, bodies, schema, fields=["month"])


def test_recursive_schema_requires_max_depth_or_tree_mode(spark):
    with pytest.raises(SchemaError, match="depth limit"):
        decode(spark, [], SPAN_SCHEMA)


def test_tree_mode_supports_arbitrary_depth(spark):
    depth = 50_000
    body = b"\0\0\0\2" * (depth - 1) + b"\0\0\0" + b"\0" * depth
    nodes, truncated_result = decode(
        spark, [body, body[:-1]], SPAN_SCHEMA, as_tree=True
    )
    assert [node["depth"] for node in nodes] == list(range(1, depth + 1))
    assert truncated_result == "malformed"


def test_decodes_binary_tree_with_value_between_recursive_fields(spark):
    def make_node(left, name, right):
        return 1, {"left": left or (0, None), "name": name, "right": right or (0, None)}

    schema = record(
        "Node", left=["null", "Node"], name="string", right=["null", "Node"]
    )
    body = write(
        schema,
        make_node(
            make_node(None, "a", make_node(None, "b", None)),
            "c",
            make_node(None, "d", None),
        )[1],
    )
    (nodes,) = decode(spark, [body], schema, as_tree=True)
    assert [
        (n["fields"]["name"], n["parent_no"], n["parent_field"]) for n in nodes
    ] == [
        ("c", None, None),
        ("a", 0, "left"),
        ("b", 1, "right"),
        ("d", 0, "right"),
    ]
    assert decode(spark, [body], schema, max_depth=2) == ["malformed"]
    assert decode(spark, [body], schema, max_depth=3)[0]["left"]["right"] == {
        "name": "b"
    }


def test_max_depth_preserves_non_recursive_union_branches(spark):
    schema = record("Value", content=["string", array("Value")])
    leaf = {"content": (0, "leaf")}
    bodies = [write(schema, leaf), write(schema, {"content": (1, [leaf])})]
    assert decode(spark, bodies, schema, max_depth=1) == [
        {"content": "leaf"},
        "malformed",
    ]


def test_tree_mode_returns_non_root_recursive_type_as_bytes(spark):
    leaf = {"span_id": 1, "name": "n", "micros": 2, "children": []}
    envelope_schema = record("Envelope", root=SPAN_SCHEMA, note="string")
    body = write(envelope_schema, {"root": leaf, "note": "x"})
    ((node,),) = decode(spark, [body], envelope_schema, as_tree=True)
    assert node["fields"] == {"root": write(SPAN_SCHEMA, leaf), "note": "x"}


def test_zero_size_item_count_can_exceed_payload_length(spark):
    schema = json.dumps(
        {"type": "array", "items": {"type": "fixed", "name": "Nothing", "size": 0}}
    )
    assert outcomes(decode_avro(make_messages_df(spark, [b"\x12\0"]), schema)) == [
        [b""] * 9
    ]
