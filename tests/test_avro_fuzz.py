"""Fuzz the batch reader against the reference reader with random schemas and corrupted payloads."""

import json
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.functions import avro_arrays
from quayside.functions.avro_schema import parse_schema
from tests.support import slow_avro
from tests.support.slow_avro import array, logical, record

PRIMITIVE_TYPES = ["boolean", "int", "long", "float", "double", "string", "bytes"]
BOUNDED_LOGICAL_TYPES = [
    logical("int", "date"),
    logical("long", "timestamp-micros"),
    logical("bytes", "decimal", precision=5, scale=0),
    logical("bytes", "decimal", precision=25, scale=0),
]


def random_schema(rng, depth, in_union=False):
    name = f"n{rng.getrandbits(60)}"
    match rng.randrange(4 if depth == 0 else 7 if in_union else 9):
        case 0 | 1:
            return rng.choice(PRIMITIVE_TYPES + BOUNDED_LOGICAL_TYPES)
        case 2:
            return {"type": "enum", "name": name, "symbols": ["A", "B", "C"]}
        case 3:
            return {"type": "fixed", "name": name, "size": 3}
        case 4:
            return array(random_schema(rng, depth - 1))
        case 5:
            return {"type": "map", "values": random_schema(rng, depth - 1)}
        case 6:
            return record(
                name, a=random_schema(rng, depth - 1), b=random_schema(rng, depth - 1)
            )
        case 7:
            return ["null", random_schema(rng, depth, in_union=True)]
    return rng.sample(["null", *PRIMITIVE_TYPES], rng.choice([2, 3]))


def random_value(rng, schema):
    if isinstance(schema, list):
        branch_index = rng.randrange(len(schema))
        return branch_index, random_value(rng, schema[branch_index])
    schema = {"type": schema} if isinstance(schema, str) else schema
    item_indices = range(rng.choice([0, 1, 2, 5]))
    match "long" if "precision" in schema else schema["type"]:
        case "record":
            return {
                field["name"]: random_value(rng, field["type"])
                for field in schema["fields"]
            }
        case "array":
            return [random_value(rng, schema["items"]) for _ in item_indices]
        case "map":
            return [
                (rng.choice("abc"), random_value(rng, schema["values"]))
                for _ in item_indices
            ]
        case "enum":
            return rng.choice(schema["symbols"])
        case "fixed":
            return rng.randbytes(schema["size"])
        case "string" | "bytes":
            return rng.choice([b"", "naïve".encode(), b"x" * 70])
        case "boolean":
            return rng.randrange(3)
    return rng.choice([0, -1, 63, 64, -9_000] * 4 + [2**31 - 1, -(2**63)])


def plain(scalar):
    """Convert an Arrow scalar to the Python representation used by the reference reader."""
    if not scalar.is_valid:
        return None
    if isinstance(scalar, pa.MapScalar):
        return {entry[0].as_py(): plain(entry[1]) for entry in scalar.values}
    if isinstance(scalar, pa.ListScalar):
        return [plain(item) for item in scalar.values]
    if isinstance(scalar, pa.StructScalar):
        if "member0" in scalar:
            (active_member,) = [member for member in scalar.values() if member.is_valid]
            return plain(active_member)
        return {name: plain(value) for name, value in scalar.items()}
    if pa.types.is_temporal(scalar.type):
        return scalar.value
    return int(scalar.as_py()) if pa.types.is_decimal(scalar.type) else scalar.as_py()


@settings(max_examples=400, deadline=None)
@given(seed=st.integers(), drops_first=st.booleans())
def test_batch_reader_matches_reference_reader(seed, drops_first):
    rng = random.Random(seed)
    bodies = []
    expected = []
    schema = record("Top", first=random_schema(rng, depth=3), last="string")
    for _ in range(rng.choice([1, 3, 150])):
        block_size = rng.choice([None, None, 2])
        body = bytearray(slow_avro.write(schema, random_value(rng, schema), block_size))
        offset = rng.randrange(len(body) + 3)
        body[offset : offset + rng.randrange(3)] = rng.randbytes(rng.randrange(3))
        bodies.append(bytes(body))
        try:
            value, n_trailing = slow_avro.read(
                schema, bytes(body), check_ranges=not drops_first
            )
            expected.append(
                ({"last": value["last"]} if drops_first else value, n_trailing)
            )
        except slow_avro.MalformedAvroError:
            expected.append(None)

    writer_schema = parse_schema(json.dumps(schema))
    reader_schema = parse_schema(
        json.dumps(record("Top", last="string") if drops_first else schema)
    )
    cursor = avro_arrays.Cursor.over(pa.array([b"ahead", *bodies])[1:])
    values = avro_arrays.read(cursor, writer_schema, reader_schema)
    values.validate(full=True)
    actual = [
        None if is_malformed else (plain(value), int(n_trailing))
        for is_malformed, value, n_trailing in zip(
            cursor.malformed, values, cursor.end - cursor.at
        )
    ]
    to_json = json.JSONEncoder(sort_keys=True, default=bytes.hex).encode
    assert to_json(actual) == to_json(expected)
