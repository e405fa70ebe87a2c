"""A non-vectorized reference Avro writer and reader that shares no code with the library.

Schemas are parsed JSON. A union value is `(branch index, value)` when written and just the value
when read. Dates and timestamps are represented as integers, and decimals as unscaled integers.
"""

import io
import struct

YEAR_1_DAY = -719_162
YEAR_10000_DAY = 2_932_897
DAY_US = 86_400_000_000


class MalformedAvroError(Exception):
    pass


def record(name, /, **fields):
    """Build a record schema. Each field is a type or a (type, extra attributes) tuple."""
    specs = {
        key: spec if isinstance(spec, tuple) else (spec, {})
        for key, spec in fields.items()
    }
    field_defs = [
        {"name": key, "type": spec[0], **spec[1]} for key, spec in specs.items()
    ]
    return {"type": "record", "name": name, "fields": field_defs}


def array(items):
    return {"type": "array", "items": items}


def logical(base_type, name, **attributes):
    return {"type": base_type, "logicalType": name, **attributes}


def varint(number):
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes(encoded) + bytes([zigzag])


def _resolve_schema(schema, named_types):
    if isinstance(schema, str):
        return named_types.get(schema, {"type": schema})
    if "name" in schema:
        named_types[schema["name"]] = schema
    return schema


def write(schema, value, block_size=None, named_types=None):
    """Encode a value as Avro. `block_size` splits arrays and maps into blocks with negative counts."""
    named_types = {} if named_types is None else named_types

    def encode(inner_schema, inner_value):
        return write(inner_schema, inner_value, block_size, named_types)

    if isinstance(schema, list):
        return varint(value[0]) + encode(schema[value[0]], value[1])
    schema = _resolve_schema(schema, named_types)
    if schema.get("logicalType") == "decimal" and isinstance(value, int):
        value = value.to_bytes(
            schema.get("size", value.bit_length() // 8 + 1), signed=True
        )
    match schema["type"]:
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "int" | "long":
            return varint(value)
        case "float":
            return struct.pack("<f", value)
        case "double":
            return struct.pack("<d", value)
        case "string" | "bytes":
            raw = value.encode() if isinstance(value, str) else value
            return varint(len(raw)) + raw
        case "fixed":
            return value
        case "enum":
            return varint(schema["symbols"].index(value))
        case "record":
            return b"".join(
                [encode(f["type"], value[f["name"]]) for f in schema["fields"]]
            )
        case "array":
            items = [encode(schema["items"], item) for item in value]
        case _:
            items = [
                encode("string", key) + encode(schema["values"], item)
                for key, item in value
            ]
    if not block_size:
        return (varint(len(items)) if items else b"") + b"".join(items) + b"\0"
    blocks = [items[i : i + block_size] for i in range(0, len(items), block_size)]
    return (
        b"".join(varint(-len(b)) + encode("bytes", b"".join(b)) for b in blocks) + b"\0"
    )


def read(schema, payload, check_ranges=True):
    """Decode the first value in `payload` and return it with the number of trailing bytes."""
    stream, named_types = io.BytesIO(payload), {}

    def read_bytes(n):
        if not 0 <= n <= len(payload) - stream.tell():
            raise MalformedAvroError
        return stream.read(n)

    def read_varint(bits):
        value = 0
        for shift in range(0, bits, 7):
            (byte,) = read_bytes(1)
            value += (byte & 0x7F) << shift
            if byte < 0x80:
                value %= 1 << bits
                return -(value + 1) // 2 if value % 2 else value // 2
        raise MalformedAvroError

    def read_choice(options):
        if not 0 <= (index := read_varint(32)) < len(options):
            raise MalformedAvroError
        return options[index]

    def read_blocks(read_item):
        items = []
        while count := read_varint(64):
            if count < 0:
                read_varint(64)
            for _ in range(abs(count)):
                items.append(read_item())
        return items

    def read_base_value(schema):
        match schema["type"]:
            case "null":
                return None
            case "boolean":
                return read_bytes(1) == b"\x01"
            case "int":
                return read_varint(32)
            case "long":
                return read_varint(64)
            case "float":
                return struct.unpack("<f", read_bytes(4))[0]
            case "double":
                return struct.unpack("<d", read_bytes(8))[0]
            case "bytes":
                return read_bytes(read_varint(64))
            case "string":
                return read_bytes(read_varint(64)).decode(errors="replace")
            case "fixed":
                return read_bytes(schema["size"])
            case "enum":
                return read_choice(schema["symbols"])
            case "record":
                return {f["name"]: read_value(f["type"]) for f in schema["fields"]}
            case "array":
                return read_blocks(lambda: read_value(schema["items"]))
        return dict(
            read_blocks(lambda: (read_value("string"), read_value(schema["values"])))
        )

    def read_value(schema):
        schema = _resolve_schema(
            read_choice(schema) if isinstance(schema, list) else schema, named_types
        )
        value, in_range = read_base_value(schema), True
        match schema.get("logicalType"):
            case "decimal":
                in_range = value != b""
                value = int.from_bytes(value, signed=True)
                in_range = in_range and abs(value) < 10 ** schema["precision"]
            case "date":
                in_range = YEAR_1_DAY <= value < YEAR_10000_DAY
            case "timestamp-micros" | "local-timestamp-micros":
                in_range = YEAR_1_DAY <= value // DAY_US < YEAR_10000_DAY
        if check_ranges and not in_range:
            raise MalformedAvroError
        return value

    return read_value(schema), len(payload) - stream.tell()
