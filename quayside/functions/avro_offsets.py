"""Find the start offsets of repeated items in an Avro body.

Each item in a long array or tree starts where the previous one ends, so finding these offsets is
the only step that needs a sequential scan of each message. `avro_arrays` then decodes the values
at those offsets one column at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

from quayside.functions.avro_schema import AvroType

SkipFunction = Callable[[memoryview, int], int]

FIXED_BYTE_WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}
MULTIBYTE_OR_NEGATIVE_MASK = 0x81

# Avro allows any number of zero-width items, but each one uses memory when decoded.
MAX_EMPTY_ITEMS = 1 << 24


def scan_spans(
    data: memoryview,
    spans: Iterable[tuple[int, int]],
    scan_fn: Callable[[memoryview, int, list], int],
) -> tuple[list[int], list[int], list]:
    """Scan each span; return end offsets (-1 if malformed), entry counts and collected entries."""
    end_offsets, counts, entries = [], [], []
    # Python-to-Python call frames are heap-allocated, so only body length limits recursion depth.
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(min(original_limit + 8 * len(data), 2**31 - 1))
    try:
        for at, end in spans:
            previous_count = len(entries)
            try:
                at = scan_fn(data[:end], at, entries)
            except (IndexError, ValueError):
                at = -1
            if not 0 <= at <= end:
                del entries[previous_count:]
                at = -1
            end_offsets.append(at)
            counts.append(len(entries) - previous_count)
    finally:
        sys.setrecursionlimit(original_limit)
    return end_offsets, counts, entries


def _read_varint(body: memoryview, at: int, bits: int) -> tuple[int, int]:
    byte = body[at]
    value, shift = byte & 0x7F, 7
    while byte > 0x7F:
        if shift >= bits:
            raise ValueError("integer too long")
        at += 1
        byte = body[at]
        value |= (byte & 0x7F) << shift
        shift += 7
    if shift > bits:
        value &= (1 << bits) - 1
    return (value >> 1) ^ -(value & 1), at + 1


def _make_varint_skipper(max_bytes: int) -> SkipFunction:
    def skip_varint(body: memoryview, at: int) -> int:
        limit = at + max_bytes
        while body[at] > 0x7F:
            at += 1
        if at >= limit:
            raise ValueError("integer too long")
        return at + 1

    return skip_varint


def _skip_bytes(body: memoryview, at: int) -> int:
    if not body[at] & MULTIBYTE_OR_NEGATIVE_MASK:
        return at + 1 + body[at] // 2
    size, at = _read_varint(body, at, 64)
    if size < 0:
        raise ValueError("negative length")
    return at + size


def make_skipper(schema: AvroType, cache: dict[AvroType, SkipFunction]) -> SkipFunction:
    """Build a function mapping a value's start offset to its end offset, memoized in `cache`."""
    if schema in cache:
        return cache[schema]
    if schema.kind in ("string", "bytes"):
        return _skip_bytes
    if schema.kind in ("int", "long"):
        return _make_varint_skipper(5 if schema.kind == "int" else 10)
    if schema.kind in ("fixed", *FIXED_BYTE_WIDTHS):
        width = FIXED_BYTE_WIDTHS.get(schema.kind, schema.size)
        return lambda body, at: at + width
    if schema.kind in ("array", "map"):
        skip_items = make_items_skipper(schema, cache)
        return lambda body, at: skip_items(body, at, []) if body[at] else at + 1

    skippers: list[SkipFunction] = []

    def skip_record(body: memoryview, at: int) -> int:
        for skipper in skippers:
            at = skipper(body, at)
        return at

    def skip_branch(body: memoryview, at: int) -> int:
        index, at = _read_varint(body, at, 32)
        if index < 0:
            raise ValueError("negative index")
        return skippers[index](body, at)

    # Treat an enum as a union of zero-width branches, and `too_deep` as a union with no branches.
    cache[schema] = skip_record if schema.kind == "record" else skip_branch
    symbol_types = [AvroType("null")] * len(schema.symbols)
    child_types = [f.type for f in schema.fields] + schema.parts + symbol_types
    skippers.extend(make_skipper(child_type, cache) for child_type in child_types)
    return cache[schema]


def make_items_skipper(
    schema: AvroType, cache: dict[AvroType, SkipFunction]
) -> Callable[..., int]:
    """Like `make_skipper` for an array or map, but also append item start offsets to a list."""
    skip_value = make_skipper(schema.parts[0], cache)
    has_keys = schema.kind == "map"
    width = None if has_keys else FIXED_BYTE_WIDTHS.get(schema.parts[0].kind)
    is_zero_width = not has_keys and _is_zero_width(schema.parts[0])

    def skip_items(body: memoryview, at: int, starts: list[int]) -> int:
        while True:
            count, at = _read_varint(body, at, 64)
            if count == 0:
                return at
            if count < 0:
                count, at = -count, _read_varint(body, at, 64)[1]
            if is_zero_width and len(starts) + count > MAX_EMPTY_ITEMS:
                raise MemoryError(
                    f"arrays hold more than {MAX_EMPTY_ITEMS} empty items"
                )
            if count > len(body) - at and not is_zero_width:
                raise ValueError("more items than bytes")
            if width:
                starts.extend(range(at, at + count * width, width))
                at += count * width
                continue
            for _ in range(count):
                starts.append(at)
                at = skip_value(body, _skip_bytes(body, at) if has_keys else at)

    return skip_items


def _is_zero_width(schema: AvroType, ancestors: tuple[AvroType, ...] = ()) -> bool:
    if schema.kind == "record" and schema not in ancestors:
        return all(_is_zero_width(f.type, (*ancestors, schema)) for f in schema.fields)
    return schema.kind == "null" or (schema.kind == "fixed" and not schema.size)
