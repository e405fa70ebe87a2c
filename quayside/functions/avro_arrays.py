"""Vectorized decoding of a batch of Avro bodies into Arrow arrays, one column at a time.

A cursor tracks one offset per message and advances them all with a few numpy operations.
Malformed messages are flagged and stay in the batch without affecting other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type

from quayside.functions.avro_offsets import (
    FIXED_BYTE_WIDTHS,
    make_skipper,
    make_items_skipper,
    scan_spans,
)
from quayside.functions.avro_schema import (
    TIME_TYPES,
    AvroField,
    AvroType,
    resolve_union_branch,
    default_value,
    get_common_type,
    spark_type,
)
from quayside.functions.clock import DAY_US

# Years 1 to 9999 as days since the Unix epoch (end exclusive).
FIRST_DAY, END_DAY = -719_162, 2_932_897

# Zero padding after the last body, so reading a number there cannot overrun the buffer.
PADDING_BYTES = 16

# Below this many messages, a numpy operation costs more than a Python loop over them.
MIN_VECTORIZED_ROWS = 64
MAX_VECTORIZED_ITEMS = 64


@dataclass
class Cursor:
    """Read offsets into a shared buffer; `message` maps each offset to its message index."""

    data: np.ndarray
    at: np.ndarray
    end: np.ndarray
    message: np.ndarray
    malformed: np.ndarray

    @classmethod
    def over(cls, bodies: pa.Array) -> Cursor:
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[bodies.offset :][: len(bodies) + 1]
        padded = np.append(
            np.frombuffer(data or b"", np.uint8), np.zeros(PADDING_BYTES, np.uint8)
        )
        is_null = np.array(bodies.is_null())
        return cls(
            padded, bounds[:-1].copy(), bounds[1:], np.arange(len(bodies)), is_null
        )

    def select(self, rows: np.ndarray, offsets: np.ndarray | None = None) -> Cursor:
        offsets = self.at[rows] if offsets is None else offsets
        return Cursor(
            self.data, offsets, self.end[rows], self.message[rows], self.malformed
        )

    def reject(self, rows: np.ndarray | int) -> None:
        self.malformed[self.message[rows]] = True

    def advance(self, sizes: np.ndarray | int) -> np.ndarray:
        """Advance by `sizes` bytes and return the previous offsets."""
        out_of_bounds = (sizes < 0) | (sizes > self.end - self.at)
        self.reject(out_of_bounds)
        start, self.at = self.at, self.at + np.where(out_of_bounds, 0, sizes)
        return start

    def peek(self, offsets: np.ndarray, dtype: str) -> np.ndarray:
        """Return the fixed-width numbers at `offsets`, which may be unaligned."""
        return np.ndarray(
            len(self.data) - PADDING_BYTES + 1, dtype, self.data, strides=1
        )[offsets]

    def integers(self, bits: int) -> np.ndarray:
        """Read a zigzag varint at every offset. Bits beyond `bits` are ignored."""
        byte = self.data[self.at]
        value = (byte & 0x7F).astype(f"uint{bits}")
        sizes = np.ones(len(byte), np.int64)
        active_rows = np.flatnonzero(byte > 0x7F)
        for n_read, shift in enumerate(range(7, bits, 7), start=1):
            if not active_rows.size:
                break
            byte = self.data[self.at[active_rows] + n_read]
            value[active_rows] |= (byte & 0x7F).astype(value.dtype) << shift
            sizes[active_rows] = n_read + 1
            active_rows = active_rows[byte > 0x7F]
        self.reject(active_rows)
        self.advance(sizes)
        return ((value >> 1) ^ -(value & 1)).view(f"int{bits}")

    def within(self, values: np.ndarray, lower: int, upper: int) -> np.ndarray:
        """Reject messages with values outside [lower, upper) and replace those values with 0."""
        out_of_range = (values < lower) | (values >= upper)
        self.reject(out_of_range)
        return np.where(out_of_range, 0, values)

    def locate(
        self, scan_fn: Callable[[memoryview, int, list], int]
    ) -> tuple[np.ndarray, list]:
        """Skip one value per row with `scan_fn`; return (row indices, collected entries)."""
        rows = np.flatnonzero(~self.malformed[self.message])
        spans = zip(self.at[rows].tolist(), self.end[rows].tolist())
        end_offsets, counts, entries = scan_spans(memoryview(self.data), spans, scan_fn)
        sizes = np.zeros_like(self.at)
        sizes[rows] = np.array(end_offsets, np.int64) - self.at[rows]
        self.advance(sizes)
        return np.repeat(rows, np.array(counts, np.int64)), entries


def arrow_type(schema: AvroType) -> pa.DataType:
    return to_arrow_type(spark_type(schema))


def list_offsets(rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)


def read(cursor: Cursor, writer: AvroType, reader: AvroType) -> pa.Array:
    """Read one `writer` value at every offset, resolved to the `reader` schema."""
    if writer.kind == "null" or writer.is_cut_off:
        skip_value(cursor, writer)
        return pa.nulls(len(cursor.at), arrow_type(reader))
    if writer.kind == "union":
        branches = dict(enumerate(writer.parts))
        return read_by_writer_index(
            cursor, cursor.integers(32), branches, partial(read, reader=reader)
        )
    if reader.kind == "union":
        return _read_into_union(cursor, writer, reader)
    if writer.kind == "record":
        return _read_record(cursor, writer, reader)
    if writer.kind in ("array", "map"):
        return _read_items(cursor, writer, reader)
    if writer.kind == "enum":
        symbols = [
            s if s in reader.symbols else reader.default_symbol for s in writer.symbols
        ]
        return pa.array(symbols).take(
            cursor.within(cursor.integers(32), 0, len(symbols))
        )
    if writer.kind in ("string", "bytes", "fixed"):
        start = cursor.advance(
            writer.size if writer.kind == "fixed" else cursor.integers(64)
        )
        if reader.logical:
            return _read_decimals(cursor, start, reader)
        values = extract_byte_ranges(cursor.data, start, cursor.at)
        return _decode_strings(values) if reader.kind == "string" else values
    return _read_numbers(cursor, writer, reader)


def read_by_writer_index(
    cursor: Cursor,
    writer_indices: np.ndarray,
    writers: dict[int, AvroType],
    read_fn: Callable[[Cursor, AvroType], pa.Array],
) -> pa.Array:
    """Read each row with the writer schema its index selects (a union branch or schema version)."""
    chunks = []
    take_indices = np.full(len(writer_indices), -1)
    n_read = 0
    for writer_index, writer in writers.items():
        rows = np.flatnonzero(writer_indices == writer_index)
        writer_cursor = cursor.select(rows)
        chunks.append(read_fn(writer_cursor, writer))
        cursor.at[rows] = writer_cursor.at
        take_indices[rows] = np.arange(n_read, n_read + len(rows))
        n_read += len(rows)
    cursor.reject(take_indices < 0)
    return pa.concat_arrays(chunks).take(pa.array(take_indices, mask=take_indices < 0))


def skip_value(cursor: Cursor, writer: AvroType) -> None:
    """Skip a value that the reader drops. It must be well formed, but may be out of range."""
    if writer.kind in ("int", "long"):
        cursor.integers(32 if writer.kind == "int" else 64)
    elif writer.kind in ("string", "bytes"):
        cursor.advance(cursor.integers(64))
    elif writer.kind in ("fixed", *FIXED_BYTE_WIDTHS):
        cursor.advance(FIXED_BYTE_WIDTHS.get(writer.kind, writer.size))
    elif writer.kind == "union":
        branch_indices = cursor.within(cursor.integers(32), 0, len(writer.parts))
        for branch_index, branch in enumerate(writer.parts):
            branch_cursor = cursor.select(branch_indices == branch_index)
            skip_value(branch_cursor, branch)
            cursor.at[branch_indices == branch_index] = branch_cursor.at
    elif writer.kind == "enum":
        cursor.within(cursor.integers(32), 0, len(writer.symbols))
    elif writer.kind == "too_deep" or writer.is_recursive:
        skipper = make_skipper(writer, {})
        cursor.locate(lambda body, offset, entries: skipper(body, offset))
    elif writer.kind == "record":
        for writer_field in writer.fields:
            skip_value(cursor, writer_field.type)
    else:
        _locate_items(cursor, writer)


def build_struct_array(
    columns: Sequence[pa.Array], schema: AvroType, n_rows: int
) -> pa.Array:
    return pa.Array.from_buffers(
        arrow_type(schema), n_rows, [None], children=list(columns)
    )


def build_default_array(reader_field: AvroField, n_rows: int) -> pa.Array:
    value = default_value(reader_field.type, reader_field.default)
    return pa.repeat(pa.scalar(value, arrow_type(reader_field.type)), n_rows)


def extract_byte_ranges(
    data: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.Array:
    """Copy ascending byte ranges by viewing the buffer as alternating gaps and ranges."""
    bounds = np.append(0, np.column_stack([start, stop]))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), 2 * len(start), buffers)
    return segments.take(np.arange(1, len(segments), 2)).cast(pa.binary())


def _read_record(cursor: Cursor, writer: AvroType, reader: AvroType) -> pa.Array:
    columns = {}
    for writer_field in writer.fields:
        start = cursor.at
        reader_fields = [
            f for f in reader.stored_fields if writer.source_of(f) is writer_field
        ]
        for reader_field in reader_fields:
            cursor.at = start.copy()
            columns[reader_field] = read(cursor, writer_field.type, reader_field.type)
        if not reader_fields:
            skip_value(cursor, writer_field.type)
    for missing_field in set(reader.stored_fields) - set(columns):
        columns[missing_field] = build_default_array(missing_field, len(cursor.at))
    return build_struct_array(
        [columns[f] for f in reader.stored_fields], reader, len(cursor.at)
    )


def _read_into_union(cursor: Cursor, writer: AvroType, union: AvroType) -> pa.Array:
    branch = resolve_union_branch(writer, union)
    if common_type := get_common_type(union):
        return read(cursor, writer, common_type)
    columns = [
        read(cursor, writer if member is branch else AvroType("null"), member)
        for member in union.members
    ]
    return build_struct_array(columns, union, len(cursor.at))


def _locate_items(cursor: Cursor, writer: AvroType) -> tuple[np.ndarray, np.ndarray]:
    """Skip an array or map in every row; return each item's row index and start offset.

    The common case, a single short block of flat items, is vectorized. The few longest blocks,
    any subsequent blocks and nested collections fall back to a per-message scan.
    """
    header_offsets = cursor.at
    counts = cursor.integers(64)
    is_nested = any(nested.kind in ("array", "map") for nested in writer.descendants())
    count_cutoff = np.sort(counts)[:-MIN_VECTORIZED_ROWS].max(initial=0)
    max_count = 0 if is_nested else min(count_cutoff, MAX_VECTORIZED_ITEMS)
    is_vectorized = (counts > 0) & (counts <= max_count)
    cursor.at = np.where(is_vectorized, cursor.at, header_offsets)
    rows, starts = [], []
    active_rows = np.flatnonzero(is_vectorized)
    while active_rows.size:
        item_cursor = cursor.select(active_rows)
        rows.append(active_rows)
        starts.append(item_cursor.at)
        if writer.kind == "map":
            skip_value(item_cursor, AvroType("string"))
        skip_value(item_cursor, writer.parts[0])
        cursor.at[active_rows] = item_cursor.at
        active_rows = active_rows[
            (counts[active_rows] > len(rows)) & ~cursor.malformed[item_cursor.message]
        ]

    is_end_marker = cursor.data[cursor.at] == 0
    cursor.advance(is_end_marker)
    fallback_rows = np.flatnonzero(~is_end_marker)
    fallback_cursor = cursor.select(fallback_rows)
    parent_indices, fallback_starts = fallback_cursor.locate(
        make_items_skipper(writer, {})
    )
    cursor.at[fallback_rows] = fallback_cursor.at
    rows = np.concatenate([*rows, fallback_rows[parent_indices]])
    order = np.argsort(rows, kind="stable")
    order = order[~cursor.malformed[cursor.message[rows[order]]]]
    return (
        rows[order],
        np.concatenate([*starts, np.array(fallback_starts, np.int64)])[order],
    )


def _read_items(cursor: Cursor, writer: AvroType, reader: AvroType) -> pa.Array:
    rows, starts = _locate_items(cursor, writer)
    item_cursor = cursor.select(rows, starts)
    if writer.kind == "array":
        values = read(item_cursor, writer.parts[0], reader.parts[0])
        offsets = list_offsets(rows, len(cursor.at))
        return pa.ListArray.from_arrays(offsets, values, arrow_type(reader))
    keys = read(item_cursor, AvroType("string"), AvroType("string"))
    values = read(item_cursor, writer.parts[0], reader.parts[0])
    # Deduplicate keys within each map, keeping the last entry.
    dedup_keys = rows * len(rows) + keys.dictionary_encode().indices.to_numpy()
    last_indices = np.sort(
        len(rows) - 1 - np.unique(dedup_keys[::-1], return_index=True)[1]
    )
    offsets = list_offsets(rows[last_indices], len(cursor.at))
    return pa.MapArray.from_arrays(
        offsets, keys.take(last_indices), values.take(last_indices), arrow_type(reader)
    )


def _read_numbers(cursor: Cursor, writer: AvroType, reader: AvroType) -> pa.Array:
    if writer.kind == "boolean":
        return pa.array(cursor.data[cursor.advance(1)] == 1)
    if writer.kind in FIXED_BYTE_WIDTHS:
        values = cursor.peek(
            cursor.advance(FIXED_BYTE_WIDTHS[writer.kind]),
            f"<f{FIXED_BYTE_WIDTHS[writer.kind]}",
        )
    else:
        values = cursor.integers(32 if writer.kind == "int" else 64)
    if reader.logical == "date":
        values = cursor.within(values, FIRST_DAY, END_DAY)
    elif reader.logical:
        micros_per_unit = TIME_TYPES[reader.logical][2]
        units_per_day = DAY_US // micros_per_unit
        values = (
            cursor.within(
                values.astype(np.int64),
                FIRST_DAY * units_per_day,
                END_DAY * units_per_day,
            )
            * micros_per_unit
        )
    return pa.array(values).cast(arrow_type(reader), safe=False)


def _read_decimals(cursor: Cursor, start: np.ndarray, reader: AvroType) -> pa.Array:
    """Decode variable-length big-endian decimals; only those over 8 bytes are read row by row."""
    sizes = cursor.at - start
    limit = 10**reader.precision
    cursor.reject(sizes == 0)
    int64_values = cursor.peek(start, ">i8") >> (64 - 8 * sizes.clip(1, 8))
    int64_values = cursor.within(np.where(sizes > 8, 0, int64_values), 1 - limit, limit)
    words = np.column_stack([int64_values, int64_values >> 63])
    for row in np.flatnonzero(sizes > 8):
        value = int.from_bytes(
            cursor.data[start[row] : cursor.at[row]].tobytes(), signed=True
        )
        if abs(value) < limit:
            words[row] = np.frombuffer(
                value.to_bytes(16, "little", signed=True), np.int64
            )
        else:
            cursor.reject(row)
    return pa.Array.from_buffers(
        arrow_type(reader), len(start), [None, pa.py_buffer(words)]
    )


def _decode_strings(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        is_non_ascii = pc.invert(pc.string_is_ascii(values.view(pa.string())))
        decoded = [
            raw.decode(errors="replace")
            for raw in values.filter(is_non_ascii).to_pylist()
        ]
        return pc.replace_with_mask(
            values.view(pa.string()), is_non_ascii, pa.array(decoded)
        )
