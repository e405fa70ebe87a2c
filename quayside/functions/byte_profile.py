"""Extract byte-level features from message bodies for use as model input."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from quayside.functions.batched import make_arrow_udf

# Order matters: a byte listed in several classes is assigned to the last one.
BYTE_CLASSES = {
    "control": bytes(range(0x80)),
    "high": bytes(range(0x80, 0x100)),
    "zero": b"\x00",
    "all_ones": b"\xff",
    "punctuation": string.punctuation.encode(),
    "json": b'{}[]":,',
    "bar": b"|",
    "dot": b".",
    "space": string.whitespace.encode(),
    "digit": string.digits.encode(),
    "upper": string.ascii_uppercase.encode(),
    "lower": string.ascii_lowercase.encode(),
}

NUL = np.uint8(0)

# Leading and trailing bytes often identify a format, e.g. a magic byte or a closing delimiter.
EDGE_BYTE_POSITIONS = (0, 1, 2, 3, 4, 5, -2, -1)

FEATURES = (
    *(f"share_{name}" for name in BYTE_CLASSES),
    "log_length",
    *(f"byte_{position}" for position in EDGE_BYTE_POSITIONS),
)


def byte_profile(body_col: str) -> Column:
    """Return a body's feature vector in FEATURES order, with values scaled to roughly [0, 1]."""
    class_lookup = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(BYTE_CLASSES.values()):
        class_lookup[list(byte_values)] = class_id

    def profile_bodies(bodies: pa.Array) -> pa.Array:
        bodies = pc.fill_null(bodies, b"").cast(pa.large_binary())
        bounds = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset :][
            : len(bodies) + 1
        ]
        data = np.append(
            np.frombuffer(bodies.buffers()[2] or b"", np.uint8)[: bounds[-1]], NUL
        )
        start = bounds[:-1]
        end = bounds[1:]
        length = np.diff(bounds)
        classes = class_lookup[data]
        classes[-1] = len(BYTE_CLASSES)

        inverse_length = (length > 0) / length.clip(1)
        features = [
            np.add.reduceat(classes == class_id, start, dtype=np.int32) * inverse_length
            for class_id in range(len(BYTE_CLASSES))
        ]
        features.append(np.log2(length + 1) / 16)
        for position in EDGE_BYTE_POSITIONS:
            index = (start if position >= 0 else end) + position
            features.append(
                data[np.where((start <= index) & (index < end), index, -1)] / 255
            )
        matrix = np.column_stack(features)
        offsets = np.arange(0, matrix.size + 1, len(FEATURES), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    return make_arrow_udf(profile_bodies, "array<double>")(body_col)
