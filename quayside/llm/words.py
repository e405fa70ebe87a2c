"""Vectorised tokenization of text batches into flat arrays, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITESPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20


class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch, with ASCII letters lowercased.

    `separators` must be ASCII and include space and line feed. The words of text i have indices
    from `first[i]` up to, but excluding, `first[i + 1]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        joined = b"\n".join([*encoded, b""])
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self._bytes = np.frombuffer(joined, np.uint8)
        self._folded = np.frombuffer(joined.translate(translation_table), np.uint8)
        self._in_word = self._folded != ord(" ")
        word_bounds = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self._starts = word_bounds[::2].copy()
        self._ends = word_bounds[1::2].copy()
        self._text_starts = offsets([len(text) + 1 for text in encoded])
        self.first = np.searchsorted(self._starts, self._text_starts)

    def __len__(self) -> int:
        return len(self._starts)

    def values(self) -> pa.Array:
        bounds = offsets(self._ends - self._starts)
        data = self._folded[self._in_word]
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(bounds), pa.py_buffer(data)
        )

    def hashes(self) -> np.ndarray:
        encoded = self.values().cast(pa.large_binary()).dictionary_encode()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of space-terminated words and their byte offsets."""
        keep_mask = self._in_word.copy()
        keep_mask[self._ends] = True
        return self._folded[keep_mask].tobytes(), offsets(self._ends - self._starts + 1)

    def last_bytes(self) -> np.ndarray:
        return self._folded[self._ends - 1]

    def line_bounds(self) -> np.ndarray:
        """Return word index boundaries, like `first`, for the lines that contain words."""
        line_breaks = np.searchsorted(
            self._starts, np.flatnonzero(self._bytes == ord("\n"))
        )
        return np.union1d([0], line_breaks)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each run of selected words within a text."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.first] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def spans(
        self, run_starts: np.ndarray, run_ends: np.ndarray, **fields: np.ndarray
    ) -> pa.Array:
        """Convert word runs to per-text (start, end) code point spans, with any extra `fields`."""
        continuation_offsets = np.flatnonzero(self._bytes & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_offsets = to_char_offsets(self._text_starts[self.text_of(run_starts)])
        start = to_char_offsets(self._starts[run_starts]) - text_offsets
        end = to_char_offsets(self._ends[run_ends - 1]) - text_offsets
        return self.per_text(run_starts, records(start=start, end=end, **fields))

    def per_text(
        self, word_indices: np.ndarray, values: pa.Array | np.ndarray
    ) -> pa.Array:
        """Group `values` into one list per text by `word_indices`, which must be ascending."""
        return build_list_array(np.searchsorted(word_indices, self.first), values)


def offsets(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, end) into one array."""
    sizes = np.maximum(ends - starts, 0)
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Return the start of each sliding window of `size` items that does not cross a boundary."""
    return ranges(bounds[:-1], bounds[1:] - size + 1)


def coverage_mask(n_items: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the items covered by at least one range."""
    deltas = np.bincount(starts, minlength=n_items + 1) - np.bincount(
        ends, minlength=n_items + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_delimited_words(buffer: bytes) -> np.ndarray:
    """Hash each space-terminated word in `buffer`, reading eight bytes at a time."""
    ends = np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1
    sizes = np.diff(ends, prepend=0)
    int64_view = np.ndarray(len(buffer), "<i8", buffer + bytes(8), strides=1)

    def hash_blocks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (int64_view[starts] << 8 * np.maximum(8 - n_remaining, 0))
            + n_remaining * 0x2545F4914F6CDD1D
        )

    hashes = hash_blocks(ends - sizes, sizes)
    long_word_indices = np.flatnonzero(sizes > 9)
    n_extra_blocks = (sizes[long_word_indices] - 2) // 8
    word_indices = np.repeat(long_word_indices, n_extra_blocks)
    n_remaining = sizes[word_indices] - 8 * ranges(
        np.ones_like(n_extra_blocks), n_extra_blocks + 1
    )
    np.add.at(
        hashes, word_indices, hash_blocks(ends[word_indices] - n_remaining, n_remaining)
    )
    return hashes


def build_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def records(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of roughly `max_bytes` of text to bound task memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(offsets(sizes)[:-1] // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to size-bounded chunks of `df`. It must return arrays keyed by column name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.record_batch(func(chunk)).cast(arrow_schema)

    return df.mapInArrow(process_batches, schema_ddl)
