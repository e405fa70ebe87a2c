"""Count the pages containing each token n-gram, using distributed suffix arrays.

Pages are concatenated into bundles of bounded size. Each bundle's suffix array groups identical
n-grams, giving a deduplicated list with local page counts. The lists are partitioned by n-gram hash
and merged per partition. Totals for shared n-grams are then sent back to their bundles, so the
counts do not depend on how pages are bundled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.corpus import stored
from quayside.llm.words import build_list_array, splitmix64, offsets

HASH_BASE = 0x9E3779B97F4A7C15

# Each n-gram is packed into one int64: the high bits of its hash and the low bits of its position.
POSITION_BITS = 20
POSITION_MASK = (1 << POSITION_BITS) - 1

# Shuffle bytes per packed n-gram, and approximate overhead per (bundle, partition) row.
RUN_BYTES, ROW_BYTES = 8, 24
# Slightly less than the size of a word in packed text, so a pass at most doubles disk usage.
PASS_BYTES_PER_TOKEN = 2.5

NGRAM_LISTS_SCHEMA = (
    "part bigint, bundle bigint, origin bigint, runs binary, counts binary"
)
SHARED_NGRAMS_SCHEMA = "bundle bigint, positions array<int>, totals array<bigint>"


@dataclass(frozen=True)
class Ngrams:
    """The first position, hash and local page count of each distinct n-gram in a bundle."""

    positions: np.ndarray
    hashes: np.ndarray
    n_pages: np.ndarray


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and ranks, sorting by the first `depth` tokens, then by position.

    Uses prefix doubling. Suffixes have equal rank if they share their first `depth` tokens.
    """
    ranks = np.unique(tokens, return_inverse=True)[1]
    prefix_length = 1
    while step := min(prefix_length, depth - prefix_length):
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:] + 1
        ranks = np.unique(keys, return_inverse=True)[1]
        prefix_length = prefix_length + step
    return np.sort(ranks << 32 | np.arange(len(tokens))) & 0xFFFFFFFF, ranks


def back_references(
    tokens: np.ndarray, page_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the distance from the n-gram at each position back to its first occurrence.

    The value is 0 for a first occurrence and -1 for an n-gram that extends past its page.
    """
    order, ranks = suffix_array(tokens, ngram_size)
    is_within_page = (
        np.append(page_ids, np.full(ngram_size - 1, -1))[ngram_size - 1 :] == page_ids
    )
    order = order[is_within_page[order]]
    is_first = np.diff(ranks[order], prepend=-1) != 0
    back_refs = np.full(len(tokens), -1, np.int32)
    back_refs[order] = order - order[is_first][np.cumsum(is_first) - 1]
    return back_refs


def distinct_ngrams(
    tokens: np.ndarray, page_ids: np.ndarray, back_refs: np.ndarray, ngram_size: int
) -> Ngrams:
    """Return the distinct n-grams from `back_references`, not counting pages with negative IDs."""
    repeats = np.flatnonzero((back_refs > 0) & (page_ids >= 0))
    first_positions, repeat_page_ids = np.divmod(
        np.unique(repeats - back_refs[repeats] << 32 | page_ids[repeats]), 1 << 32
    )
    n_pages = np.bincount(
        first_positions[repeat_page_ids != page_ids[first_positions]],
        minlength=len(tokens),
    )
    n_pages += (back_refs == 0) & (page_ids >= 0)
    hashes = np.zeros(max(len(tokens) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes *= HASH_BASE
        hashes += tokens[offset : offset + len(hashes)]
    positions = np.flatnonzero(n_pages)
    return Ngrams(positions, hashes[positions], n_pages[positions])


def shared_runs(
    bundles_df: DataFrame, runs_of: Callable[[dict], Ngrams], part_runs: int
) -> DataFrame:
    """Find n-grams on two or more pages, as a `shared` list of (positions, totals) per `bundle`.

    `bundles_df` must have bundle and n_tokens columns. Each task merges about `part_runs` n-grams
    at a time. N-grams are compared by hash; with a million per partition, the collision rate is
    about one in 17 million.
    """
    n_bundles, n_tokens = bundles_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    n_parts, n_passes = plan_merge_passes(n_bundles, n_tokens, part_runs)
    pass_dfs = []
    for first_part in range(0, n_parts, n_parts // n_passes):
        part_range = range(first_part, first_part + n_parts // n_passes)
        ngrams_df = map_bundles(
            bundles_df,
            partial(_partition_ngrams, runs_of, n_parts, part_range),
            NGRAM_LISTS_SCHEMA,
        )
        pass_dfs.append(
            stored(
                ngrams_df.groupBy("part").applyInArrow(
                    _merge_ngram_counts, SHARED_NGRAMS_SCHEMA
                ),
                "shared-runs",
            )
        )
    shared_by_bundle = reduce(DataFrame.union, pass_dfs).groupBy("bundle")
    return shared_by_bundle.agg(
        F.collect_list(F.struct("positions", "totals")).alias("shared")
    )


def plan_merge_passes(n_bundles: int, n_tokens: int, part_runs: int) -> tuple[int, int]:
    """Return the number of partitions and merge passes for the n-gram lists.

    The lists are several times larger than the packed text and grow with the partition count.
    Only the lists for a single pass are on disk at a time.
    """
    n_tokens = max(n_tokens, 1)
    n_parts = math.ceil(n_tokens / part_runs)
    bytes_per_token = RUN_BYTES + ROW_BYTES * min(n_bundles * n_parts / n_tokens, 1)
    n_passes = min(math.ceil(bytes_per_token / PASS_BYTES_PER_TOKEN), n_parts)
    return n_passes * math.ceil(n_parts / n_passes), n_passes


def count_pages_per_ngram(
    back_refs: np.ndarray, shared_ngrams: list[dict] | None
) -> np.ndarray:
    """Return the page count across all bundles for the n-gram at each position of a bundle."""
    totals = np.ones(len(back_refs), np.int64)
    for entry in shared_ngrams or []:
        totals[entry["positions"]] = entry["totals"]
    return totals[np.arange(len(back_refs)) - np.maximum(back_refs, 0)] * (
        back_refs >= 0
    )


def map_bundles(
    bundles_df: DataFrame, func: Callable[[dict], dict], output_schema: str
) -> DataFrame:
    """Apply `func` to one bundle at a time. It must return arrays keyed by column name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                result = func(batch.slice(row_index, 1).to_pylist()[0])
                yield pa.record_batch(result).select(arrow_schema.names).cast(
                    arrow_schema
                )

    return bundles_df.mapInArrow(process_batches, output_schema)


def _partition_ngrams(
    runs_of: Callable[[dict], Ngrams], n_parts: int, wanted: range, bundle: dict
) -> dict:
    ngrams = runs_of(bundle)
    part_ids = (splitmix64(ngrams.hashes) % n_parts).view(np.int64)
    selected = np.flatnonzero((part_ids >= wanted.start) & (part_ids < wanted.stop))
    part_ids, selected = np.divmod(
        np.sort(part_ids[selected] << 32 | selected), 1 << 32
    )
    positions = ngrams.positions[selected]
    base_offsets = positions & ~POSITION_MASK
    starts = np.flatnonzero(
        np.diff(part_ids, prepend=-1) | np.diff(base_offsets, prepend=-1)
    )

    def to_binary_array(values: np.ndarray) -> pa.Array:
        byte_offsets = np.append(starts, len(values)) * values.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

    return {
        "part": part_ids[starts],
        "bundle": np.full(len(starts), bundle["bundle"]),
        "origin": base_offsets[starts],
        "runs": to_binary_array(
            ngrams.hashes[selected].view(np.int64) & ~POSITION_MASK
            | positions - base_offsets
        ),
        "counts": to_binary_array(ngrams.n_pages[selected].astype(np.int32)),
    }


def _merge_ngram_counts(part: pa.Table) -> pa.Table:
    buffers = part["runs"].to_pylist()
    packed_ngrams = np.frombuffer(b"".join(buffers), np.int64)
    counts = np.frombuffer(b"".join(part["counts"].to_pylist()), np.int32)
    ranks = np.unique(packed_ngrams >> POSITION_BITS, return_inverse=True)[1]
    totals = np.bincount(ranks, counts).astype(np.int64)[ranks]
    shared_indices = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(
        shared_indices,
        offsets([len(buffer) // packed_ngrams.itemsize for buffer in buffers]),
    )
    positions = (
        np.repeat(part["origin"].to_numpy(), np.diff(bounds))
        | packed_ngrams[shared_indices] & POSITION_MASK
    )
    result = {
        "bundle": part["bundle"],
        "positions": build_list_array(bounds, positions.astype(np.int32)),
        "totals": build_list_array(bounds, totals[shared_indices]),
    }
    return pa.table(result).filter(np.diff(bounds) > 0)
