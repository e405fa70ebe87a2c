"""Split runs of consecutive messages into blocks by message count or age.

A message is the last in its block if it brings the block to `max_count` messages or if its arrival
time exceeds the anchor plus the age limit. Its timestamp becomes the next block's anchor. Each
block boundary therefore depends on the previous one, which no built-in window function can express.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class MessageRuns:
    """Sorted runs of messages, each preceded by header rows with the rules to apply to it.

    A header row has a `rule` struct with `max_count`, `max_age_us` and the open block's state:
    `block_id`, `held` (its message count) and `anchor`. A message row has `position`, `at` (its
    arrival time) and `n_bytes`.
    """

    def __init__(self, rows: pa.Table):
        is_header = rows["position"].is_null().to_numpy()
        messages = rows.filter(~is_header)
        headers = rows["rule"].filter(is_header).combine_chunks()
        self.position = messages["position"].to_numpy()
        self.at = messages["at"].to_numpy()
        self.bytes_before = np.append(
            0, np.cumsum(messages["n_bytes"].to_numpy(), dtype=np.int64)
        )
        start = np.cumsum(~is_header)[is_header]
        stop = np.append(start, len(messages))[
            np.searchsorted(start, start, side="right")
        ]
        has_rule = np.array(headers.field("max_count").is_valid())
        self.start = start[has_rule]
        self.stop = stop[has_rule]
        self.rule = {
            field.name: headers.field(field.name).filter(has_rule)
            for field in headers.type
        }
        self.rule["anchor"] = pc.coalesce(self.rule["anchor"], self.at[self.start])

    @classmethod
    def among(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[MessageRuns]:
        """Regroup record batches so that no run is split across a batch boundary."""
        pending = []
        for batch in batches:
            is_header = np.array(batch["position"].is_null())
            if split_idx := (np.flatnonzero(is_header[1:] > is_header[:-1]) + 1).max(
                initial=0
            ):
                yield cls(pa.Table.from_batches([*pending, batch[:split_idx]]))
                pending = []
            pending.append(batch[split_idx:])
        if pending:
            yield cls(pa.Table.from_batches(pending))

    def blocks(self) -> dict[str, pa.Array]:
        """Return columns with one row per rule and block. The last block of each run is open."""
        ends = [
            _find_block_ends(times.tolist(), *rule) + [len(times)]
            for times, *rule in self._cases()
        ]
        ends_array = pa.array(ends, pa.list_(pa.int64()))
        rule_idx = ends_array.value_parent_indices().to_numpy()
        rule_offsets = ends_array.offsets.to_numpy()
        rule = {name: column.take(rule_idx) for name, column in self.rule.items()}
        block_idx = np.arange(len(rule_idx)) - rule_offsets[rule_idx]
        is_first = block_idx == 0
        is_open = block_idx == np.diff(rule_offsets)[rule_idx] - 1
        stop = self.start[rule_idx] + ends_array.values.to_numpy()
        start = np.where(is_first, self.start[rule_idx], np.roll(stop, 1))
        n_messages = stop - start
        is_full = (
            n_messages + is_first * rule["held"].to_numpy()
            >= rule["max_count"].to_numpy()
        )
        offsets = np.append(0, np.cumsum(n_messages))
        message_idx = np.arange(offsets[-1]) + np.repeat(
            start - offsets[:-1], n_messages
        )
        return rule | {
            "block_id": pc.add(rule["block_id"], block_idx),
            "held": pc.if_else(is_first, rule["held"], 0),
            "anchor": pc.if_else(is_first, rule["anchor"], self.at[start - 1]),
            "first": pa.array(
                self.position.take(start, mode="clip"), mask=n_messages == 0
            ),
            "last": pa.array(self.position[stop - 1], mask=n_messages == 0),
            "n_messages": pa.array(n_messages),
            "n_bytes": pa.array(self.bytes_before[stop] - self.bytes_before[start]),
            "is_full": pa.array(is_full, mask=is_open),
            "members": pa.ListArray.from_arrays(offsets, self.position[message_idx]),
        }

    def effects(self) -> dict[str, pa.Array]:
        """Return columns with one row per rule, including the BlockTransition of its run."""
        transitions = [
            BlockTransition.of(times, count, age)
            for times, count, age, _, _ in self._cases()
        ]
        return self.rule | {
            name: pa.array([getattr(t, name) for t in transitions])
            for name in BlockTransition._fields
        }

    def _cases(self) -> Iterator[tuple]:
        times = (self.at[start:stop] for start, stop in zip(self.start, self.stop))
        names = ("max_count", "max_age_us", "held", "anchor")
        return zip(times, *(self.rule[name].to_numpy().tolist() for name in names))


def _find_block_ends(
    times: list[int], max_count: int, max_age: int, n_buffered: int, anchor: int
) -> list[int]:
    ends = []
    max_position = max_count - n_buffered
    deadline = anchor + max_age
    for position, timestamp in enumerate(times, start=1):
        if position >= max_position or timestamp > deadline:
            ends.append(position)
            max_position = position + max_count
            deadline = timestamp + max_age
    return ends


def _find_next_block_ends(
    times: np.ndarray, max_count: int, max_age: int
) -> np.ndarray:
    """For each message, assume it closes a block and return the index that closes the next one.

    The index may be out of bounds. Uses vectorized binary lifting over a sparse table of range
    maxima to skip timestamps that are within the deadline.
    """
    n = len(times)
    sparse_table = [times]
    while (width := 1 << len(sparse_table) - 1) < min(max_count, n):
        prev = sparse_table[-1]
        sparse_table.append(
            np.append(np.maximum(prev[:-width], prev[width:]), prev[-width:])
        )
    next_end = np.arange(1, n + 1)
    max_end = np.arange(n) + max_count
    deadline = times + max_age
    for level, range_max in reversed(list(enumerate(sparse_table))):
        within_deadline = range_max.take(next_end, mode="clip") <= deadline
        next_end = np.minimum(next_end + within_deadline * (1 << level), max_end)
    return next_end


class BlockTransition(NamedTuple):
    """The state transition that a run of `n` messages applies to any open block.

    The initial state only determines which message closes the first block, and that is one of the
    first `max_count`. For each candidate, the arrays store the running maximum timestamp, the
    number of blocks the run closes, and the state of the block left open. Transitions of adjacent
    runs compose into one of the same size, so a long sequence can be processed in parallel.
    """

    n: int
    latest: np.ndarray
    n_closed: np.ndarray
    left_held: np.ndarray
    left_anchor: np.ndarray

    @classmethod
    def of(cls, times: np.ndarray, max_count: int, max_age: int) -> BlockTransition:
        n, max_count = len(times), max(max_count, 1)
        next_end = _find_next_block_ends(times, max_count, max_age)
        n_later_blocks = (next_end < n).astype(np.int64)
        last_end = np.where(next_end < n, next_end, np.arange(n))
        while n_later_blocks[last_end[:max_count]].any():
            n_later_blocks = n_later_blocks + n_later_blocks[last_end]
            last_end = last_end[last_end]
        running_max = np.maximum.accumulate(times[:max_count])
        last_end = last_end[:max_count]
        return cls(
            n,
            running_max,
            n_later_blocks[:max_count] + 1,
            n - 1 - last_end,
            times[last_end],
        )

    def apply(
        self, max_count: int, max_age: int, block_id, n_buffered, anchor
    ) -> tuple:
        """Return the open block's state after the run, given its prior state (scalars or arrays)."""
        end_by_age = np.searchsorted(self.latest, anchor + max_age, side="right")
        first_end = np.minimum(np.maximum(max_count - n_buffered - 1, 0), end_by_age)
        closes_block = first_end < self.n
        first_end = np.where(closes_block, first_end, 0)
        return (
            block_id + np.where(closes_block, self.n_closed[first_end], 0),
            np.where(closes_block, self.left_held[first_end], n_buffered + self.n),
            np.where(closes_block, self.left_anchor[first_end], anchor),
        )

    def then(
        self, other: BlockTransition, max_count: int, max_age: int
    ) -> BlockTransition:
        """Compose this transition with `other`, the transition of the next run."""
        head = (self.latest, *other.apply(max_count, max_age, *self[2:]))
        tail = (np.maximum(other.latest, self.latest[-1]), *other[2:])
        combined = (
            np.concatenate(pair)[: max(max_count, 1)] for pair in zip(head, tail)
        )
        return BlockTransition(self.n + other.n, *combined)
