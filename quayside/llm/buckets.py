"""An equi-join on signature keys that returns connected components instead of pairs.

A bucket of n near-duplicates has O(n^2) similar pairs, but n - 1 edges are enough to connect them.
Each bucket is therefore shuffled to one task, which skips pairs that are already connected and
emits only a spanning forest.

A bucket too large for one task is first split into chunks, and its most duplicated member is
replicated to each chunk as a pivot. That connects most near-duplicates at linear cost. Members
still outside the bucket's largest component are then compared with all other members in a grid of
tiles, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import connected_components, with_component
from quayside.llm.corpus import stored
from quayside.llm.words import offsets, ranges
from quayside.operators.lookup import lookup_join
from quayside.operators.ordered import top_row_per_key

LARGE_BUCKET_ROWS = 32


@dataclass(frozen=True)
class SimilarityVerifier:
    """Callbacks that verify candidate pairs within a task. Rows have `node` and `payload`.

    `test(rows)` returns a vectorized predicate that checks pairs of row indices for similarity.
    The optional `subkeys(rows)` returns arrays of blocking keys, and similar rows must match on at
    least one. In large buckets, only rows that share a blocking key are compared.
    """

    test: Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]
    subkeys: Callable[[pa.RecordBatch], list[np.ndarray]] | None = None


def cluster_buckets(
    members: DataFrame, verifier: SimilarityVerifier, chunk_size: int
) -> DataFrame:
    """Cluster similar nodes that share a key. See `connected_components` for the output schema.

    `members` has `key` and `node` (both bigint), `copies` (the duplicate count) and `payload`.
    `chunk_size` is the target number of rows per chunk and does not affect the result.
    """
    bucket_sizes = members.groupBy("key").agg(
        F.ceil(F.count("*") / chunk_size).alias("n_pieces")
    )
    large_buckets = stored(bucket_sizes.filter("n_pieces > 1"), "large-buckets")
    if large_buckets.isEmpty():
        return connected_components(
            _find_edges(_assign_tiles(members, F.lit(0)), verifier)
        )

    salted = lookup_join(members, large_buckets, "key").withColumn(
        "draw", F.xxhash64("key", "node")
    )
    skewed = stored(salted.filter("n_pieces IS NOT NULL"), "crowded")
    pivots = top_row_per_key(skewed, ["key"], "copies", "node").withColumn(
        "at", _explode_range("n_pieces")
    )
    chunks = _assign_tiles(salted, F.coalesce(F.pmod("draw", "n_pieces"), F.lit(0)))
    components = connected_components(
        _find_edges(chunks.unionByName(_assign_tiles(pivots, F.col("at"))), verifier)
    )

    extra_edges = _find_edges(
        _tile_large_buckets(with_component(skewed, components), chunk_size),
        verifier,
        "component",
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(extra_edges.union(components))


def _tile_large_buckets(skewed: DataFrame, chunk_size: int) -> DataFrame:
    """Build tiles that pair each member outside a bucket's largest component with all members."""
    n_outliers = F.sum("count") - F.max("count")
    unresolved_buckets = (
        skewed.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("main"),
            F.ceil(n_outliers / chunk_size).alias("n_rows"),
        )
        .filter("n_rows > 0")
    )
    members = lookup_join(
        skewed, stored(unresolved_buckets, "unsettled"), "key", how="inner"
    )
    outliers = members.filter("component != main").withColumn(
        "at", _explode_range("n_pieces")
    )
    candidates = members.withColumn("at", _explode_range("n_rows"))
    return _assign_tiles(
        outliers, F.expr("pmod(draw, n_rows) * n_pieces + at")
    ).unionByName(
        _assign_tiles(
            candidates, F.expr("at * n_pieces + pmod(draw, n_pieces)"), leads=False
        )
    )


def _explode_range(count_col: str) -> Column:
    return F.expr(f"explode(sequence(0, {count_col} - 1))")


def _assign_tiles(members: DataFrame, tile: Column, leads: bool = True) -> DataFrame:
    """Assign members to tiles. Rows with `leads` set are compared with all later rows in a tile."""
    tile_cols = [tile.cast("long").alias("tile"), F.lit(leads).alias("leads")]
    id_cols = [name for name in ("node", "component") if name in members.columns]
    return members.select("key", *tile_cols, "copies", *id_cols, "payload")


def _find_edges(
    tiles: DataFrame, verifier: SimilarityVerifier, id_col: str = "node"
) -> DataFrame:
    """Return edges between the `id_col` values of similar rows, using each row's own payload."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_tile_start = _tile_bounds(rows)[-2]
            pending = [rows.slice(last_tile_start)]
            if last_tile_start:
                yield _spanning_forest(rows.slice(0, last_tile_start), verifier, id_col)
        for rows in pending:
            yield _spanning_forest(rows, verifier, id_col)

    sort_cols = ["key", "tile", F.desc("leads"), F.desc("copies")]
    partitioned = (
        tiles.repartition("key", "tile").sortWithinPartitions(*sort_cols).drop("copies")
    )
    return stored(
        partitioned.mapInArrow(find_partition_edges, "node bigint, other bigint"),
        "links",
    )


def _tile_bounds(rows: pa.RecordBatch) -> np.ndarray:
    return _group_bounds(rows["key"].to_numpy(), rows["tile"].to_numpy())


def _group_bounds(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.r_[True, (major[1:] != major[:-1]) | (minor[1:] != minor[:-1]), True]
    )


def _spanning_forest(
    rows: pa.RecordBatch, verifier: SimilarityVerifier, id_col: str
) -> pa.RecordBatch:
    """Build a spanning forest with union-find, comparing each row with later rows in its group."""
    is_similar = verifier.test(rows)
    is_probe = rows["leads"].to_numpy(zero_copy_only=False)
    nodes, node_idx = np.unique(rows[id_col].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for order, bounds in _iter_groupings(rows, verifier):
        probes, ends = bounds[:-1], bounds[1:]
        while (is_active := is_probe[order[probes]] & (probes + 1 < ends)).any():
            probes, ends = probes[is_active], ends[is_active]
            n_candidates = ends - probes - 1
            left = np.repeat(order[probes], n_candidates)
            right = order[ranges(probes + 1, ends)]
            is_disconnected = roots[node_idx[left]] != roots[node_idx[right]]
            left = left[is_disconnected]
            right = right[is_disconnected]
            is_match = is_similar(left, right)
            roots = _union_roots(
                roots, node_idx[left[is_match]], node_idx[right[is_match]]
            )
            is_unresolved = np.logical_or.reduceat(
                is_disconnected, offsets(n_candidates)[:-1]
            )
            probes = probes[is_unresolved] + 1
            ends = ends[is_unresolved]
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "other": nodes[roots[is_child]]})


def _iter_groupings(
    rows: pa.RecordBatch, verifier: SimilarityVerifier
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row order, group boundaries) pairs that define the groups to compare within."""
    bounds = _tile_bounds(rows)
    sizes = np.diff(bounds)
    if verifier.subkeys is None or sizes @ sizes < LARGE_BUCKET_ROWS * len(rows):
        yield np.arange(len(rows)), bounds
        return
    tile_ids = np.repeat(np.arange(len(sizes)), sizes)
    for subkey in verifier.subkeys(rows):
        order = np.lexsort((subkey, tile_ids))
        yield order, _group_bounds(tile_ids, subkey[order])


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        pairs = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
