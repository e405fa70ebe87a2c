"""Exact and near-duplicate line removal across a corpus.

Near duplicates are found with deletion neighbourhoods (FastSS: Bocek, Hunt and Stiller, 2007). Two
lines are within k edits if deleting characters from both gives the same variant, where a deletion
at the same position in both counts as one substitution. Each key hashes a variant and its
substitution positions, so lines that share a key match if their remaining deletions fit the edit
budget. Each line is then compared only with the earliest line for each of its keys, which partial
aggregation can compute however many lines share the key.

A line of n characters has about 2n keys for one edit and O(n^2) for two. Two cheaper, lossless
filters run first: exact duplicates are collapsed, and a line is pruned if none of its k + 1
segments occurs at a compatible position in any other line.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import (
    apply_edits,
    has_words,
    let,
    repartition_for_fanout,
    stored,
)
from quayside.llm.words import splitmix64
from quayside.operators.lookup import lookup_join

HASH_BASE = 0x9E3779B97F4A7C15
KEYS_PER_BATCH = 1 << 17


def repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Return the doc_id and zero-based line_no of every line that matches an earlier line.

    Texts are split on line feeds, and lines are ordered by doc_id and then by position. Two lines
    match if they are equal, or if both have at least `min_chars` code points and their Levenshtein
    distance is at most `max_edits`. Lines without words never match.
    """
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line = F.col("line")
    hashed_lines = stored(
        lines.filter(has_words(line))
        .withColumn("length", F.length(line))
        .select(
            F.struct("doc_id", "line_no").alias("place"),
            F.struct(F.xxhash64(line), F.hash(line)).alias("digest"),
            F.when(F.col("length") >= min_chars, _segment_keys(max_edits)).alias(
                "segments"
            ),
        ),
        "lines",
    )
    digest_stats = hashed_lines.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    annotated = lookup_join(
        hashed_lines,
        stored(digest_stats.filter("n > 1").drop("n"), "shared-lines"),
        "digest",
    )
    duplicates = annotated.filter("place > first").select("place")
    if max_edits:
        distinct_lines = annotated.filter("first IS NULL OR place = first")
        duplicates = duplicates.union(
            _find_near_duplicates(_find_candidates(distinct_lines, texts), max_edits)
        )
    return duplicates.select("place.*")


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 20) -> DataFrame:
    """Remove the lines found by `repeated_lines`. Texts may become empty; nulls are preserved."""
    duplicates = repeated_lines(docs, max_edits, min_chars)
    edits = duplicates.groupBy("doc_id").agg(F.collect_set("line_no").alias("edit"))

    def drop_lines(text: Column, line_nos: Column) -> Column:
        def join_remaining(lines: Column) -> Column:
            remaining_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), line_nos
            )
            return F.array_join(
                F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        return let(F.split(text, "\n"), join_remaining)

    return apply_edits(docs, stored(edits, "repeated-lines"), drop_lines)


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that any two lines within `max_edits` share at least one.

    At least one segment of the shorter line is unedited and appears in the longer line at a bounded
    shift (Pass-Join: Li et al., 2011).
    """
    n_segments = max_edits + 1
    keys = []
    for length_diff, segment in product(range(n_segments), repeat=2):
        length = f"(length - {length_diff}L)"
        start, end = (
            f"{length} * {n} div {n_segments}" for n in (segment, segment + 1)
        )
        edits_after = max_edits - segment
        min_shift = max(-segment, length_diff - edits_after)
        max_shift = min(segment, length_diff + edits_after)
        for shift in range(min_shift, max_shift + 1):
            text = f"substring(line, int({start} + {shift + 1}), int({end} - {start}))"
            keys.append(F.expr(f"xxhash64({length}, {segment}, {text})"))
    return F.array_distinct(F.array(*keys))


def _find_candidates(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return lines that share a segment key, with their text and an `id` ordered by `place`."""
    segment_keys = distinct_lines.select("place", F.explode("segments").alias("key"))
    shared_keys = stored(
        segment_keys.groupBy("key").count().filter("count > 1").select("key"),
        "segments",
    )
    grouped_by_doc = lookup_join(segment_keys, shared_keys, "key", how="inner").groupBy(
        "place.doc_id"
    )
    candidate_positions = stored(
        grouped_by_doc.agg(F.collect_set("place").alias("places")), "suspect-places"
    )

    def extract_lines(lines: Column) -> Column:
        def extract_line(position: Column) -> Column:
            return F.struct(
                position.alias("place"), F.get(lines, position["line_no"]).alias("line")
            )

        return F.transform("places", extract_line)

    candidate_docs = lookup_join(texts, candidate_positions, "doc_id", how="inner")
    lines = candidate_docs.select(
        F.inline(let(F.split("text", "\n"), extract_lines))
    ).filter("line IS NOT NULL")
    # Materialise before sorting so that the sort's sampling pass does not rescan the corpus.
    sorted_lines = stored(lines.distinct(), "suspect-lines").orderBy("place", "line")
    return stored(
        sorted_lines.withColumn("id", F.monotonically_increasing_id()), "suspects"
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, n_keys = [], 0
        for batch in batches:
            for line_id, line in zip(
                batch["id"].to_pylist(), batch["line"].to_pylist()
            ):
                for keys, n_deleted, n_spare in variant_keys(line, max_edits):
                    pending.append((keys, line_id, n_deleted, n_spare))
                    n_keys += len(keys)
                    if n_keys >= KEYS_PER_BATCH:
                        yield _build_variant_batch(pending)
                        pending, n_keys = [], 0
        if pending:
            yield _build_variant_batch(pending)

    schema = "key bigint, id bigint, n_deleted bigint, n_spare bigint"
    variants = repartition_for_fanout(candidates.select("id", "line"), "id").mapInArrow(
        generate_variants, schema
    )
    min_id_exprs = (
        f"min(IF(n_deleted <= {n}, id, NULL))" for n in range(max_edits + 1)
    )
    shared_keys = (
        variants.groupBy("key")
        .agg(
            F.expr(f"array({', '.join(min_id_exprs)}) AS earliest"),
            F.max("id").alias("last"),
        )
        .filter(f"earliest[{max_edits}] < last")
        .drop("last")
    )
    id_pairs = (
        lookup_join(
            variants, stored(shared_keys, "shared-variants"), "key", how="inner"
        )
        .selectExpr("id", "earliest[int(n_spare)] AS other_id")
        .filter("other_id < id")
        .distinct()
    )
    other_lines = candidates.selectExpr("id AS other_id", "line AS other_line")
    line_pairs = lookup_join(
        lookup_join(id_pairs, candidates, "id"), other_lines, "other_id"
    )
    return line_pairs.filter(
        F.levenshtein("line", "other_line", max_edits) >= 0
    ).select("place")


def variant_keys(line: str, max_edits: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield (key array, plain deletion count, remaining edit budget) for a line's variants."""
    code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    terms = splitmix64(code_points + 1) * np.cumprod(
        np.full(len(code_points), HASH_BASE, np.uint64)
    )
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    yield prefix[-1:], 0, max_edits
    for n_edits in range(1, max_edits + 1):
        for leading in combinations(range(len(code_points) - 1), n_edits - 1):
            last = np.arange(leading[-1] + 1 if leading else 0, len(code_points))
            positions = [*(np.array([pos]) for pos in leading), last]
            variants = prefix[positions[0]]
            for n, (pos, end) in enumerate(
                zip(positions, [*positions[1:], len(code_points)]), 1
            ):
                variants = variants + (prefix[end] - prefix[pos + 1]) * pow(
                    HASH_BASE, -n, 1 << 64
                )
            position_hashes = [
                splitmix64(~(pos - n)) for n, pos in enumerate(positions)
            ]
            for n_replaced in range(n_edits + 1):
                for replaced in combinations(position_hashes, n_replaced):
                    yield sum(
                        replaced, variants
                    ), n_edits - n_replaced, max_edits - n_edits


def _build_variant_batch(pending: list[tuple]) -> pa.RecordBatch:
    keys, *metadata = zip(*pending)
    sizes = [len(key_array) for key_array in keys]
    columns = [
        np.concatenate(keys).view(np.int64),
        *(np.repeat(c, sizes) for c in metadata),
    ]
    return pa.record_batch(columns, ["key", "id", "n_deleted", "n_spare"])
