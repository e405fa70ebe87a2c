"""Deduplicate long passages across documents using paragraph-level MinHash LSH.

Each paragraph (a line with words) gets MinHash bands over its word shingles. Paragraphs that
collide in a band are verified by exact Jaccard similarity. Matches form connected components, each
of which is retained only in its earliest document.

Paragraph similarity misses a passage pasted into the middle of a longer paragraph. To catch these,
every sliding window of the minimum length (`stretches` in the schema) gets its own band: the
minimum hash of its long shingles. Identical windows always collide. Adjacent windows usually share
a band and are merged into one section for the join. Whole sections match inside a copied passage,
so individual windows are compared only at its boundaries, where colliding sections differ.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.buckets import SimilarityVerifier, cluster_buckets
from quayside.llm.components import with_component
from quayside.llm.corpus import NOT_SPACE, SPACE, apply_edits, let, merge_runs, stored
from quayside.llm.words import (
    TokenizedTexts,
    build_list_array,
    map_texts,
    splitmix64,
    offsets,
    ranges,
    records,
    window_starts,
)
from quayside.operators.lookup import lookup_join

HASH_BASE = 0x9E3779B97F4A7C15

SIGNATURES_SCHEMA = """doc_id bigint,
    sections array<struct<key: bigint, node: bigint, first_word: int, end_word: int>>,
    paragraphs array<struct<node: bigint, first_word: int, end_word: int, bands: array<bigint>>>"""
CANDIDATE_HASHES_SCHEMA = """doc_id bigint, stretches array<struct<key: bigint, first_word: int>>,
    paragraphs array<struct<node: bigint, payload: array<bigint>>>"""


@dataclass(frozen=True)
class PassageRule:
    """Settings for duplicate passage detection.

    `recall` is the collision probability for paragraphs exactly at the `similarity` threshold.
    More similar pairs are missed far less often, and identical ones are never missed. `piece_rows`
    does not affect the result.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 96
    piece_rows: int = 1024

    def banding(self) -> tuple[int, int]:
        """Return the most selective (band count, hashes per band) that achieves `recall`."""
        for n_rows in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // n_rows + 1):
                if 1 - (1 - self.similarity**n_rows) ** n_bands >= self.recall:
                    return n_bands, n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return doc_id and `passages` (first_word, end_word, origin) for documents with duplicates.

    A word is repeated if its paragraph's component, or a window of `min_words` containing it,
    occurs in a document with a lower doc_id. A passage is a run of at least `min_words` repeated
    words, so a common phrase alone does not qualify. `origin` is the document that retains the
    passage's start. Words are indexed from 0 and compared by 64-bit hash after ASCII lowercasing.
    """
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    signatures = stored(
        map_texts(texts, partial(_compute_signatures, rule), SIGNATURES_SCHEMA),
        "signatures",
    )
    paragraphs = signatures.select("doc_id", F.inline("paragraphs"))
    paragraph_stats = paragraphs.groupBy("node").agg(
        F.min("doc_id").alias("origin"), F.count("*").alias("copies")
    )
    exact_duplicates = stored(paragraph_stats.filter("copies > 1"), "copied-paragraphs")
    originals = lookup_join(paragraphs, exact_duplicates, "node").filter(
        "origin IS NULL OR origin = doc_id"
    )
    bands = originals.select(
        "doc_id", "node", "copies", F.explode("bands").alias("key")
    )
    collisions = _find_collisions(bands).fillna({"copies": 1})
    sections, ambiguous_sections = _resolve_section_origins(
        signatures.select("doc_id", F.inline("sections"))
    )

    candidate_keys = (
        collisions.select("doc_id", "node")
        .unionByName(ambiguous_sections, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.collect_set("node").alias("nodes"), F.collect_set("key").alias("keys"))
    )
    candidate_docs = texts.join(stored(candidate_keys, "wanted"), "doc_id")
    candidate_hashes = stored(
        map_texts(
            candidate_docs,
            partial(_compute_candidate_hashes, rule),
            CANDIDATE_HASHES_SCHEMA,
        ),
        "evidence",
    )

    shingles = candidate_hashes.select(F.inline("paragraphs"))
    members = stored(
        lookup_join(collisions.drop("doc_id"), shingles, "node", how="inner"), "members"
    )
    verifier = SimilarityVerifier(partial(_make_jaccard_predicate, rule.similarity))
    components = cluster_buckets(members, verifier, rule.piece_rows)
    nodes = (
        exact_duplicates.select("node", "origin")
        .union(collisions.select("node", "doc_id"))
        .distinct()
    )
    labelled = with_component(nodes, components)
    component_origins = labelled.groupBy("component").agg(
        F.min("origin").alias("origin")
    )
    node_origins = lookup_join(
        labelled.drop("origin"), component_origins, "component"
    ).drop("component")
    paragraph_origins = lookup_join(
        paragraphs, stored(node_origins, "origins"), "node", how="inner"
    )

    merged = (
        paragraph_origins.unionByName(sections, allowMissingColumns=True)
        .filter("doc_id > origin")
        .select("doc_id", F.struct("first_word", "end_word", "origin").alias("run"))
        .unionByName(_find_repeated_spans(candidate_hashes, rule.min_words))
        .groupBy("doc_id")
        .agg(merge_runs(F.collect_list("run")).alias("runs"))
    )
    long_runs = F.filter(
        "runs", lambda run: run["end_word"] - run["first_word"] >= rule.min_words
    )
    return merged.select("doc_id", long_runs.alias("passages")).filter(
        "size(passages) > 0"
    )


def dedup_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Remove the passages found by `find_repeated_passages`. Surrounding whitespace, duplicates
    within a single document and null texts are preserved."""
    edits = find_repeated_passages(docs, rule).withColumnRenamed("passages", "edit")
    return apply_edits(docs, stored(edits, "passages"), _remove_word_runs)


def _find_collisions(df: DataFrame) -> DataFrame:
    shared_keys = stored(
        df.groupBy("key").count().filter("count > 1").select("key"), "shared-bands"
    )
    return stored(df.join(shared_keys, "key"), "collisions")


def _resolve_section_origins(sections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return colliding sections with their `origin`, and the (doc_id, key) of first occurrences
    that collide with a section whose content differs."""
    sections = _find_collisions(sections)
    variants = stored(
        sections.groupBy("key", "node").agg(F.min("doc_id").alias("origin")), "sections"
    )
    ambiguous_keys = variants.groupBy("key").count().filter("count > 1")
    ambiguous_sections = lookup_join(
        variants, ambiguous_keys, "key", how="inner"
    ).selectExpr("origin AS doc_id", "key")
    return sections.join(variants, ["key", "node"]), ambiguous_sections


def _find_repeated_spans(candidate_hashes: DataFrame, min_words: int) -> DataFrame:
    windows = candidate_hashes.select("doc_id", F.inline("stretches"))
    window_stats = windows.groupBy("key").agg(
        F.min("doc_id").alias("origin"), F.count("*").alias("n")
    )
    starts = (
        lookup_join(
            windows,
            stored(window_stats.filter("n > 1").drop("n"), "stretches"),
            "key",
            how="inner",
        )
        .filter("doc_id > origin")
        .groupBy("doc_id", "origin")
        .agg(F.sort_array(F.collect_set("first_word")).alias("starts"))
    )

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "starts", lambda pos, i: ~F.get("starts", i + step).eqNullSafe(pos + step)
        )

    def build_run(first: Column, last: Column) -> Column:
        return F.struct(
            first.alias("first_word"), (last + min_words).alias("end_word"), "origin"
        )

    return starts.select(
        "doc_id",
        F.explode(F.zip_with(find_boundaries(-1), find_boundaries(1), build_run)).alias(
            "run"
        ),
    )


def _remove_word_runs(text: Column, runs: Column) -> Column:
    def join_remaining(tokens: Column) -> Column:
        leading_offset = (~tokens[0].rlike(NOT_SPACE)).cast("int")
        run_ends = F.transform(
            runs, lambda run: 2 * run["end_word"] - 1 + leading_offset
        )
        run_starts = F.transform(
            runs, lambda run: 2 * run["first_word"] + leading_offset
        )
        remaining_slices = F.zip_with(
            F.array_prepend(run_ends, 0),
            F.array_append(run_starts, F.size(tokens)),
            lambda start, end: F.slice(
                tokens, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )
        return F.array_join(F.flatten(remaining_slices), "")

    words_and_spaces = F.regexp_extract_all(text, F.lit(f"{NOT_SPACE}+|{SPACE}+|^$"), 0)
    return F.when(F.isnotnull(runs), let(words_and_spaces, join_remaining))


class _HashedChunk:
    """A tokenised chunk of texts with paragraph and shingle hashes."""

    def __init__(self, texts: pa.Array, rule: PassageRule):
        self.words = TokenizedTexts(texts)
        self._rule = rule
        hashes = self.words.hashes()
        bounds = self.words.line_bounds()
        self.firsts, self.ends = bounds[:-1], bounds[1:]
        positions = np.arange(len(hashes)) - np.repeat(self.firsts, np.diff(bounds))
        self.nodes = np.add.reduceat(
            splitmix64(hashes + splitmix64(positions)), self.firsts
        ).view(np.int64)
        powers = np.cumprod(np.full(len(hashes), HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def grams(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + size] - self._sums[starts]) * self._inverses[starts]
        )

    def shingles(self, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of the selected paragraphs and each paragraph's offsets."""
        size = self._rule.shingle_words
        starts = self.firsts[selected]
        ends = self.ends[selected] - size + 1
        return self.grams(ranges(starts, ends), size), offsets(ends - starts)

    def stretch_bands(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start index and the minimum hash of its half-length shingles."""
        window_size = self._rule.min_words
        shingle_size = math.ceil(self._rule.min_words / 2)
        min_hashes = self.grams(
            np.arange(len(self.words) - shingle_size + 1), shingle_size
        )
        width = 1
        while step := min(width, window_size - shingle_size + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        starts = window_starts(self.words.first, window_size)
        return starts, min_hashes[starts].view(np.int64)

    def in_text(self, starts: np.ndarray) -> np.ndarray:
        return starts - self.words.first[self.words.text_of(starts)]


def _compute_signatures(rule: PassageRule, chunk: pa.RecordBatch) -> dict:
    hashed = _HashedChunk(chunk["text"], rule)
    n_bands, n_rows = rule.banding()
    n_words = hashed.ends - hashed.firsts
    has_shingles = n_words >= rule.shingle_words
    shingles, bounds = hashed.shingles(has_shingles)
    shingles = shingles.astype(np.uint32)
    factors = splitmix64(np.arange(1, n_bands * n_rows + 1)).astype(np.uint32) | 1
    bands = np.zeros((len(bounds) - 1, n_bands), np.uint64)
    for i, factor in enumerate(factors):
        min_hashes = np.minimum.reduceat(shingles * factor, bounds[:-1])
        bands[:, i % n_bands] = splitmix64(bands[:, i % n_bands] + min_hashes)

    first_word = hashed.in_text(hashed.firsts)
    paragraphs = records(
        node=hashed.nodes,
        first_word=first_word,
        end_word=first_word + n_words,
        bands=build_list_array(
            offsets(has_shingles * n_bands), bands.ravel().view(np.int64)
        ),
    )
    starts, min_hashes = hashed.stretch_bands()
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(min_hashes) != 0) | (
        np.diff(hashed.words.text_of(starts)) != 0
    )
    section_starts = starts[is_boundary[:-1]]
    sizes = starts[is_boundary[1:]] + rule.min_words - section_starts
    sections = records(
        key=min_hashes[is_boundary[:-1]],
        node=hashed.grams(section_starts, sizes).view(np.int64),
        first_word=hashed.in_text(section_starts),
        end_word=hashed.in_text(section_starts) + sizes,
    )
    return {
        "doc_id": chunk["doc_id"],
        "sections": hashed.words.per_text(section_starts, sections),
        "paragraphs": hashed.words.per_text(hashed.firsts, paragraphs),
    }


def _compute_candidate_hashes(rule: PassageRule, chunk: pa.RecordBatch) -> dict:
    """Compute shingles for colliding paragraphs and full hashes for colliding windows."""
    hashed = _HashedChunk(chunk["text"], rule)
    _, first_indices, _ = np.intersect1d(
        hashed.nodes, chunk["nodes"].flatten(), return_indices=True
    )
    selected = np.sort(first_indices)
    shingles, bounds = hashed.shingles(selected)
    paragraphs = records(
        node=hashed.nodes[selected],
        payload=build_list_array(bounds, shingles.view(np.int64)),
    )
    starts, min_hashes = hashed.stretch_bands()
    doc_indices = np.repeat(np.arange(len(chunk)), chunk["keys"].value_lengths())
    candidate_keys = chunk["keys"].flatten().to_numpy() ^ doc_indices
    starts = starts[np.isin(min_hashes ^ hashed.words.text_of(starts), candidate_keys)]
    keys = hashed.grams(starts, rule.min_words).view(np.int64)
    windows = records(key=keys, first_word=hashed.in_text(starts))
    return {
        "doc_id": chunk["doc_id"],
        "stretches": hashed.words.per_text(starts, windows),
        "paragraphs": hashed.words.per_text(hashed.firsts[selected], paragraphs),
    }


def _make_jaccard_predicate(similarity: float, rows: pa.RecordBatch):
    _, first_indices, row_to_paragraph = np.unique(
        rows["node"], return_index=True, return_inverse=True
    )
    payloads = rows["payload"].take(first_indices)
    shingle_ids = payloads.flatten().dictionary_encode().indices.to_numpy()
    paragraph_ids = np.repeat(np.arange(len(first_indices)), payloads.value_lengths())
    pairs = np.sort(paragraph_ids << 32 | shingle_ids)
    paragraph_ids, shingle_ids = np.divmod(
        pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32
    )
    sizes = np.bincount(paragraph_ids)
    bounds = offsets(sizes)
    # A shingle unique to one paragraph in this batch cannot be in any intersection.
    max_overlap = np.bincount(paragraph_ids, np.bincount(shingle_ids)[shingle_ids] > 1)

    def meets_threshold(
        n_common: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return n_common / (sizes[left] + sizes[right] - n_common) >= similarity

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = row_to_paragraph[left]
        right = row_to_paragraph[right]
        result = meets_threshold(
            np.minimum(max_overlap[left], max_overlap[right]), left, right
        )
        left, right = left[result], right[result]
        pair_members = np.concatenate([left, right])
        pair_ids = np.repeat(np.tile(np.arange(len(left)), 2), sizes[pair_members])
        packed_keys = np.sort(
            pair_ids << 32
            | shingle_ids[ranges(bounds[pair_members], bounds[pair_members + 1])]
        )
        n_common = np.bincount(
            packed_keys[1:][np.diff(packed_keys) == 0] >> 32, minlength=len(left)
        )
        result[result] = meets_threshold(n_common, left, right)
        return result

    return is_similar
