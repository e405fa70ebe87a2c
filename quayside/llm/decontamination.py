"""Detect and remove benchmark contamination in training documents without shuffling them.

A hashed word n-gram index of the benchmark is broadcast. Each task looks up the n-grams of its own
texts and verifies every hash match word by word. A benchmark too large for one broadcast is sharded
and scanned in several passes, whose findings are merged.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import merge_runs, remove_spans, stored, exclude_documents
from quayside.llm.words import (
    TokenizedTexts,
    coverage_mask,
    build_list_array,
    map_texts,
    offsets,
    ranges,
    window_starts,
)

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
HASH_BASE = 0x9E3779B97F4A7C15

SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, end_word: int>>"
FINDINGS_SCHEMA = (
    f"doc_id bigint, n_words bigint, item_ids array<string>, spans {SPANS_SCHEMA}"
)


class NgramIndex:
    """Distinct token ID n-grams of one length, sorted by hash and mapped to benchmark items."""

    def __init__(self, ngrams: np.ndarray, items: np.ndarray):
        distinct, ngram_ids = np.unique(ngrams, axis=0, return_inverse=True)
        postings = np.unique(np.column_stack([ngram_ids, items]), axis=0)
        bounds = np.searchsorted(postings[:, 0], np.arange(len(distinct) + 1))
        order = np.argsort(_hashes(distinct))
        self.length = ngrams.shape[1]
        self._windows = distinct[order]
        self._hashes = _hashes(self._windows)
        self._items = postings[:, 1]
        self._from = bounds[order]
        self._to = bounds[order + 1]

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `ngrams` that match, and the corresponding index entries."""
        hashes = _hashes(ngrams)
        low, high = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        hits = np.repeat(np.arange(len(ngrams)), high - low)
        entries = ranges(low, high)
        is_match = (ngrams[hits] == self._windows[entries]).all(axis=1)
        return hits[is_match], entries[is_match]

    def items(self, text_indices: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return a (text, item) index pair for each item containing an entry found in that text."""
        text_indices, entries = np.unique(np.stack([text_indices, entries]), axis=1)
        low, high = self._from[entries], self._to[entries]
        return np.stack(
            [np.repeat(text_indices, high - low), self._items[ranges(low, high)]]
        )


class BenchmarkIndex:
    """Broadcast index holding the benchmark vocabulary and one NgramIndex per n-gram length."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts(items["text"].combine_chunks(), SEPARATORS)
        encoded = words.values().dictionary_encode()
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        self._sets = []
        lengths = np.minimum(np.diff(words.first), window_words)
        for length in np.unique(lengths[lengths > 0]):
            starts = window_starts(words.first, length)
            starts = starts[lengths[words.text_of(starts)] == length]
            ngrams = _windows(encoded.indices.to_numpy(), starts, length)
            self._sets.append(NgramIndex(ngrams, words.text_of(starts)))

    def scan(self, chunk: pa.RecordBatch) -> dict:
        words = TokenizedTexts(chunk["text"], SEPARATORS)
        token_ids = (
            pc.index_in(words.values(), self._vocabulary).fill_null(-1).to_numpy()
        )
        oov_cumsum = offsets(token_ids < 0)
        is_hit = np.zeros(len(words), bool)
        matches = [np.empty((2, 0), np.int64)]
        for index in self._sets:
            starts = window_starts(words.first, index.length)
            starts = starts[oov_cumsum[starts] == oov_cumsum[starts + index.length]]
            hits, entries = index.find(_windows(token_ids, starts, index.length))
            is_hit |= coverage_mask(
                len(words), starts[hits], starts[hits] + index.length
            )
            matches.append(index.items(words.text_of(starts[hits]), entries))
        text_indices, item_indices = np.unique(np.concatenate(matches, axis=1), axis=1)
        bounds = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
        run_starts, run_ends = words.runs(is_hit)
        text_starts = words.first[words.text_of(run_starts)]
        word_offsets = {
            "first_word": run_starts - text_starts,
            "end_word": run_ends - text_starts,
        }
        return {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(words.first),
            "item_ids": build_list_array(bounds, self._item_ids.take(item_indices)),
            "spans": words.spans(run_starts, run_ends, **word_offsets),
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    pass_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each row's doc_id, n_words, n_hit, and the `item_ids` and `spans` of its matches.

    `benchmark` has item_id and text columns. An n-gram is `window_words` consecutive words of an
    item, or the whole item if it is shorter; matching ignores case and punctuation. n_hit counts
    the words covered by any matching n-gram. item_ids are distinct and sorted as strings; an item
    with a null ID still matches but is not listed. Each pass broadcasts the n-grams of at most
    `pass_bytes` of benchmark text, plus one item of any size.
    """
    texts = docs.select("doc_id", "text")
    shards = _shard_benchmark(benchmark, pass_bytes)
    shard_findings = []
    for shard in shards:
        index = BenchmarkIndex(shard.toArrow(), window_words)
        index_bc = docs.sparkSession.sparkContext.broadcast(index)
        findings = map_texts(
            texts,
            lambda chunk, index=index_bc: index.value.scan(chunk),
            FINDINGS_SCHEMA,
        )
        if len(shards) > 1:
            findings = stored(
                findings.filter("size(spans) > 0") if shard_findings else findings,
                "hits",
            )
            index_bc.destroy()
        shard_findings.append(findings)
    return (
        _merge_findings(shard_findings)
        if len(shard_findings) > 1
        else shard_findings[0]
    ).select(
        "doc_id",
        "n_words",
        F.expr(
            "aggregate(spans, 0L, (n, s) -> n + s.end_word - s.first_word) AS n_hit"
        ),
        F.expr("array_sort(array_distinct(array_compact(item_ids))) AS item_ids"),
        "spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents in which `find_contamination` finds a match."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    )


def remove_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Remove the spans found by `find_contamination`, keeping all documents."""
    return remove_spans(docs, find_contamination(docs, benchmark, **options))


def _shard_benchmark(benchmark: DataFrame, pass_bytes: int) -> list[DataFrame]:
    items = benchmark.selectExpr("string(item_id) AS item_id", "text").filter(
        "text != ''"
    )
    items = items.distinct()
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    n_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("n_bytes")
        )
        max_shard_bytes = sizes.agg(F.max("n_bytes")).first()[0] or 0
        if max_shard_bytes <= pass_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = n_shards * max_shard_bytes // pass_bytes + 1


def _merge_findings(shard_findings: list[DataFrame]) -> DataFrame:
    """Merge the findings of all shards onto the first shard's rows, which cover every document."""
    hits = reduce(DataFrame.unionByName, shard_findings).filter("size(spans) > 0")
    merged = hits.groupBy("doc_id").agg(
        F.flatten(F.collect_list("item_ids")).alias("all_ids"),
        merge_runs(F.flatten(F.collect_list("spans")), "end").alias("all"),
    )
    return (
        shard_findings[0]
        .join(merged, "doc_id", "left")
        .withColumn("item_ids", F.coalesce("all_ids", "item_ids"))
        .withColumn("spans", F.coalesce("all", "spans"))
    )


def _windows(token_ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return np.stack([token_ids[starts + offset] for offset in range(length)], axis=1)


def _hashes(ngrams: np.ndarray) -> np.ndarray:
    return reduce(
        lambda h, word: (h + word.astype(np.uint64)) * HASH_BASE, ngrams.T, np.uint64(1)
    )
