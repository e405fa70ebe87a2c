"""Near-duplicate detection using SimHash (Charikar, 2002) and single-wildcard signatures.

Each fingerprint is split into d // 2 + 1 segments. If two fingerprints are within Hamming distance
d, some segment differs in at most one bit, so it matches once that bit is masked. Each fingerprint
is indexed under 64 keys, each a segment with one bit masked. The segments are nearly twice as long
as exact matching would allow, which produces much smaller buckets.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.buckets import SimilarityVerifier, cluster_buckets
from quayside.llm.components import with_component
from quayside.llm.corpus import repartition_for_fanout, stored, exclude_documents
from quayside.llm.words import TokenizedTexts, map_texts, ranges
from quayside.operators.lookup import lookup_join

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 14


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's doc_id and 64-bit SimHash `fingerprint`, as a bigint.

    A bit is set if it is set in the XXH64 of more than half of the text's shingles, including
    duplicates. A text shorter than `shingle_words` is treated as a single shingle. A text without
    words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        simhashes = _compute_fingerprints(TokenizedTexts(batch["text"]), shingle_words)
        return {"doc_id": batch["doc_id"], "fingerprint": simhashes}

    output_schema = "doc_id bigint, fingerprint bigint"
    return map_texts(docs.select("doc_id", "text"), fingerprint_batch, output_schema)


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, rows_per_chunk: int = 4096
) -> DataFrame:
    """Add `component_id`, the minimum doc_id in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Identical
    fingerprints are indexed once. Rows with a null doc_id get a null component_id.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    nodes_df = fingerprints_df.selectExpr(
        "*", "IF(doc_id IS NULL, NULL, fingerprint) AS node"
    )
    distinct_nodes = nodes_df.filter("node IS NOT NULL").groupBy("node")
    distinct_nodes = stored(
        distinct_nodes.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        ),
        "distinct",
    )
    bucket_members_df = repartition_for_fanout(distinct_nodes, "node").select(
        F.explode(wildcard_keys(F.col("node"), max_distance)).alias("key"),
        "node",
        "copies",
        F.col("node").alias("payload"),
    )
    verifier = SimilarityVerifier(
        partial(_make_hamming_predicate, max_distance),
        partial(_split_interleaved_bits, max_distance + 1),
    )
    components_df = cluster_buckets(bucket_members_df, verifier, rows_per_chunk)

    labelled_df = with_component(distinct_nodes, components_df)
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    node_components_df = lookup_join(labelled_df, component_ids_df, "component").select(
        "node", "component_id"
    )
    return lookup_join(nodes_df, node_components_df, "node").drop("node")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, fingerprint and component_id per row. Texts without words match each other."""
    fingerprints_df = stored(fingerprints(docs, shingle_words), "fingerprints")
    return cluster_fingerprints(fingerprints_df, max_distance)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep only the document with the lowest doc_id in each `find_near_duplicates` component."""
    return exclude_documents(
        docs, find_near_duplicates(docs, **options).filter("doc_id != component_id")
    )


def wildcard_keys(fingerprint: Column, max_distance: int) -> Column:
    """Build one bucket key per bit by hashing its position and the other bits in its segment."""
    n_segments = max_distance // 2 + 1
    keys = []
    for low, high in pairwise(64 * n // n_segments for n in range(n_segments + 1)):
        for bit in range(low, high):
            mask = np.uint64((1 << high) - (1 << low) - (1 << bit)).astype(np.int64)
            keys.append(F.xxhash64(F.lit(bit), fingerprint.bitwiseAND(int(mask))))
    return F.array(*keys)


def _make_hamming_predicate(max_distance: int, rows: pa.RecordBatch):
    bits = rows["payload"].to_numpy().view(np.uint64)
    return (
        lambda left, right: np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
    )


def _split_interleaved_bits(n_parts: int, rows: pa.RecordBatch) -> list[np.ndarray]:
    """Split each fingerprint's bits round-robin into `n_parts` parts.

    Fingerprints that differ in fewer than `n_parts` bits must match on at least one part.
    """
    bits = rows["payload"].to_numpy().view(np.uint64)
    return [
        bits & sum(1 << bit for bit in range(part, 64, n_parts))
        for part in range(n_parts)
    ]


def _compute_fingerprints(words: TokenizedTexts, shingle_words: int) -> np.ndarray:
    data, word_starts = words.spaced()
    n_words = np.diff(words.first)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    first_word_indices = ranges(words.first[:-1], words.first[:-1] + n_shingles)
    text_indices = np.repeat(np.arange(len(n_words)), n_shingles)
    starts = word_starts[first_word_indices]
    ends = (
        word_starts[
            np.minimum(
                first_word_indices + shingle_words, words.first[text_indices + 1]
            )
        ]
        - 1
    )

    bit_counts = np.zeros((len(n_words), 64), np.int64)
    for offset in range(0, len(first_word_indices), SHINGLE_BATCH_SIZE):
        batch_slice = slice(offset, offset + SHINGLE_BATCH_SIZE)
        shingles = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        digests = [
            xxhash.xxh64_intdigest(data[start:end], HASH_SEED)
            for start, end in shingles
        ]
        hashes = np.array(digests, "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        batch_text_indices, bounds = np.unique(
            text_indices[batch_slice], return_index=True
        )
        # Sum four 16-bit counters per uint64; none can overflow into the adjacent lane.
        packed_counts = np.add.reduceat(bits.astype(np.uint16).view(np.uint64), bounds)
        bit_counts[batch_text_indices] += packed_counts.view(np.uint16)
    majority = 2 * bit_counts > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
