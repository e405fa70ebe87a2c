import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from quayside.llm import jobs
from quayside.llm.components import connected_components
from quayside.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    cluster_fingerprints,
)
from quayside.session import create_small_df
from tests.llm.support import (
    collect_by_id,
    documents,
    reference_component_labels,
    lower,
    edge_case_rows,
    random_text,
    collect_rows,
    read_table_rows,
    with_clashing_columns,
    words,
)


def reference_fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(simhashes, max_distance=4):
    pairs = combinations(simhashes, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance
    ]
    return reference_component_labels(simhashes, edges)


def test_sample_matches_brute_force(spark, tables):
    docs = read_table_rows(tables, "documents")
    simhashes = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    actual = collect_by_id(jobs.simhash_components(spark, tables))
    assert actual == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{simhashes[doc_id]:016x}",
            "component_id": min_id,
        }
        for doc_id, min_id in reference_components(simhashes).items()
    }


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = ["A", "a  B\tc", "a b c d", "a b c d e", "É é", "a " * 70_000]
    rows = edge_case_rows() + [
        (100 + n, text, "en", "web") for n, text in enumerate(texts)
    ]
    actual = collect_by_id(fingerprints(documents(spark, rows)), "fingerprint")
    assert {k: v % 2**64 for k, v in actual.items()} == {
        r[0]: reference_fingerprint(r[1]) for r in rows
    }


@pytest.mark.parametrize(
    ("max_distance", "piece_rows"), [(4, 4096), (4, 8), (1, 8), (7, 16)]
)
def test_clusters_match_brute_force_with_skewed_buckets(
    spark, as_if_large, max_distance, piece_rows
):
    rng = random.Random(max_distance)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    base_hash = rng.getrandbits(64)
    values = [
        flip_bits(base_hash, rng.randint(0, max_distance + 1)) for _ in range(120)
    ]
    # Each pair matches the base hash, and each other, in the first segment only.
    for _ in range(60):
        values.append(flip_bits(base_hash, 20, range(21, 64)))
        values.append(
            flip_bits(flip_bits(values[-1], 2, range(21, 42)), 2, range(42, 64))
        )
    for _ in range(60):
        values.append(flip_bits(values[-1], max_distance + (rng.random() < 0.2)))
    rng.shuffle(values)

    signed_rows = [(n, value - (value >> 63 << 64)) for n, value in enumerate(values)]
    fingerprints_df = create_small_df(
        spark, signed_rows, "doc_id bigint, fingerprint bigint"
    )
    actual = collect_by_id(
        cluster_fingerprints(fingerprints_df, max_distance, piece_rows), "component_id"
    )
    assert actual == reference_components(dict(enumerate(values)), max_distance)


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = random_text("copied", 3000)
    duplicates = [
        (10, text + " end", "en", "a"),
        (11, text, "en", "b"),
        (12, f" {text}\n", "en", "c"),
    ]
    docs_df = with_clashing_columns(documents(spark, edge_case_rows() + duplicates))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    id_counts = Counter(row["doc_id"] for row in collect_rows(deduplicated_df))
    assert id_counts == Counter([1, 4, 5, 6, 6, 10, None, -(2**63)])
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


def test_connected_components_on_long_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled),
        *((5000, n) for n in range(2000, 2300)),
    ]
    actual_df = connected_components(
        create_small_df(spark, edges, "node bigint, other bigint")
    )
    expected = reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_by_id(actual_df, "component", "node") == {
        n: c for n, c in expected.items() if n != c
    }
