import random
import re
from collections import defaultdict
from itertools import combinations, groupby

from quayside.llm import jobs
from quayside.llm.passages import PassageRule, dedup_passages, find_repeated_passages
from tests.llm.support import (
    collect_by_id,
    documents,
    reference_component_labels,
    lower,
    edge_case_rows,
    random_text,
    read_table_rows,
    with_clashing_columns,
    words,
)
from tests.support.rows import assert_same_rows


def reference_dedup(texts):
    paragraphs_by_doc = {
        doc_id: [tuple(words(line)) for line in lower(text).split("\n") if words(line)]
        for doc_id, text in sorted(texts.items())
    }
    first_doc_ids = {}
    for doc_id, paragraphs in paragraphs_by_doc.items():
        first_doc_ids = dict.fromkeys(paragraphs, doc_id) | first_doc_ids
    nodes = [(doc_id, paragraph) for paragraph, doc_id in first_doc_ids.items()]
    shingles = [
        {paragraph[start : start + 5] for start in range(len(paragraph) - 4)}
        for _, paragraph in nodes
    ]
    shingle_index = defaultdict(list)
    for node_id, node_shingles in enumerate(shingles):
        for shingle in node_shingles:
            shingle_index[shingle].append(node_id)
    candidate_pairs = {
        pair
        for node_ids in shingle_index.values()
        for pair in combinations(node_ids, 2)
    }
    edges = [
        (nodes[a], nodes[b])
        for a, b in candidate_pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    canonical_ids = {
        paragraph: root[0]
        for (_, paragraph), root in reference_component_labels(nodes, edges).items()
    }

    seen, result = set(), {}
    for doc_id, paragraphs in paragraphs_by_doc.items():
        doc_words = [word for paragraph in paragraphs for word in paragraph]
        duplicate_mask = [
            canonical_ids[paragraph] < doc_id
            for paragraph in paragraphs
            for _ in paragraph
        ]
        window_hashes = [
            hash(tuple(doc_words[start : start + 50]))
            for start in range(len(doc_words) - 49)
        ]
        for start, window_hash in enumerate(window_hashes):
            if window_hash in seen:
                duplicate_mask[start : start + 50] = [True] * 50
        seen.update(window_hashes)
        text = texts[doc_id]
        flagged_matches = zip(
            duplicate_mask, re.finditer(r"[^\x20\x09-\x0D]+", text or "")
        )
        runs = [
            list(run)
            for is_duplicate, run in groupby(flagged_matches, lambda pair: pair[0])
            if is_duplicate
        ]
        for run in reversed(runs):
            if len(run) >= 50:
                text = text[: run[0][1].start()] + text[run[-1][1].end() :]
        result[doc_id] = text
    return result


def test_sample_matches_brute_force(spark, tables):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(tables, "documents")}
    actual = collect_by_id(jobs.deduplicated_passages(spark, tables), "text")
    assert actual == reference_dedup(texts) != texts


def test_removes_exact_and_near_duplicate_passages_in_skewed_buckets(
    spark, as_if_large
):
    rng = random.Random(0)
    passage = words(random_text("passage", 120))

    def make_near_duplicate(n_edits):
        positions = set(rng.sample(range(120), n_edits))
        edited_words = [
            random_text(rng.random(), 1) if n in positions else word
            for n, word in enumerate(passage)
        ]
        return " ".join(edited_words)

    texts = [
        f"{random_text(n, 30)}\n{make_near_duplicate(n % 5)}\n{random_text(-n, 9)}"
        for n in range(1, 60)
    ]
    texts += [
        f" {random_text(n, 90)} {' '.join(passage[:n])} {random_text(-n, 90)}"
        for n in range(45, 55)
    ]
    actual = collect_by_id(
        dedup_passages(documents(spark, texts), PassageRule(piece_rows=8)), "text"
    )
    assert actual == reference_dedup(dict(enumerate(texts)))
    assert [actual[n] == texts[n] for n in range(59, 69)] == [True] * 5 + [False] * 5


def test_removes_paragraphs_similar_to_only_one_member_of_large_cluster(spark):
    # Synthetic near-duplicates, each with a longer variant that matches only that member
    # (Jaccard similarity 101/126, versus 100/127 with the other members).
    cluster = [f"{random_text('shared', 104)} ending{n}" for n in range(24)]
    texts = cluster + [
        f"{member} {random_text(n, 25)}" for n, member in enumerate(cluster)
    ]
    actual = collect_by_id(
        dedup_passages(documents(spark, texts), PassageRule(piece_rows=4)), "text"
    )
    assert actual == reference_dedup(dict(enumerate(texts)))
    assert [doc_id for doc_id, text in actual.items() if text] == [0]


def test_handles_edge_cases_and_column_name_collisions(spark):
    duplicate = (7, f"é\n{random_text('twice', 80)}", None, None)
    docs_df = with_clashing_columns(documents(spark, [*edge_case_rows(), duplicate]))
    expected_df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), (7, "é\n", None, None)])
    )
    assert_same_rows(dedup_passages(docs_df), expected_df)
    assert (
        find_repeated_passages(docs_df.filter("coalesce(text, '') = ''")).count() == 0
    )
    assert dedup_passages(docs_df.limit(0)).count() == 0


def test_lsh_banding_meets_target_recall():
    n_bands, n_rows = PassageRule().banding()
    assert (n_bands, n_rows) == (18, 5)
    assert 1 - (1 - 0.8**n_rows) ** n_bands >= 0.999
