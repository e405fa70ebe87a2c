import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from quayside.llm import jobs
from quayside.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contamination,
)
from quayside.session import create_small_df
from tests.llm.support import (
    collect_by_id,
    run_duckdb_query,
    documents,
    lower,
    edge_case_rows,
    collect_rows,
    read_table_rows,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows, physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_findings(texts, items, ngram_size=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = terms(text)
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            ngram_index[tokens[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in texts:
        tokens, hit_positions, matched_ids = terms(text), set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_hit": len(hit_positions),
            "item_ids": ids,
        }


def test_sample_matches_brute_force(spark, tables):
    texts = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(tables, "documents")
    ]
    items = [
        (item["item_id"], item["text"]) for item in read_table_rows(tables, "benchmark")
    ]
    expected = list(reference_findings(texts, items))
    for row in expected:
        ids = row.pop("item_ids")
        digest = sha256(",".join(ids).encode()).hexdigest()
        row |= {
            "n_items": len(ids),
            "items_sha256": digest,
            "contaminated": row["n_hit"] > 0,
        }
    assert any(row["contaminated"] for row in expected)
    actual = collect_rows(jobs.benchmark_overlap(spark, tables))
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_duckdb_query(tables, jobs.BENCHMARK_OVERLAP_SQL))


@pytest.mark.parametrize("pass_bytes", [1 << 20, 400])
def test_handles_short_duplicate_and_edge_case_benchmark_items(
    spark, as_if_large, pass_bytes
):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice("aAbcé") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
        )

    items = [(n % 37, make_text(rng.randint(4, 9))) for n in range(40)]
    items += [(50, None), (51, "?!"), (None, "İ x y"), items[0]]
    rows = edge_case_rows() + [(100 + n, make_text(n), "en", "web") for n in range(90)]
    benchmark_df = create_small_df(spark, items, ITEMS_SCHEMA)
    actual_df = find_contamination(documents(spark, rows), benchmark_df, 6, pass_bytes)
    assert_same_rows(
        actual_df.drop("spans"),
        list(reference_findings([row[:2] for row in rows], items, 6)),
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = create_small_df(
        spark, [(1, "What is the capital of Peru?")], ITEMS_SCHEMA
    )
    texts = [
        "é😀: WHAT is the capital, of Peru? Lima",
        "What is the",
        "capital of Peru",
        None,
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    expected_df = with_clashing_columns(documents(spark, ["é😀: ? Lima", *texts[1:]]))
    assert_same_rows(remove_contamination(docs_df, benchmark_df), expected_df)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id > 0")
    )
    assert set(
        collect_by_id(
            find_contamination(docs_df, benchmark_df.limit(0)), "n_hit"
        ).values()
    ) == {0}
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_documents_are_not_shuffled(spark, tables):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{tables}/{n}.parquet") for n in ("documents", "benchmark")
    )
    assert "Exchange" not in physical_plan(find_contamination(docs_df, benchmark_df))
