import random
from functools import cache

import pytest

from quayside.llm import jobs
from quayside.llm.lines import dedup_lines
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    with_clashing_columns,
    words,
)
from tests.support.rows import assert_same_rows


@cache
def within(one, other, n_edits):
    if abs(len(one) - len(other)) > n_edits:
        return False
    prefix_len = next((n for n, (a, b) in enumerate(zip(one, other)) if a != b), None)
    if prefix_len is None:
        return True
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    return any(
        within(one[prefix_len + a :], other[prefix_len + b :], n_edits - 1)
        for a, b in edit_offsets
    )


def reference_dedup(texts, max_edits=1, min_chars=20):
    seen_by_length, result = {}, {}

    def is_duplicate(line):
        lengths = range(
            max(len(line) - max_edits, min_chars), len(line) + max_edits + 1
        )
        candidates = (
            other
            for n in lengths
            for other in seen_by_length.get(n, ())
            if len(line) >= min_chars
        )
        seen = seen_by_length.setdefault(len(line), set())
        has_match = line in seen or any(
            within(line, other, max_edits) for other in candidates
        )
        seen.add(line)
        return has_match

    for doc_id, text in sorted(texts.items()):
        deduped_lines = [
            line
            for line in (text or "").split("\n")
            if not (words(line) and is_duplicate(line))
        ]
        result[doc_id] = text and "\n".join(deduped_lines)
    return result


def test_sample_matches_brute_force(spark, tables):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(tables, "documents")}
    expected = [
        {
            "doc_id": doc_id,
            "text": text,
            "n_removed_chars": len(texts[doc_id] or "") - len(text or ""),
        }
        for doc_id, text in reference_dedup(texts).items()
    ]
    assert_same_rows(jobs.deduplicated_lines(spark, tables), expected)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_near_duplicate_lines_match_brute_force(spark, as_if_large, max_edits):
    rng = random.Random(max_edits)
    originals = ["".join(rng.choices("ab😀", k=rng.randint(2, 22))) for _ in range(60)]

    def apply_random_edits(line):
        for _ in range(rng.randint(0, max_edits + 1)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "é", " "])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    texts = [
        "\n".join(apply_random_edits(rng.choice(originals)) for _ in range(5))
        for _ in range(60)
    ]
    actual = collect_by_id(
        dedup_lines(documents(spark, texts), max_edits, min_chars=5), "text"
    )
    assert actual == reference_dedup(dict(enumerate(texts)), max_edits, min_chars=5)


def test_handles_edge_cases_and_column_name_collisions(spark):
    line = random_text("twice", 80)
    near_duplicates = [
        (7, f"{line}!\n\nnew\nnew", "en", "web"),
        (8, "x" * 300_001, "en", "web"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), *near_duplicates, (None, line, "a", "b")])
    )
    deduped_rows = [
        (7, "\nnew", "en", "web"),
        (8, "", "en", "web"),
        (None, line, "a", "b"),
    ]
    expected_df = with_clashing_columns(
        documents(spark, edge_case_rows() + deduped_rows)
    )
    assert_same_rows(dedup_lines(docs_df), expected_df)
    assert dedup_lines(docs_df.limit(0)).count() == 0
