import random
from collections import Counter

import numpy as np
import pytest

from quayside.llm import jobs
from quayside.llm.quality import assess_quality, filter_quality, compute_text_metrics
from quayside.llm.quantiles import RELATIVE_ERROR, merge, estimate_quantiles, sketch
from quayside.session import create_small_df
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    collect_rows,
    read_table_rows,
    with_clashing_columns,
    words,
)
from tests.support.rows import assert_same_rows, physical_plan


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    }


def test_sample_metrics_match_reference_and_verdicts_match_labels(spark, tables):
    actual = collect_by_id(jobs.quality_verdicts(spark, tables))
    docs = read_table_rows(tables, "documents")
    assert len(actual) == len(docs)
    for doc in docs:
        assert reference_counts(doc["text"]).items() <= actual[doc["doc_id"]].items()

    labeled = [
        (row["quality"], actual[row["doc_id"]])
        for row in read_table_rows(tables, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for is_good, row in labeled
                if is_good and not row["base_failed"]
            ]
        )
        > 0.99
    )
    assert np.mean([row["kept"] for is_good, row in labeled if not is_good]) < 0.05


def test_text_metrics_match_reference_on_edge_cases(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c a b c d",
        "ab c d a bc d",
        "x\nx\r\nx\n \n \n",
        "<&>\x0b#",
    ]
    rows = edge_case_rows() + [
        (100 + n, text, "en", "web") for n, text in enumerate(texts)
    ]
    actual = collect_by_id(compute_text_metrics(documents(spark, rows)))
    for doc_id, text, *_ in rows:
        assert reference_counts(text).items() <= actual[doc_id].items()


def test_thresholds_are_computed_per_source(spark, as_if_large):
    def make_table_text(seed):
        return " | ".join(words(random_text(seed, 100)))

    rows = [(n, random_text(n, 200), "en", "news") for n in range(100)]
    rows += [(100 + n, make_table_text(n), "en", None) for n in range(30)]
    rows += [
        (200, make_table_text("a"), "en", "news"),
        (201, make_table_text("b"), "en", "rare source"),
    ]
    rows += [
        (202, random_text("c", 99), "rare", "news"),
        (203, random_text("d", 99).upper(), "rare", "news"),
    ]
    actual = collect_by_id(assess_quality(documents(spark, rows)))
    assert {doc_id for doc_id, row in actual.items() if not row["kept"]} == {
        200,
        201,
        203,
    }
    assert "symbols" in actual[200]["outliers"]
    assert actual[203]["outliers"] == "capitals"


def test_filter_handles_edge_cases_and_preserves_columns(spark):
    docs_df = with_clashing_columns(documents(spark, edge_case_rows()))
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in collect_rows(filtered_df)) == {
        4: 1,
        6: 2,
        None: 1,
    }
    assert filter_quality(docs_df.limit(0)).count() == 0


def test_sketches_are_accurate_and_merge_exactly(spark):
    rng = random.Random(0)
    rows = [
        (n % 3, 0.0 if n % 10 == 0 else rng.lognormvariate(n % 3, 2))
        for n in range(3000)
    ]
    values_df = create_small_df(spark, rows, "part int, value double")
    merged_df = merge(sketch(values_df, ["part"], "value"), [])
    assert_same_rows(merged_df, sketch(values_df, [], "value"))

    probabilities = {"zero": 0.05, "lower": 0.25, "top": 0.99}
    estimates = estimate_quantiles(merged_df, [], **probabilities).first()
    for name, probability in probabilities.items():
        exact = np.quantile(
            [value for _, value in rows], probability, method="inverted_cdf"
        )
        assert estimates[name] == pytest.approx(exact, rel=RELATIVE_ERROR * 1.001)


def test_text_metrics_run_in_one_pass_without_udfs_or_shuffles(spark, tables):
    plan = physical_plan(
        compute_text_metrics(spark.read.parquet(f"{tables}/documents.parquet"))
    )
    assert plan.count("sort_array") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
