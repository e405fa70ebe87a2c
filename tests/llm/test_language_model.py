import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from quayside.llm import jobs
from quayside.llm.language_model import (
    ENDING_CLASSES,
    ModelConfig,
    train_language_model,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    lower,
    edge_case_rows,
    collect_rows,
    read_table_rows,
    with_clashing_columns,
    words,
)
from tests.support.rows import assert_same_rows

SMALL_DESIGN = ModelConfig(n_classes=16, n_vectors=32, n_listed=64, batch_tokens=256)


def tokens(text):
    return [*words(lower(text)), None]


def reference_base_scores(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens(text)),
            "n_known": sum(token in counts for token in tokens(text)),
            "base_score": sum(
                math.log10((counts[token] + 0.5) / total) for token in tokens(text)
            ),
        }
        for doc_id, text, *_ in rows
    ]


def test_sample_baseline_matches_reference_and_model_outperforms_it(spark, tables):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(tables, "documents")
    ]
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    training_texts = [text for doc_id, text in rows if doc_id not in held_out]
    totals = {"train_tokens": sum(len(tokens(text)) for text in training_texts)}
    expected = reference_base_scores(rows, training_texts)
    actual = collect_rows(jobs.language_model_scores(spark, tables))

    gains = [row.pop("score") - row["base_score"] for row in actual]
    expected = [
        row | totals | {"held_out": row["doc_id"] in held_out} for row in expected
    ]
    assert_same_rows(actual, expected)
    assert (
        np.mean([gain > 0 for gain, row in zip(gains, actual) if row["held_out"]]) > 0.9
    )


def test_learns_word_order_and_probabilities_sum_to_one(spark):
    rng = random.Random(0)

    def make_cyclic_tokens():
        start = rng.randrange(12)
        return [
            f"w{(start + n) % 12}" if n % 25 else f"r{rng.randrange(300)}."
            for n in range(300)
        ]

    corpus_df = documents(spark, [" ".join(make_cyclic_tokens()) for _ in range(300)])
    model = train_language_model(corpus_df, SMALL_DESIGN)
    held_out = make_cyclic_tokens()
    texts = [" ".join(held_out), " ".join(rng.sample(held_out, len(held_out)))]
    ordered, shuffled = map(
        collect_by_id(model.score(documents(spark, texts))).get, (0, 1)
    )
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert ordered["score"] > 0.5 * ordered["base_score"] > 0.5 * shuffled["score"]

    vocabulary = model.vocabulary.value
    token_ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())
    }
    counts = collect_by_id(model.counts, "count", "token") | {
        f"unknown{suffix}": 0 for suffix in "a.,1#"
    }
    classes = vocabulary.classes(
        np.array([token_ranks.get(token, -1) for token in counts]),
        ENDING_CLASSES[[ord(token[-1:] or " ") for token in counts]],
    )
    in_class_probs = (np.array(list(counts.values())) + 0.5) / model.class_masses[
        classes
    ]
    contexts = np.tile([3, 70, 71, 72], (len(classes), 1))
    probabilities = (
        np.exp(model.network.log_probabilities(contexts, classes)) * in_class_probs
    )
    assert probabilities.sum() == pytest.approx(1, 1e-5)


@pytest.mark.parametrize("n_trained", [0, 7])
def test_scores_edge_cases_with_mostly_out_of_vocabulary_words(
    spark, as_if_large, n_trained
):
    rows = [(0, "again " * 50_000, "en", "web"), *edge_case_rows()]
    model = train_language_model(
        with_clashing_columns(documents(spark, rows[:n_trained])), SMALL_DESIGN
    )
    docs_df = with_clashing_columns(documents(spark, rows))
    actual = collect_rows(model.score(docs_df))
    assert all(-math.inf < row.pop("score") < 0 for row in actual)
    assert_same_rows(
        actual, reference_base_scores(rows, [row[1] for row in rows[:n_trained]])
    )
    assert model.score(docs_df.limit(0)).count() == 0
