"""Tests for PII detection and masking. All addresses, numbers and keys here are synthetic."""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from quayside.llm import jobs
from quayside.llm.pii import find_pii, mask_pii, train_tagger
from quayside.llm.pii_labels import LABELLED_SCHEMA, generate_synthetic_labels
from quayside.llm.pii_patterns import pattern_spans
from quayside.llm.tagger import Tagger, TrainingConfig, decode, loss_and_gradients
from quayside.session import create_small_df
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    collect_rows,
    read_table_rows,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + n % 2)) for n, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda _, digits: 13 < len(digits) < 20 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


@pytest.fixture(scope="module")
def tagger(spark, tables):
    return train_tagger(
        generate_synthetic_labels(jobs.read_table(spark, tables, "documents"))
    )


def test_sample_keeps_pattern_spans_and_does_not_flag_clean_texts(spark, tables):
    actual = collect_by_id(jobs.personal_data(spark, tables))
    for doc in read_table_rows(tables, "documents"):
        text, row = doc["text"] or "", actual.pop(doc["doc_id"])
        base_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in reference_spans(text)
        ]
        assert row["base_sha256"] == sha256(",".join(base_spans).encode()).hexdigest()
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
        assert set(base_spans) <= set(row["spans"].split(","))
        assert bool(row["spans"]) == bool(
            base_spans or re.search("[0-9a-fA-F]{16}", text)
        )
    assert not actual


def test_pattern_spans_match_reference():
    rng = random.Random(0)
    fragments = [
        *"a_@.-+ ()é019",
        "256",
        "00.1",
        "4111 1111 1111 1111",
        "+1 555 010",
        "a@b.c",
        "1.2.",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=12))
        assert pattern_spans(text) == reference_spans(text)
    long_runs = "7" * 10**6 + " @ " + "0" * 9000 + ".1.1.1"
    assert pattern_spans(long_runs) == [(10**6 + 3, len(long_runs), "ip")]


def test_tagger_precision_and_recall_on_held_out_spans(spark, tables, tagger):
    held_out = collect_rows(
        generate_synthetic_labels(
            jobs.read_table(spark, tables, "documents"), 300, seed=1
        )
    )
    predictions = tagger.find([row["text"].encode() for row in held_out])
    actual = {(n, *span) for n, spans in enumerate(predictions) for span in spans}
    expected = {
        (n, *span.values()) for n, row in enumerate(held_out) for span in row["spans"]
    }
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_spans_are_not_split_at_window_boundaries(tagger):
    filler = random_text(0, 400)
    value = 'token = "0f3a9c41d2b7e8665aa01c3e9b7d4f20c1e5a6b8"'
    offsets = range(0, 1000, 7)
    actual = tagger.find(
        [f"{filler[:offset]} {value} {filler}".encode() for offset in offsets]
    )
    assert actual == [[(offset + 10, offset + 50, "secret")] for offset in offsets]


def test_masking_handles_edge_cases_and_column_name_collisions(spark, tagger):
    text = "é😀 write to kim@mail.example.org or call (555) 010-7788 before 2031-04-05"
    masked = "é😀 write to <email> or call <phone> before 2031-04-05"
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), (7, text, "en", "web")])
    )
    expected_df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), (7, masked, "en", "web")])
    )
    assert_same_rows(mask_pii(docs_df, tagger), expected_df)
    assert find_pii(docs_df.limit(0), tagger).count() == 0


def test_no_false_positives_on_out_of_domain_text(spark, tagger):
    code = "if __debug__: raise AssertionError(x[i] + 1)  # see [target_list], Que Que Que Que Que"
    assert collect_by_id(find_pii(documents(spark, [code]), tagger), "spans") == {0: []}


def test_training_without_documents_or_labels(spark):
    assert generate_synthetic_labels(documents(spark, [None]), 20).count() == 20
    unlabelled_df = create_small_df(
        spark, [(None, None), ("some text", None)], LABELLED_SCHEMA
    )
    assert train_tagger(unlabelled_df, training=TrainingConfig(n_steps=2)).find(
        [b"a@b.c", b""]
    ) == [[], []]


def test_gradients_match_finite_differences():
    config = TrainingConfig(embedding=3, hidden=4, n_steps=3, window=8)
    fitted_weights = Tagger.fit([("ab 12 cd", [(3, 5, "number")])], config).weights
    weights = {name: values.astype(float) for name, values in fitted_weights.items()}
    codes = np.array([list(b"a 12b"), list(b"21 ba")]).T
    tags = np.array([[0, 0, 1, 2, 0]] * 2).T
    loss, gradients = loss_and_gradients(weights, codes, tags)
    for name, values in weights.items():
        step = np.random.default_rng(0).normal(0, 1e-7, values.shape)
        loss_delta = (
            loss_and_gradients(weights | {name: values + step}, codes, tags)[0] - loss
        )
        assert loss_delta == pytest.approx((gradients[name] * step).sum(), rel=1e-3)


def test_decoding_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    untrained = Tagger.fit(
        [("a b", [(0, 1, "x"), (2, 3, "y")])], TrainingConfig(n_steps=0)
    )
    transitions = untrained.weights["moves"] + rng.normal(size=(5, 5))
    emissions = rng.normal(size=(4, 5, 60)) + np.array([2, 0, 0, 0, 0])[:, None]
    paths = np.array(list(product(range(5), repeat=4)))
    path_scores = emissions[range(4), paths].sum(axis=1).T + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    assert (decode(emissions, transitions) == paths[path_scores.argmax(axis=1)]).all()
