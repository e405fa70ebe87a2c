from collections import Counter, defaultdict

import pytest

from quayside.llm import jobs
from quayside.llm.mixing import document_sizes, mix_sources
from quayside.session import create_small_df
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    collect_rows,
    read_table_rows,
    with_clashing_columns,
    words,
)
from tests.support.rows import assert_same_rows, physical_plan


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        total_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        uncapped = {
            name: remaining * weights[name] / total_weight
            for name in sources
            if name not in capped
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | uncapped
        capped |= newly_capped


def assert_meets_targets(rows, texts):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        assert row["size"] == len(words(texts[row["doc_id"]]))
        assert 0 <= row["taken"] <= 3 * row["size"]
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = reference_targets(sizes)
    assert len(rows) == len(texts)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(sampled_words[row["source"]] - row["target"]) <= 0.5


def test_sample_mix_meets_source_targets(spark, tables):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(tables, "documents")}
    mixed_df = jobs.source_mix(spark, tables)
    assert_meets_targets(collect_rows(mixed_df), texts)
    assert not any(
        keyword in physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "NestedLoop")
    )


def test_redistributes_excess_from_capped_sources_with_edge_cases(spark, as_if_large):
    rows = edge_case_rows() + [(10, random_text(1, 9), "en", "A"), (11, "", "en", "b")]
    rows += [
        (12, random_text(2, 9000), "en", "c"),
        (13, random_text(3, 90_000), "en", "é"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    mix = jobs.build_weighted_mix(docs_df)
    actual = collect_rows(mix.per_document())
    assert_meets_targets(actual, {row[0]: row[1] for row in rows})
    n_streamed_words = sum(
        len(words(chunk["text"])) for chunk in collect_rows(mix.stream(docs_df))
    )
    assert n_streamed_words == sum(row["taken"] for row in actual)


def test_stream_is_evenly_interleaved_contiguous_and_deterministic(spark):
    sources = ["big"] * 6 + ["mid"] * 2 + ["small", "unwanted"]
    rows = [(n, random_text(n, 20 + n % 90), "en", sources[n % 10]) for n in range(400)]
    weights = {"big": 0.5, "mid": 0.3, "small": 0.2}
    weights_df = create_small_df(spark, weights.items(), "source string, weight double")

    def collect_stream(docs_df):
        return collect_rows(
            mix_sources(document_sizes(docs_df), weights_df, block_words=32).stream(
                docs_df
            )
        )

    chunks = collect_stream(documents(spark, rows))
    assert_same_rows(
        chunks, collect_stream(documents(spark, rows[::-1]).repartition(5))
    )

    slots = defaultdict(list)
    for chunk in sorted(
        chunks, key=lambda chunk: (chunk["slot"], chunk["slot_offset"])
    ):
        assert chunk["slot_offset"] == len(slots[chunk["slot"]])
        expected_words = words(rows[chunk["doc_id"]][1])[chunk["first_word"] :][
            : chunk["n_words"]
        ]
        assert words(chunk["text"]) == expected_words
        slots[chunk["slot"]] += [chunk["source"]] * len(expected_words)
    assert all(len(set(slot)) == 1 for slot in slots.values())
    assert sum(len(slot) != 32 for slot in slots.values()) <= len(weights)

    source_order = [slot[0] for slot in slots.values()]
    assert set(source_order) == set(weights)
    for start in range(len(source_order) - 100):
        window_counts = Counter(source_order[start : start + 100])
        assert all(
            abs(window_counts[name] - 100 * weight) <= 3
            for name, weight in weights.items()
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_produces_empty_stream(spark, texts):
    docs_df = documents(spark, texts)
    mix = jobs.build_weighted_mix(docs_df)
    assert [row["taken"] for row in collect_rows(mix.per_document())] == [0] * len(
        texts
    )
    assert mix.stream(docs_df).count() == 0
