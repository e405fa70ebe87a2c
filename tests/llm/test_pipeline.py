from collections import Counter

import pytest

import corpus_pipeline
from quayside.llm.corpus import stored
from quayside.session import create_small_df
from tests.llm.support import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    collect_rows,
    with_clashing_columns,
    words,
)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_small_df(
        spark, [(1, random_text("question", 30))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_handles_edge_cases(spark, folder):
    footer = random_text("footer", 9)
    essay = random_text("essay", 3000)
    texts = {
        10: f"{random_text(10, 90)}\n{footer}",
        11: f"{random_text(11, 90)}\n{footer}!",
        12: essay,
        20: " ### ".join(words(random_text(20, 90))),
        21: f"{random_text(10, 90)}\n{footer}",
        22: f"Reposted from elsewhere: {essay}",
        23: f"{random_text(23, 90)} {random_text('question', 30)}",
    }
    rows = edge_case_rows() + [
        (doc_id, text, "en", "web") for doc_id, text in texts.items()
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    dropped_ids = []
    for name, stage in filter_stages:
        filtered_df = stored(stage(spark, docs_df, folder), name)
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            set(collect_by_id(docs_df)) - set(collect_by_id(filtered_df))
        )
        docs_df = filtered_df
    assert dropped_ids == [{1, 2, 3, 5, 20, -(2**63)}, {21}, {22}, {23}]
    retained_texts = collect_by_id(docs_df, "text")
    assert retained_texts[11] == random_text(11, 90)

    sampled_words = Counter()
    for chunk in collect_rows(mix_stage(spark, docs_df, folder)):
        sampled_words[chunk["doc_id"]] += len(words(chunk["text"]))
    assert sampled_words == {
        doc_id: len(words(text)) for doc_id, text in retained_texts.items()
    }


def test_empty_corpus_produces_empty_stream(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
