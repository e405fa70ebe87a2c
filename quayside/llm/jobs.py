"""Predefined jobs. Each takes a SparkSession and a data directory, and runs one operator."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.decontamination import find_contamination
from quayside.llm.extraction import extract_text
from quayside.llm.language_model import train_language_model
from quayside.llm.lines import dedup_lines
from quayside.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    document_sizes,
    mix_sources,
)
from quayside.llm.passages import dedup_passages
from quayside.llm.pii import find_pii, train_tagger
from quayside.llm.pii_labels import generate_synthetic_labels
from quayside.llm.pii_patterns import KINDS
from quayside.llm.quality import assess_quality
from quayside.llm.simhash import find_near_duplicates
from quayside.sinks.files import Folder

WEIGHT_CYCLE = (5, 2, 1)
BYTES_PER_CORE = 4 << 20

# Reference implementation of `benchmark_overlap` in plain DuckDB SQL.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE doc_id IS NULL AND words != []
), windows AS (
    SELECT doc_id, item_id, size, size = least(len(words), 10) AS is_widest,
        unnest(range(len(words) - size + 1)) AS start,
        unnest([words[n + 1 : n + size] FOR n IN range(len(words) - size + 1)]) AS run
    FROM split, sizes
), hits AS (
    SELECT own.doc_id, item.item_id, own.start + unnest(range(own.size)) AS place
    FROM windows own JOIN windows item USING (run)
    WHERE own.doc_id IS NOT NULL AND item.doc_id IS NULL AND item.is_widest
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) items_sha256,
    count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning it if it is too small to give each core a split."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = Folder(spark, path).n_bytes() < n_cores * BYTES_PER_CORE
    return df.repartition(n_cores) if is_small else df


def build_weighted_mix(docs: DataFrame) -> MixPlan:
    """Build a mix the size of the corpus, assigning WEIGHT_CYCLE weights to sources round-robin."""
    sizes = document_sizes(docs)
    return mix_sources(sizes, assign_cyclic_weights(sizes, WEIGHT_CYCLE))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    results = assess_quality(read_table(spark, data_dir, "documents"))
    return results.select(*columns.split(), "outliers")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix takes from each document."""
    return build_weighted_mix(read_table(spark, data_dir, "documents")).per_document()


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return _apply_with_removal_stats(
        read_table(spark, data_dir, "documents"), dedup_passages
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within edit distance 1."""
    return _apply_with_removal_stats(
        read_table(spark, data_dir, "documents"), dedup_lines
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark word overlap, with a count and checksum of matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with a 20% holdout and return every document's log probability."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(binary(string(doc_id))) % 5 <=> 1")
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        *(
            F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        ),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return find_pii(docs, train_tagger(generate_synthetic_labels(docs))).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pattern_spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in KINDS
        ),
        f"sha2({format_spans('pattern_spans')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def _apply_with_removal_stats(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    cleaned = operator(docs.select("doc_id", "text", F.length("text").alias("before")))
    removed_chars_expr = "bigint(coalesce(before - length(text), 0)) AS n_removed_chars"
    return cleaned.selectExpr("doc_id", "text", removed_chars_expr)
