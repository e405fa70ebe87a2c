"""Build a weighted training stream from raw documents in five stages.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
result is checkpointed to Parquet, so a failure loses at most one stage of work. See `quayside.llm`
and the individual operators for how edge-case rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.corpus import has_words, stored
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.jobs import read_table, build_weighted_mix
from quayside.llm.lines import dedup_lines
from quayside.llm.quality import filter_quality
from quayside.llm.simhash import drop_near_duplicates
from quayside.session import get_session, write_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return filter_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no words left."""
    return dedup_lines(docs).filter(has_words("text"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks that form the training stream when ordered by slot and slot_offset."""
    return build_weighted_mix(docs).stream(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the training stream")
    arguments = parser.parse_args()
    write_parquet(run(get_session(), arguments.data_dir), arguments.output)


if __name__ == "__main__":
    main()
