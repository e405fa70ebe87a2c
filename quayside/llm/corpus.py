"""Shared operator helpers for materialising results and applying them to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.lookup import broadcast_if_small, lookup_join
from quayside.session import overriding, materialise

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` to shared storage and read it back. Spark then cleans up its shuffle files,
    so a job's peak disk usage is that of its largest step rather than the sum of all steps.
    """
    with overriding(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialise(df, label)


def repartition_for_fanout(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` before a fan-out, as Spark would size partitions for the input only."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is used inside an array function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(null_to_empty(text), f"{SPACE}+"), "")


def has_words(text: Column | str) -> Column:
    return null_to_empty(text).rlike(NOT_SPACE)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is not in `excluded`."""
    ids = stored(excluded.select("doc_id"), "unwanted")
    return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], "anti")


def apply_edits(
    docs: DataFrame, edits: DataFrame, edit_func: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace text with `edit_func(text, edit)` for documents with a (doc_id, edit) in `edits`.

    Also updates the n_chars column, if present.
    """
    joined = lookup_join(
        docs.select("doc_id", F.struct("*").alias("doc")), edits, "doc_id"
    )
    original = F.col("doc")

    def with_text(text: Column) -> Column:
        doc = original.withField("text", text)
        if "n_chars" in docs.columns:
            return doc.withField(
                "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
            )
        return doc

    edited = let(edit_func(original["text"], F.col("edit")), with_text)
    return joined.select(
        F.inline(F.array(F.when(F.isnull("edit"), original).otherwise(edited)))
    )


def merge_runs(runs: Column, *end_fields: str) -> Column:
    """Merge overlapping or adjacent word intervals (first_word, end_word).

    Runs must sort by their start. A merged run takes `end_fields` from the one that ends last.
    """

    def merge_run(acc: Column, run: Column) -> Column:
        last = extended = F.try_element_at(acc, F.lit(-1))
        for name in ("end_word", *end_fields):
            extended = extended.withField(name, run[name])
        preceding = F.slice(acc, 1, F.size(acc) - 1)
        return (
            F.when(run["end_word"] <= last["end_word"], acc)
            .when(
                run["first_word"] <= last["end_word"],
                F.array_append(preceding, extended),
            )
            .otherwise(F.array_append(acc, run))
        )

    return F.aggregate(F.sort_array(runs), F.slice(runs, 1, 0), merge_run)


def cut_spans(text: Column, spans: Column) -> Column:
    """Remove `spans` from `text`. Spans must be sorted, disjoint (start, end) code point offsets."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.array_join(segments, "")


def remove_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove from each document the `spans` listed for its doc_id in `findings`."""
    edits = (
        findings.filter("size(spans) > 0")
        .groupBy("doc_id")
        .agg(F.max("spans").alias("edit"))
    )
    return apply_edits(docs, stored(edits, "spans"), cut_spans)
