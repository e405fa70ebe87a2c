"""PII detection and masking using regex patterns and a character-level tagger run on all text."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import apply_edits, stored
from quayside.llm.pii_patterns import PREFILTER_PATTERN, is_plausible, pattern_spans
from quayside.llm.tagger import Span, Tagger, TrainingConfig
from quayside.llm.words import map_texts

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)
CHUNK_BYTES = 8 << 20


def train_tagger(
    labelled_df: DataFrame,
    max_rows: int = 2000,
    max_chars: int = 4000,
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on rows of `text` and `spans` (start, end, kind), with code point offsets.

    Texts are split into chunks of `max_chars`, and up to `max_rows` chunks are sampled by hash.
    If there are no labelled spans, the resulting tagger detects nothing.
    """
    chunks_df = labelled_df.filter("text != ''").selectExpr(
        "text", "spans", f"explode(sequence(0, length(text) - 1, {max_chars})) AS at"
    )
    chunk_spans_expr = f"filter(spans, s -> s.end > at AND s.start < at + {max_chars} AND s.kind IS NOT NULL)"
    examples_df = chunks_df.selectExpr(
        f"substring(text, at + 1, {max_chars}) AS text", "at", chunk_spans_expr
    )
    examples = [
        (
            text,
            [
                (max(s.start - offset, 0), min(s.end - offset, len(text)), s.kind)
                for s in spans or []
            ],
        )
        for text, offset, spans in examples_df.orderBy(F.xxhash64("text"))
        .limit(max_rows)
        .collect()
    ]
    return Tagger.fit(examples, training)


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return doc_id, `pattern_spans` and `spans` (pattern and tagger spans, sorted by start).

    Pattern spans take precedence over overlapping tagger spans. Tagger spans that are implausible
    for their kind, such as a phone number without digits, are dropped. No shuffle is required.
    """

    def detect_spans(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].fill_null("")
        encoded = texts.cast(pa.large_binary()).to_pylist()
        prefilter_hits = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        matched = [
            pattern_spans(t.decode()) if hit else []
            for t, hit in zip(encoded, prefilter_hits)
        ]
        return {
            "doc_id": batch["doc_id"],
            "pattern_spans": pa.array(matched, SPANS_ARROW_TYPE),
            "spans": pa.array(
                map(_merge_spans, encoded, matched, tagger.find(encoded)),
                SPANS_ARROW_TYPE,
            ),
        }

    output_schema = f"doc_id bigint, pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    return map_texts(
        docs.select("doc_id", "text"), detect_spans, output_schema, CHUNK_BYTES
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, e.g. <email>. Null text stays null."""
    pii_df = find_pii(docs, tagger).filter("size(spans) > 0")
    edits_df = pii_df.groupBy("doc_id").agg(F.max("spans").alias("edit"))
    return apply_edits(docs, stored(edits_df, "personal-data"), _mask_spans)


def _mask_spans(text: Column, spans: Column) -> Column:
    def make_state(masked: Column, offset: Column) -> Column:
        return F.struct(masked.alias("done"), offset.alias("at"))

    def mask_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        masked = F.concat(
            acc["done"], preceding_text, F.lit("<"), span["kind"], F.lit(">")
        )
        return F.when(
            span["end"] > acc["at"], make_state(masked, span["end"])
        ).otherwise(acc)

    def append_remaining_text(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr(text, acc["at"] + 1))

    return F.aggregate(
        spans, make_state(F.lit(""), F.lit(0)), mask_span, append_remaining_text
    )


def _merge_spans(encoded: bytes, matched: list[Span], tagged: list[Span]) -> list[Span]:
    text = encoded.decode() if tagged else ""
    tagged = [span for span in tagged if is_plausible(span[2], text[span[0] : span[1]])]
    starts = [start for start, *_ in matched]
    running_max_ends = [0, *accumulate((end for _, end, _ in matched), max)]
    non_overlapping = [
        span
        for span in tagged
        if running_max_ends[bisect_left(starts, span[1])] <= span[0]
    ]
    return sorted(matched + non_overlapping, key=lambda span: span[0])
