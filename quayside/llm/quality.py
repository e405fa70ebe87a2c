"""Quality filters with adaptive thresholds per language and source, using only Spark expressions.

Typical word lengths and symbol ratios vary by origin, so each signal is sketched per language and
source, and a document is rejected if it falls far outside its group's interquartile range (IQR).
Unlike a fixed percentile cutoff, this drops nothing from a clean source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import (
    has_words,
    let,
    null_to_empty,
    stored,
    exclude_documents,
    split_words,
)
from quayside.llm.quantiles import estimate_quantiles, sketch
from quayside.operators.lookup import lookup_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of counts from `compute_text_metrics`, defined as a SQL expression.

    `min_spread` is a floor on the IQR for low-variance groups, so that a single symbol does not
    cause a document to be rejected when its source otherwise has none.
    """

    name: str
    value: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 0.6, two_sided=True),
    QualitySignal("symbols", "n_symbols / word_chars", 0.01),
    QualitySignal("capitals", "n_capitals / word_chars", 0.06),
    QualitySignal("non_letters", "n_non_letters / word_chars", 0.1),
    QualitySignal("repeated_lines", "n_dup_lines / n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words / n_words", 0.1),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return doc_id, lang, source, text metrics and `base_failed` for each row.

    n_dup_lines counts lines that contain a word and duplicate an earlier line. n_repeat_words
    counts words covered by repeated trigrams. A text fails the base checks if it is too short for
    its ratios to be meaningful, or if it is mostly repetition.
    """
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: has_words(line))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_matches(text, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": _count_matches(text, r"\p{Lu}"),
            "n_non_letters": _count_matches(text, r"[^\p{L}\s\p{M}]"),
        }
        return F.array(
            F.struct(*(v.cast("long").alias(name) for name, v in counts.items()))
        )

    metrics = let(
        split_words(text),
        lambda words: let(lines, lambda lines: build_metrics(words, lines)),
    )
    return docs.select("doc_id", "lang", "source", F.inline(metrics)).withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
        ),
    )


def sketch_signals(
    metrics_df: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per lang, source and signal from rows that pass the base checks.

    Sketches from separate batches can be unioned to get the sketch of the combined data.
    """
    signal_map = F.create_map(
        *(c for s in signals for c in (F.lit(s.name), F.expr(s.value)))
    )
    valid_df = metrics_df.filter("NOT base_failed")
    values_df = valid_df.select(
        "lang", "source", F.explode(signal_map).alias("signal", "value")
    )
    return sketch(values_df, ["lang", "source", "signal"], "value")


def thresholds(
    sketches_df: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    reach: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Compute each signal's (low, high) per lang and source, `reach` IQRs beyond the quartiles.

    Groups with fewer than `min_docs` documents fall back to the merged sketch for their language,
    then to the corpus-wide sketch if the language is also too small.
    """

    def estimate_quartiles(level: str, *keys: str) -> DataFrame:
        quartiles_df = estimate_quantiles(
            sketches_df, [*keys, "signal"], lower=0.25, upper=0.75
        )
        has_enough_docs = F.col("n") >= (min_docs if keys else 0)
        return quartiles_df.select(
            F.struct(*keys, "signal").alias(f"{level}_key"),
            F.when(has_enough_docs, F.struct("lower", "upper")).alias(level),
        )

    groups_df = estimate_quartiles("own", "lang", "source").select("own_key.*", "own")
    for level, keys in (("language", ["lang"]), ("corpus", [])):
        keyed_df = groups_df.withColumn(f"{level}_key", F.struct(*keys, "signal"))
        groups_df = lookup_join(
            keyed_df, estimate_quartiles(level, *keys), f"{level}_key"
        )
    quartiles = F.coalesce("own", "language", "corpus")

    def compute_bounds(signal: QualitySignal) -> Column:
        margin = reach * F.greatest(
            quartiles["upper"] - quartiles["lower"], F.lit(signal.min_spread)
        )
        low = quartiles["lower"] - margin if signal.two_sided else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (quartiles["upper"] + margin).alias("high"))
        return F.max(F.when(F.col("signal") == signal.name, bounds)).alias(signal.name)

    return groups_df.groupBy("lang", "source").agg(
        F.struct(*map(compute_bounds, signals)).alias("limits")
    )


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds_df: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Add `outliers` (the names of signals outside their thresholds) and the `kept` flag."""
    join_key = F.struct("lang", "source").alias("group")
    joined_df = lookup_join(
        metrics_df.select("*", join_key),
        thresholds_df.select(join_key, "limits"),
        "group",
    )

    def label_outlier(signal: QualitySignal) -> Column:
        bounds = F.col("limits")[signal.name]
        return F.when(
            ~F.expr(signal.value).between(bounds["low"], bounds["high"]), signal.name
        )

    outliers = F.when(
        ~F.col("base_failed"), F.concat_ws(",", *map(label_outlier, signals))
    )
    flagged_df = joined_df.select(
        *metrics_df.columns, null_to_empty(outliers).alias("outliers")
    )
    return flagged_df.withColumn("kept", F.expr("NOT base_failed AND outliers = ''"))


def assess_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    reach: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Return each row's metrics and pass/fail result, using thresholds fitted on `docs`.

    Null and empty texts fail the base checks. Duplicate rows each count towards the sketches.
    Thresholds are inclusive.
    """
    metrics_df = stored(compute_text_metrics(docs), "measures")
    sketches_df = stored(sketch_signals(metrics_df, signals), "sketches")
    thresholds_df = stored(
        thresholds(sketches_df, signals, reach, min_docs), "thresholds"
    )
    return apply_thresholds(metrics_df, thresholds_df, signals)


def filter_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that pass `assess_quality`."""
    return exclude_documents(docs, assess_quality(docs, **options).filter("NOT kept"))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_repeated_words(words: Column) -> Column:
    def build_trigram(start: Column) -> Column:
        key = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(key.alias("key"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["key"].isin(
                F.get(trigrams, index - 1)["key"], F.get(trigrams, index + 1)["key"]
            )

        starts = F.filter(trigrams, is_duplicate)["start"]
        positions = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(positions))

    sorted_trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(
        F.size(words) > 3, let(sorted_trigrams, count_covered_words)
    ).otherwise(0)
