"""Classify a page's blocks as article or boilerplate using statistics from all pages of its host.

- A template slot whose text is mostly covered by repeats is boilerplate, even on a page where its
  content is unique.
- The article is located where the host's unique n-grams occur. Passages also quoted on a few other
  pages are kept; only blocks that appear on nearly all pages are removed from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import stored
from quayside.operators.lookup import lookup_join

TITLE_WEIGHT = 3

PAGE_WINDOW = "OVER (PARTITION BY page)"
SLOT_WINDOW = "OVER (PARTITION BY page, slot)"
PLACE_WINDOW = "OVER (PARTITION BY page, place)"
CONTAINER_WINDOW = "OVER (PARTITION BY page, place, first)"


def find_boilerplate_blocks(blocks: DataFrame) -> DataFrame:
    """Return the (page, at) keys of blocks that are not part of the main text.

    `blocks` has each block's host, page, index `at` and position in the markup, plus the word
    counts n_words, n_repeated and n_sitewide.
    """
    scored = stored(_score_containers(blocks), "weighed-blocks")
    place_stats = scored.groupBy("host", "place").agg(
        F.expr("count(DISTINCT IF(is_choice, page, NULL)) AS votes"),
        _is_majority("n_sitewide").alias("is_common"),
    )
    place_stats = stored(place_stats, "places")
    host_stats = place_stats.groupBy("host").agg(F.max("votes").alias("top_votes"))
    classified = _add_columns(
        lookup_join(
            scored, lookup_join(place_stats, host_stats, "host"), "host", "place"
        ).repartition("page"),
        # Weight by host-wide votes so that a long comment does not outrank a short article.
        standing=f"max(held) {PLACE_WINDOW} * pow(votes, 2)",
        is_body=f"is_eligible AND {_is_page_max('standing')}",
        body_start=f"min(IF(is_body, first, NULL)) {PAGE_WINDOW}",
        body_end=f"max(IF(is_body, end, NULL)) {PAGE_WINDOW}",
        start=f"coalesce(max(IF(is_title AND at <= body_start, at, NULL)) {PAGE_WINDOW}, body_start)",
        is_article="is_eligible AND (is_declared OR (at >= start AND at < body_end) IS TRUE)",
        running=f"sum(IF(is_body, prose, 0)) {SLOT_WINDOW}",
        is_template=f"(is_repetitive OR is_linked AND NOT is_title) AND NOT {_is_page_max('running')}",
        # If the usual body container is mostly sitewide text, the pages duplicate one article.
        is_copied="is_body AND is_common AND 2 * votes >= top_votes",
        is_sitewide="n_sitewide >= 0.8 * n_words AND NOT is_copied",
    )
    return classified.filter("NOT is_article OR is_template OR is_sitewide").select(
        "page", "at"
    )


def _score_containers(blocks: DataFrame) -> DataFrame:
    """Score containers by unique prose, boosted right after the title, and flag the best per page.
    Prose is counted in integer hundredths of a word, so that sums and ties are exact.
    """
    slot_stats = blocks.groupBy("host", "slot").agg(
        _is_majority("n_repeated").alias("is_repetitive"),
        _is_majority("round(n_words * link_share)").alias("is_linked"),
    )
    return _add_columns(
        lookup_join(blocks, stored(slot_stats, "slots"), "host", "slot").repartition(
            "page"
        ),
        is_eligible=f"is_declared = max(is_declared) {PAGE_WINDOW}",
        prose="bigint((100 * n_words - 99 * n_repeated) * (1 - link_share))",
        is_title="is_headline AND is_eligible AND NOT is_repetitive",
        is_fresh="is_title OR is_eligible AND NOT is_repetitive AND prose > 50 * n_words",
        is_lead="is_fresh AND lag(is_title) OVER (PARTITION BY page, is_fresh ORDER BY at)",
        weight=f"IF(max(is_lead) {CONTAINER_WINDOW}, {TITLE_WEIGHT}, 1)",
        held=f"weight * sum(IF(is_eligible, prose, 0)) {CONTAINER_WINDOW}",
        is_choice=_is_page_max("held"),
    )


def _add_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from SQL expressions in order, so each can reference earlier ones."""
    for name, expression in expressions.items():
        df = df.withColumn(name, F.expr(expression))
    return df


def _is_majority(word_count_expr: str) -> Column:
    return F.expr(f"sum(2 * {word_count_expr} - n_words) > 0")


def _is_page_max(column: str) -> str:
    return f"({column} > 0 AND {column} = max({column}) {PAGE_WINDOW})"
