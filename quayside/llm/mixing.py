"""Interleave sources evenly according to target weights, using only Spark expressions.

The output stream is a sequence of slots with a fixed word capacity. Slot k is assigned to the
source whose share of the unit interval contains the k-th multiple of the golden ratio (mod 1), so
any range of slots matches the target proportions to within a few slots. Each source's documents are
shuffled, concatenated and split into blocks; its n-th block fills its n-th slot. Planning moves
only document sizes; texts are joined in on request.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.corpus import NOT_SPACE, SPACE, let, null_to_empty, stored
from quayside.operators.lookup import lookup_join
from quayside.operators.ordered import slice_by_width

GOLDEN_FRACTION = "0.618033988749894848"
HASH_RANGE_WIDTH = 1 << 52


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources into one stream.

    `targets` has a row per source. `pieces` has a row per span of a document's words in a slot:
    slot, slot_offset, document (doc_id, source, digest), epoch, first_word and n_words.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def per_document(self) -> DataFrame:
        """Return every document with its sampled word count and its source's size and target."""
        usage = self.pieces.groupBy("document").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = lookup_join(
            self.sizes.join(usage, "document", "left"), self.targets, "group"
        )
        return joined.selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "document.source",
            "first_slot",
        )

    def stream(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with their text. Sort by slot and slot_offset to get stream order."""
        fields = ["slot", "slot_offset", "epoch", "first_word", "n_words"]
        pieces_by_doc = self.pieces.groupBy("document").agg(
            F.collect_list(F.struct(*fields)).alias("all")
        )
        texts = docs.select(_document_struct(), "text")
        if not self.sizes.filter("n_rows > 1").isEmpty():
            texts = texts.distinct()
        joined = lookup_join(
            texts, stored(pieces_by_doc, "pieces"), "document", how="inner"
        )

        def extract_pieces(words: Column) -> Column:
            def with_text(piece: Column) -> Column:
                piece_words = F.slice(words, piece["first_word"] + 1, piece["n_words"])
                return piece.withField("text", F.array_join(piece_words, ""))

            return F.transform("all", with_text)

        words = F.regexp_extract_all("text", F.lit(f"{NOT_SPACE}+{SPACE}*"), 0)
        return joined.select(
            "document.doc_id", "document.source", F.inline(let(words, extract_pieces))
        )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return the word count of each document. Duplicate rows are counted once."""
    word_count = F.regexp_count(null_to_empty("text"), F.lit(f"{NOT_SPACE}+")).cast(
        "long"
    )
    sizes = docs.groupBy(_document_struct(), word_count.alias("size")).agg(
        F.count("*").alias("n_rows")
    )
    return stored(sizes, "sizes").withColumn("group", F.struct("document.source"))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, repeating `cycle` in source code point order, nulls last."""
    sources = sizes.select("document.source").distinct()
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.lit(list(cycle))[rank % len(cycle)])


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the total words in `document_sizes`, given (source, weight).

    Each source is capped at `max_epochs` passes; any shortfall is redistributed to the others by
    weight. Each source contributes its target, rounded to a whole word. Sources without a weight
    and texts without words contribute nothing. Rows with a null doc_id are included as usual. The
    plan is deterministic for the given data and seed.

    If the sequence assigns a source too few slots, its remaining blocks are appended at the end.
    Slots that a source does not need stay empty.
    """
    targets = stored(
        compute_source_targets(sizes, weights, budget, max_epochs), "targets"
    )
    n_slots, n_sources = targets.selectExpr(
        f"ceil(coalesce(sum(quota), 0) / {block_words})", "count(*)"
    ).first()
    slots = stored(schedule_slots(targets, n_slots, n_sources), "slots")
    pieces = lookup_join(
        _build_blocks(sizes, targets, block_words, seed), slots, "group", "block"
    )
    overflow_slot = F.expr(f"{n_slots} + blocks_to_end * {n_sources} + source_no")
    pieces = pieces.withColumn("slot", F.coalesce("slot", overflow_slot))
    columns = ["slot", "slot_offset", "document", "epoch", "first_word", "n_words"]
    return MixPlan(sizes, targets, pieces.select(*columns))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its target and cumulative share interval (low, high).

    Uses water-filling: sources reach their cap in order of cap / weight. If the first i are capped,
    the others split the remaining budget at some level of words per unit weight. The final level is
    the maximum over all i.
    """
    source_weights = weights.groupBy(F.struct("source").alias("group")).agg(
        F.max("weight").alias("given")
    )
    source_sizes = sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(source_weights, "group", "left").withColumns(
        {
            "weight": F.expr("greatest(double(given), 0)"),
            "cap": max_epochs * F.col("source_size"),
        }
    )
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide("cap", "weight").asc_nulls_last(), "group")
    capped_words = F.sum("cap").over(cap_window) - F.col("cap")
    uncapped_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cap_window)
        + F.col("weight")
    )
    remaining_budget = budget * F.sum("source_size").over(global_window) - capped_words
    name_window = Window.orderBy("group")
    return (
        sources.withColumn(
            "level", F.when(F.col("weight") > 0, remaining_budget / uncapped_weight)
        )
        .withColumn("level", F.coalesce(F.max("level").over(global_window), F.lit(0.0)))
        .withColumn("target", F.expr("least(double(cap), level * weight)"))
        .withColumn("quota", F.expr("bigint(round(target))"))
        .withColumns(
            {
                "source_no": F.row_number().over(name_window) - 1,
                "through": F.sum("quota").over(name_window),
                "total": F.sum("quota").over(global_window),
            }
        )
        .selectExpr(
            *("group", "source_no", "source_size", "target", "quota"),
            "try_divide(through - quota, total) AS low",
            "try_divide(through, total) AS high",
        )
    )


def schedule_slots(targets: DataFrame, n_slots: int, n_sources: int) -> DataFrame:
    """Assign each slot a source (`group`) and a rank among that source's slots (`block`)."""
    # Bin points and intervals into grid cells so that the range join runs as an equi-join.
    n_cells = max(4 * n_sources, 4096)
    cells = F.explode(
        F.expr(f"sequence(floor(low * {n_cells}), floor(high * {n_cells}))")
    )
    intervals = targets.filter("quota > 0").select(
        "group", "low", "high", cells.alias("cell")
    )
    points = targets.sparkSession.range(n_slots).selectExpr(
        "id AS slot",
        f"double(CAST(id + 1 AS DECIMAL(18)) * {GOLDEN_FRACTION} % 1) AS point",
    )
    slots = (
        points.withColumn("cell", F.floor(F.col("point") * n_cells))
        .join(intervals, "cell")
        .filter("point >= low AND point < high")
        .select("group", "slot")
    )
    width = max(1, round(n_slots**0.5))
    ranked = slice_by_width(slots, ["group"], "slot", width).running(
        rank=(F.sum, F.lit(1))
    )
    return ranked.rows.selectExpr("group", "rank - 1 AS block", "slot")


def _build_blocks(
    sizes: DataFrame, targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Fill each source's quota with document pieces, reshuffling the documents every epoch."""
    quotas = targets.filter("quota > 0").select(
        "group", "source_no", "source_size", "quota"
    )
    doc_epochs = (
        lookup_join(sizes.filter("size > 0"), quotas, "group", how="inner")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((quota - 1) div source_size)))")
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "document"))
    )
    with_offsets = slice_by_width(
        doc_epochs, ["group", "epoch"], "draw", HASH_RANGE_WIDTH
    ).running(inclusive=False, before=(F.sum, "size"))
    blocks = f"sequence(start div {block_words}, (end - 1) div {block_words})"
    return (
        with_offsets.rows.withColumn(
            "start", F.expr("epoch * source_size + coalesce(before, 0)")
        )
        .withColumn("end", F.expr("least(start + size, quota)"))
        .filter("start < end")
        .withColumn("block", F.expr(f"explode({blocks})"))
        .withColumn("cut", F.expr(f"greatest(start, block * {block_words})"))
        .selectExpr(
            *("group", "source_no", "block", "document", "epoch"),
            f"(quota - 1) div {block_words} - block AS blocks_to_end",
            f"int(cut - block * {block_words}) AS slot_offset",
            "int(cut - start) AS first_word",
            f"int(least(end, (block + 1) * {block_words}) - cut) AS n_words",
        )
    )


def _document_struct() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("digest")).alias(
        "document"
    )
