"""Format and parse conversations as training text with a loss mask, using only Spark expressions.

    <turn role=user>
    Hello<more>Are you there?</turn>
    <turn role=assistant>
    Yes</turn>

Consecutive turns with the same role are merged into one message, separated by <more>. In roles and
text, "&", "<" and ">" are escaped as character references, so content cannot inject a marker and
the turns can always be recovered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.corpus import let, null_to_empty, stored
from quayside.operators.lookup import lookup_join

OPEN = "<turn role="
ROLE_END = ">\n"
MORE = "<more>"
CLOSE = "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))

MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def format_chats(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, n_parts, text, loss_spans).

    loss_spans holds the (start, end) code point offsets of each turn with a role in `loss_roles`.
    Each part has at most `turns_per_part` turns, so a very long conversation is never collected in
    one task. Parts are numbered from 0, can be parsed independently, and concatenate to the full
    text.

    Every row is a turn, including duplicates. Ties on turn number are broken by role and text, and
    null turn numbers sort last. A null role or text is treated as empty. Rows with a null conv_id
    form one conversation.
    """
    content_cols = (null_to_empty(name).alias(name) for name in ("role", "text"))
    turn = F.struct(F.isnull("turn").alias("is_last"), "turn", *content_cols)
    keyed_turns = turns.select(F.struct("conv_id").alias("chat"), turn.alias("turn"))
    parts = (
        _split_into_parts(keyed_turns, turns_per_part)
        .groupBy("chat", "part", "n_parts")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )

    def format_messages(messages: Column) -> Column:
        text = F.array_join(F.transform(messages, _render_message), "")
        spans = _loss_spans(messages, loss_roles)
        return F.array(F.struct(text.alias("text"), spans.alias("loss_spans")))

    text_and_spans = F.inline(let(_messages(F.col("turns")), format_messages))
    return parts.select("chat.conv_id", "part", "n_parts", text_and_spans)


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of (role, text) structs, one per turn."""

    def parse_message(message: Column) -> Column:
        role, body = (F.split(message, ROLE_END, 2)[i] for i in (0, 1))
        role = unescape(F.substr(role, F.lit(len(OPEN) + 1))).alias("role")
        return F.transform(
            F.split(body, MORE), lambda t: F.struct(role, unescape(t).alias("text"))
        )

    return F.flatten(
        F.transform(F.array_remove(F.split(text, CLOSE), ""), parse_message)
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Concatenate and unescape the text covered by the loss spans."""
    segments = F.transform(
        spans, lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"])
    )
    return unescape(F.array_join(segments, ""))


def escape(text: Column) -> Column:
    return reduce(
        lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), ESCAPES, text
    )


def unescape(text: Column) -> Column:
    return reduce(
        lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])),
        ESCAPES[::-1],
        text,
    )


def summarize_chats(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums of formatted conversations to reconcile with the source data.

    turns_sha256 covers each turn's role and text, both newline-terminated; loss_sha256 covers the
    text in the loss spans. A checksum needs all parts in one row, so the text of multi-part
    conversations is shuffled again.
    """

    def checksum_if(condition: str, text: Column) -> Column:
        return F.when(F.expr(condition), F.sha2(text, 256)).otherwise(text)

    turn_texts = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    part = F.struct(
        F.isnull("part").alias("is_last"),
        "part",
        checksum_if("n_parts = 1", F.array_join(turn_texts, "")).alias("turns"),
        checksum_if("n_parts = 1", F.col("loss")).alias("loss"),
    )
    conversations = (
        formatted.withColumn("turns", parse_turns(F.col("text")))
        .withColumn("loss", extract_loss_text(F.col("text"), F.col("loss_spans")))
        .groupBy("conv_id", "n_parts")
        .agg(
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("loss")).alias("loss_chars"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        checksum_if("n_parts > 1", F.array_join("parts.turns", "")).alias(
            "turns_sha256"
        ),
        "loss_chars",
        checksum_if("n_parts > 1", F.array_join("parts.loss", "")).alias("loss_sha256"),
        "formatted_chars",
    )


def _split_into_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and `n_parts` columns to a DataFrame of (chat, turn).

    Turns of long chats get unique row numbers from a distributed sort, so ties cannot overfill
    a part.
    """
    chat_sizes = df.groupBy("chat").agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    long_chats = stored(chat_sizes.filter("n_parts > 1"), "long-chats")
    single_part_exprs = ("chat", "turn", "0L AS part", "1L AS n_parts")
    if long_chats.isEmpty():
        return df.selectExpr(*single_part_exprs)

    df = lookup_join(df, long_chats, "chat")
    sorted_turns = df.filter("n_parts IS NOT NULL").orderBy("chat", "turn")
    position_cols = {
        "task": F.spark_partition_id(),
        "id": F.monotonically_increasing_id(),
    }
    sorted_turns = stored(sorted_turns.withColumns(position_cols), "long-chat-turns")
    n_preceding = F.sum("n").over(Window.partitionBy("chat").orderBy("task")) - F.col(
        "n"
    )
    partition_offsets = (
        sorted_turns.groupBy("chat", "task")
        .agg(F.count("*").alias("n"), F.min("id").alias("first"))
        .select("chat", "task", (n_preceding - F.col("first")).alias("shift"))
    )
    split_turns = lookup_join(
        sorted_turns, partition_offsets, "chat", "task"
    ).selectExpr(
        "chat", "turn", f"(id + shift) div {turns_per_part} AS part", "n_parts"
    )
    return (
        df.filter("n_parts IS NULL").selectExpr(*single_part_exprs).union(split_turns)
    )


def _messages(turns: Column) -> Column:
    def add_turn(messages: Column, turn: Column) -> Column:
        role = escape(turn["role"])
        text = escape(turn["text"])
        last = F.try_element_at(messages, F.lit(-1))
        extended = last.withField("texts", F.array_append(last["texts"], text))
        merged = F.array_append(F.slice(messages, 1, F.size(messages) - 1), extended)
        appended = F.array_append(
            messages, F.struct(role.alias("role"), F.array(text).alias("texts"))
        )
        return F.when(last["role"] == role, merged).otherwise(appended)

    return F.aggregate(turns, F.array().cast(MESSAGES_SCHEMA), add_turn)


def _render_message(message: Column) -> Column:
    return F.concat(
        _render_header(message), F.array_join(message["texts"], MORE), F.lit(CLOSE)
    )


def _render_header(message: Column) -> Column:
    return F.concat(F.lit(OPEN), message["role"], F.lit(ROLE_END))


def _loss_spans(messages: Column, loss_roles: Sequence[str]) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def scan_message(state: Column, message: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            end = acc["at"] + F.length(text)
            span = F.struct(acc["at"].alias("start"), end.alias("end"))
            spans = F.when(
                message["role"].isin(*loss_roles), F.array_append(acc["spans"], span)
            )
            return make_state(end + len(MORE), spans.otherwise(acc["spans"]))

        return F.aggregate(
            message["texts"],
            make_state(state["at"] + F.length(_render_header(message)), state["spans"]),
            scan_text,
            lambda acc: make_state(acc["at"] - len(MORE) + len(CLOSE), acc["spans"]),
        )

    return F.aggregate(
        messages, make_state(F.lit(0), F.array().cast(SPANS_SCHEMA)), scan_message
    )["spans"]
