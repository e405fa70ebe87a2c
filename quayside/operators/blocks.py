"""Group messages into the blocks that a receiver stores and acknowledges together.

The rule is defined in `functions.block_rule`. Although it is sequential, the slices of a key are
processed in parallel. For a key with multiple slices, each slice is first reduced to a state
transition on the open block. A tree-based prefix scan then gives each slice its initial state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import product

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.binary import body_size
from quayside.functions.block_rule import BlockTransition, MessageRuns
from quayside.functions.clock import limit_in_micros
from quayside.operators.lookup import with_settings
from quayside.operators.ordered import SLICE_COLUMN, SlicedRows, slice_by_size
from quayside.session import checkpointed

# Adds `max_count` and `max_age_ms` to a DataFrame of keys. Multiple rows per key evaluate multiple
# limits, and null limits skip the key. May also add `block_id`, `held` and `anchor` (microseconds)
# to resume an open block.
Limits = Callable[[DataFrame], DataFrame]

LIMIT_COLUMNS = ["max_count", "max_age_ms"]
OPEN_BLOCK_COLUMNS = ["block_id", "held", "anchor"]
CLOSED_BY_SQL = "CASE is_full WHEN true THEN 'count' WHEN false THEN 'age' END"

TRANSITION_SCHEMA = f"""max_age_us bigint, {SLICE_COLUMN} bigint, block_id bigint, held bigint, anchor bigint,
    n bigint, latest array<bigint>, n_closed array<bigint>, left_held array<bigint>,
    left_anchor array<bigint>"""
TRANSITIONS_PER_TASK = 64


def configured_limits(configs: DataFrame) -> Limits:
    """Return a transform that adds each queue's configured limits."""
    return lambda df: with_settings(df, configs, *LIMIT_COLUMNS)


def fixed_limits(max_counts: Sequence[int], max_ages_ms: Sequence[int]) -> Limits:
    """Return a transform that adds every combination of the given limits to each key."""
    pairs_sql = ", ".join(
        f"({count}, {age}L)" for count, age in product(max_counts, max_ages_ms)
    )
    return lambda df: df.selectExpr(
        "*", f"inline(array({pairs_sql})) AS (max_count, max_age_ms)"
    )


def assign_blocks(
    messages: DataFrame,
    limits: Limits,
    keys: Sequence[str] = ("queue",),
    order: str = "seq",
) -> DataFrame:
    """Assign each message a `block_id` (0-based per key), and `closed_by` if it closes a block."""
    labels = block_labels(compute_block_fragments(messages, limits, keys, order), order)
    return labels.select(order, *keys, "block_id", "closed_by")


def compute_block_fragments(
    messages: DataFrame, limits: Limits, keys: Sequence[str], order: str
) -> DataFrame:
    """Return each block's `members` per slice, with its count of earlier messages in `held`."""
    schema_ddl = """block_id bigint, anchor bigint, held bigint, n_messages bigint, is_full boolean,
        members array<bigint>"""
    return _compute_blocks(messages, limits, keys, order, schema_ddl)


def block_labels(fragments: DataFrame, order: str) -> DataFrame:
    """Explode block fragments to one row per message, with 1-based `block_pos` and `closed_by`."""
    return fragments.selectExpr(
        "*", f"posexplode(members) AS (place, {order})"
    ).selectExpr(
        "* EXCEPT (members)",
        "held + place + 1 AS block_pos",
        f"if(place = n_messages - 1, {CLOSED_BY_SQL}, null) AS closed_by",
    )


def describe_blocks(
    messages: DataFrame, limits: Limits, keys: Sequence[str], order: str
) -> DataFrame:
    """Return the `first` and `last` order values, size and `closed_by` per key, limits and block.

    `n_bytes` is the sum of the input column of that name, if present. Every key ends with an open
    block, which is empty if its last message closed a block.
    """
    schema_ddl = """block_id bigint, anchor bigint, first bigint, last bigint, n_messages bigint,
        n_bytes bigint, is_full boolean"""

    def merge_fragments(fragments: DataFrame) -> DataFrame:
        return fragments.groupBy(*keys, *LIMIT_COLUMNS, "block_id", "anchor").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("is_full").alias("is_full"),
        )

    blocks = _compute_blocks(messages, limits, keys, order, schema_ddl, merge_fragments)
    return blocks.withColumn("closed_by", F.expr(CLOSED_BY_SQL)).drop("is_full")


def compare_limits(
    deliveries: DataFrame, max_counts: Sequence[int], max_ages_ms: Sequence[int]
) -> DataFrame:
    """Simulate each pair of limits and report block close reasons and maximum size per queue.

    Evaluating more pairs does not read or shuffle more messages.
    """
    delivery_sizes = deliveries.withColumn("n_bytes", body_size())
    limits = fixed_limits(max_counts, max_ages_ms)
    return (
        describe_blocks(delivery_sizes, limits, ["queue", "channel_id"], "delivery_tag")
        .groupBy("queue", *LIMIT_COLUMNS)
        .agg(
            F.expr("count_if(closed_by = 'count') AS n_by_count"),
            F.expr("count_if(closed_by = 'age') AS n_by_age"),
            F.expr("sum(if(closed_by IS NULL, n_messages, 0)) AS n_left_open"),
            F.expr("max(n_bytes) AS max_block_bytes"),
        )
    )


def _compute_blocks(
    messages: DataFrame,
    limits: Limits,
    keys: Sequence[str],
    order: str,
    schema_ddl: str,
    merge_fragments: Callable[[DataFrame], DataFrame] = lambda fragments: fragments,
) -> DataFrame:
    """Compute the `MessageRuns.blocks` columns listed in `schema_ddl`.

    A block that spans slices yields one fragment per slice, which `merge_fragments` may combine.
    """
    events = messages.selectExpr(
        *keys,
        f"bigint({order}) AS position",
        "unix_micros(received_at) AS at",
        "n_bytes" if "n_bytes" in messages.columns else "0 AS n_bytes",
    )
    slices = slice_by_size(events, keys, "position")
    if not slices.is_split:
        return _map_runs(
            slices, _build_group_rules(slices, limits), MessageRuns.blocks, schema_ddl
        )

    unsplit = slices.map(lambda df: df.where(F.isnull(SLICE_COLUMN)))
    split = slices.map(lambda df: df.where(F.isnotnull(SLICE_COLUMN)))
    transitions = _map_runs(
        split, _build_group_rules(split, limits), MessageRuns.effects, TRANSITION_SCHEMA
    )
    rule_keys = [*keys, *LIMIT_COLUMNS, "max_age_us"]
    open_blocks = _resolve_open_blocks(
        transitions.withColumnRenamed(SLICE_COLUMN, "position"), rule_keys
    )
    fragments = _map_runs(
        split,
        open_blocks.withColumnRenamed("position", SLICE_COLUMN),
        MessageRuns.blocks,
        schema_ddl,
    )
    unsplit_blocks = _map_runs(
        unsplit, _build_group_rules(unsplit, limits), MessageRuns.blocks, schema_ddl
    )
    return unsplit_blocks.unionByName(merge_fragments(fragments))


def _build_group_rules(slices: SlicedRows, limits: Limits) -> DataFrame:
    """Return each group's limits and the initial open block state of its key."""
    rules = limits(slices.rows.select(*slices.groups).distinct())
    block_id, held, anchor = (
        name if name in rules.columns else "bigint(null)" for name in OPEN_BLOCK_COLUMNS
    )
    return rules.withColumn("max_age_us", limit_in_micros("max_age_ms")).selectExpr(
        *slices.groups,
        *LIMIT_COLUMNS,
        "max_age_us",
        f"coalesce({block_id}, 0L) AS block_id",
        f"coalesce({held}, 0L) AS held",
        f"{anchor} AS anchor",
    )


def _map_runs(
    slices: SlicedRows,
    rules: DataFrame,
    compute: Callable[[MessageRuns], dict],
    schema_ddl: str,
) -> DataFrame:
    """Sort each group with its rules before its messages, and apply `compute` to batches of groups.

    Rules are unioned with the messages to avoid a skewed join on hot keys. Batching avoids the
    overhead of a Python call for each small group.
    """
    key_schema = rules.select(*slices.keys, *LIMIT_COLUMNS).schema.toNullable()
    schema = StructType([*key_schema, *StructType.fromDDL(schema_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def apply_block_rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in MessageRuns.among(batches):
            yield pa.RecordBatch.from_pydict(compute(runs), arrow_schema)

    return (
        rules.select(*slices.groups, F.struct("*").alias("rule"))
        .unionByName(slices.rows, allowMissingColumns=True)
        .repartition(*slices.groups)
        .sortWithinPartitions(*slices.groups, "position")
        .drop(*slices.groups)
        .mapInArrow(apply_block_rule, schema)
    )


def _resolve_open_blocks(transitions: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the open block before each transition, from the state in each key's first row."""
    transitions = checkpointed(transitions)
    input_columns = transitions.columns
    output_columns = [*keys, "position", *OPEN_BLOCK_COLUMNS]

    def compose_transitions(group: pd.DataFrame) -> pd.DataFrame:
        group, steps, rule = _unpack_transitions(group)
        composed = reduce(lambda acc, step: acc.then(step, *rule), steps)
        column_values = {name: [value] for name, value in composed._asdict().items()}
        return group.head(1).assign(
            position=group[SLICE_COLUMN].iloc[0], **column_values
        )[input_columns]

    def apply_transitions(group: pd.DataFrame) -> pd.DataFrame:
        group, steps, rule = _unpack_transitions(group)
        states = [tuple(group[OPEN_BLOCK_COLUMNS].iloc[0])]
        for step in steps[:-1]:
            states.append(tuple(int(value) for value in step.apply(*rule, *states[-1])))
        return group[output_columns].assign(
            **dict(zip(OPEN_BLOCK_COLUMNS, zip(*states)))
        )

    slices = slice_by_size(transitions, keys, "position", TRANSITIONS_PER_TASK)
    df = slices.rows
    if slices.is_split:
        split_df = df.where(F.isnotnull(SLICE_COLUMN))
        composed = split_df.groupBy(*slices.groups).applyInPandas(
            compose_transitions, transitions.schema
        )
        initial_states = _resolve_open_blocks(composed, keys).withColumnRenamed(
            "position", SLICE_COLUMN
        )
        with_state = split_df.drop(*OPEN_BLOCK_COLUMNS).join(
            initial_states, slices.groups
        )
        df = df.where(F.isnull(SLICE_COLUMN)).unionByName(with_state)
    return df.groupBy(*slices.groups).applyInPandas(
        apply_transitions, transitions[output_columns].schema
    )


def _unpack_transitions(
    group: pd.DataFrame,
) -> tuple[pd.DataFrame, list[BlockTransition], tuple[int, int]]:
    group = group.sort_values("position")
    steps = [
        BlockTransition(*row)
        for row in group[list(BlockTransition._fields)].itertuples(index=False)
    ]
    return (
        group,
        steps,
        (int(group["max_count"].iloc[0]), int(group["max_age_us"].iloc[0])),
    )
