"""Stateful streaming jobs.

Spark's per-key state functions pass all rows of a key through one task, and one queue may account
for a third of the traffic. Each micro-batch therefore uses the same skew-resistant operators as the
batch jobs, with state stored in a table under the checkpoint directory. Output is written before
state: a batch that fails in between is recomputed from the same state without duplicating output.

Batches must arrive in order. A batch that overlaps or precedes an earlier one fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.binary import body_size
from quayside.functions.clock import HOUR_US
from quayside.operators.alerts import (
    ALERT_STATE_SCHEMA,
    ALERTS_SCHEMA,
    AlertRule,
    detect_alert_changes,
    select_alert_candidates,
)
from quayside.operators.blocks import (
    Limits,
    block_labels,
    compute_block_fragments,
    describe_blocks,
)
from quayside.operators.decoding import Decoder
from quayside.operators.ordered import top_row_per_key
from quayside.session import cached
from quayside.sinks.table import BatchId, KeyedTable, Table
from quayside.streaming.runner import Run, BatchWriter

RECEIVER_KEY = ["queue", "channel_id"]
MANIFEST_SCHEMA = """queue string, channel_id bigint, block_id bigint, first_seq bigint, last_seq bigint,
    n_messages bigint, n_bytes bigint, closed_by string"""


def keep_block_manifest(
    deliveries: DataFrame, limits: Limits, closed_blocks: Table, run: Run
) -> StreamingQuery:
    """Group a seq-ordered stream into blocks per receiver, appending each block as it closes.

    Deliveries must have a `body` column, or its size as `n_bytes`.
    """
    closed_blocks.columns = MANIFEST_SCHEMA
    state = _open_blocks_table(closed_blocks, run)

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        open_blocks = state.read()
        resume_state = open_blocks.selectExpr(
            *RECEIVER_KEY, "block_id", "anchor", "n_messages AS held"
        )
        previous_blocks = open_blocks.selectExpr(
            *RECEIVER_KEY, "block_id", "struct(*) AS earlier"
        )
        blocks = (
            describe_blocks(
                batch,
                lambda df: limits(df).join(resume_state, RECEIVER_KEY, "left"),
                RECEIVER_KEY,
                "seq",
            )
            .join(previous_blocks, [*RECEIVER_KEY, "block_id"], "left")
            .selectExpr(
                *RECEIVER_KEY,
                "block_id",
                "least(earlier.first_seq, first) AS first_seq",
                "last AS last_seq",
                "n_messages + coalesce(earlier.n_messages, 0) AS n_messages",
                "n_bytes + coalesce(earlier.n_bytes, 0) AS n_bytes",
                "closed_by",
                "anchor",
            )
        )
        with cached(blocks):
            closed_blocks.append(
                blocks.filter("closed_by IS NOT NULL").drop("anchor"), batch_id
            )
            state.merge(blocks.filter("closed_by IS NULL"), batch_id)

    size_col = (
        "n_bytes" if "n_bytes" in deliveries.columns else body_size().alias("n_bytes")
    )
    delivery_sizes = deliveries.select(*RECEIVER_KEY, "seq", "received_at", size_col)
    return _run_in_order(
        delivery_sizes, RECEIVER_KEY, F.col("seq"), state, write_batch, run
    )


def label_blocks(
    deliveries: DataFrame,
    limits: Limits,
    channels: DataFrame,
    labelled: Table,
    run: Run,
) -> StreamingQuery:
    """Label a seq-ordered stream of deliveries with block_id, block_pos and closed_by.

    Each delivery is appended without waiting for its block to close. The age of a receiver's first
    block is measured from its `opened_at` in `channels`, if present.
    """
    label_types = {"block_id": "bigint", "block_pos": "bigint", "closed_by": "string"}
    null_labels = {
        name: F.lit(None).cast(data_type) for name, data_type in label_types.items()
    }
    labelled.columns = deliveries.withColumns(null_labels).schema
    open_times = channels.selectExpr("channel_id", "unix_micros(opened_at) AS opened")
    state = KeyedTable(
        labelled.spark,
        f"{run.checkpoint}/open_blocks",
        lambda blocks: top_row_per_key(blocks, RECEIVER_KEY, "block_id", "held"),
        "queue string, channel_id bigint, block_id bigint, held bigint, anchor bigint",
    )

    def get_limits_with_state(receivers: DataFrame) -> DataFrame:
        rules = limits(receivers).join(state.read(), RECEIVER_KEY, "left")
        rules = rules.join(open_times, "channel_id", "left")
        return rules.withColumn("anchor", F.coalesce("anchor", "opened"))

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(
            compute_block_fragments(batch, get_limits_with_state, RECEIVER_KEY, "seq")
        ) as fragments:
            labelled_df = batch.join(
                block_labels(fragments, "seq").select("seq", *label_types), "seq"
            )
            labelled.append(labelled_df.select(*batch.columns, *label_types), batch_id)
            open_blocks = fragments.filter("is_full IS NULL").withColumn(
                "held", F.expr("held + n_messages")
            )
            state.merge(
                open_blocks.select(*RECEIVER_KEY, "block_id", "held", "anchor"),
                batch_id,
            )

    return _run_in_order(
        deliveries, RECEIVER_KEY, F.col("seq"), state, write_batch, run
    )


def read_block_manifest(closed_blocks: Table, run: Run) -> DataFrame:
    """Return the closed blocks and non-empty open blocks written by `keep_block_manifest`."""
    open_blocks = (
        _open_blocks_table(closed_blocks, run)
        .read()
        .filter("n_messages > 0")
        .drop("anchor")
    )
    return closed_blocks.read().unionByName(open_blocks)


def keep_reject_alerts(
    messages: DataFrame,
    decoder: Decoder,
    alerts: Table,
    run: Run,
    rule: AlertRule = AlertRule(),
) -> StreamingQuery:
    """Append a row whenever a queue's alert is raised or cleared, from a seq-ordered stream.

    The state holds each queue's most recent messages and whether its alert is active.
    """
    alerts.columns = ALERTS_SCHEMA
    state = Table(alerts.spark, f"{run.checkpoint}/recent", ALERT_STATE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(select_alert_candidates(batch, decoder, rule)) as candidates:
            changes, next_state = detect_alert_changes(candidates, state.read(), rule)
            alerts.append(changes, batch_id)
            state.replace(next_state, batch_id)

    return _run_in_order(messages, ["queue"], F.col("seq"), state, write_batch, run)


def suppress_repeats(
    events: DataFrame, key: str, passed: Table, run: Run, memory_us: int = HOUR_US
) -> StreamingQuery:
    """Deduplicate events, appending those whose `key` was not seen in the preceding `memory_us`.

    The stream must be ordered by `received_at`, then seq. Unlike `dropDuplicatesWithinWatermark`,
    a dropped duplicate also extends the deduplication window. The state holds the last-seen
    timestamp of each key that has not yet expired.
    """
    passed.columns = events.schema
    keyed_events = events.selectExpr(
        key, "unix_micros(received_at) AS last_at", "struct(*) AS event"
    )
    state = Table(
        passed.spark, f"{run.checkpoint}/recent", keyed_events.drop("event").schema
    )

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        # Only a key's first event in each `memory_us` period can be emitted, so pre-aggregating by
        # period reduces a heavily duplicated key to a few rows. State rows have a null event.
        periods = (
            batch.unionByName(state.read(), allowMissingColumns=True)
            .groupBy(key, F.expr(f"last_at - pmod(last_at, {memory_us}) AS period"))
            .agg(
                F.expr("min_by(event, (last_at, event.seq)) AS event"),
                F.expr("min(last_at) AS first_at"),
                F.expr("max(last_at) AS last_at"),
            )
            .withColumn(
                "seen_at",
                F.lag("last_at").over(Window.partitionBy(key).orderBy("period")),
            )
        )
        with cached(periods):
            is_new = (
                f"event IS NOT NULL AND (first_at - seen_at > {memory_us}) IS NOT FALSE"
            )
            passed.append(periods.filter(is_new).select("event.*"), batch_id)
            latest_at = periods.agg(F.max("last_at")).scalar()
            unexpired = periods.filter(F.col("last_at") >= latest_at - memory_us)
            state.replace(unexpired.select(key, "last_at"), batch_id)

    return _run_in_order(
        keyed_events, [], F.struct("last_at", "event.seq"), state, write_batch, run
    )


def _open_blocks_table(closed_blocks: Table, run: Run) -> KeyedTable:
    return KeyedTable(
        closed_blocks.spark,
        f"{run.checkpoint}/open_blocks",
        lambda blocks: top_row_per_key(blocks, RECEIVER_KEY, "block_id", "n_messages"),
        f"{MANIFEST_SCHEMA}, anchor bigint",
    )


def _run_in_order(
    stream: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    state: Table,
    write_batch: BatchWriter,
    run: Run,
) -> StreamingQuery:
    """Validate ordering and call `write_batch` for each batch not yet applied to `state`."""

    def compute_bounds(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.min(order_col).alias("first"), F.max(order_col).alias("last")
        )

    high_water_marks = KeyedTable(
        state.spark,
        f"{run.checkpoint}/high_water",
        lambda df: df.groupBy(*keys).agg(F.max("last").alias("last")),
        compute_bounds(stream).drop("first").schema,
    )

    def write_batch_in_order(batch: DataFrame, batch_id: BatchId) -> None:
        with cached(compute_bounds(batch)) as bounds:
            if not state.has_applied(batch_id):
                combined = bounds.drop("last").unionByName(
                    high_water_marks.read(), allowMissingColumns=True
                )
                late_flags = combined.groupBy(*keys).agg(
                    F.expr("min(first) <= max(last) AS is_late")
                )
                if (
                    high_water_marks.parts
                    and not late_flags.filter("is_late").isEmpty()
                ):
                    raise ValueError(
                        "a batch is out of order: it reaches behind an earlier one"
                    )
                write_batch(batch, batch_id)
            high_water_marks.merge(bounds.drop("first"), batch_id)
        for internal_table in (state, high_water_marks):
            internal_table.clean_up()

    return run.for_each_batch(stream, write_batch_in_order)
