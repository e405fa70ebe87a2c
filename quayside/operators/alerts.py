"""Alerts on the rolling count of rejected messages per queue.

A first pass evaluates each slice of a queue independently and resolves most messages. The rolling
count for a slice's first few messages, and the alert state at its first threshold crossing, depend
on earlier slices. A second pass resolves those together with the last few messages of each slice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.operators.decoding import Decoder
from quayside.operators.ordered import slice_by_size

ALERTS_SCHEMA = "seq bigint, queue string, received_at timestamp, alert string, n_recent_rejects int"

# Each queue's most recent messages, with the alert state after each message.
ALERT_STATE_SCHEMA = "queue string, seq bigint, is_rejected int, was_alerted boolean"


@dataclass(frozen=True)
class AlertRule:
    """Raise once `raise_at` of the last `n_recent` messages are rejected; clear at `clear_at`."""

    n_recent: int = 20
    raise_at: int = 5
    clear_at: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.clear_at < self.raise_at <= self.n_recent:
            raise ValueError(
                "thresholds must satisfy 0 <= clear_at < raise_at <= n_recent"
            )


def select_alert_candidates(
    messages: DataFrame, decoder: Decoder, rule: AlertRule
) -> DataFrame:
    """Select possible state changes and slice boundary rows for `detect_alert_changes`."""
    slices = slice_by_size(messages, ["queue"], "seq")
    slice_window = Window.partitionBy(*slices.groups).orderBy("seq")
    return (
        decoder(slices.rows)
        .selectExpr(
            *slices.groups,
            "seq",
            "received_at",
            "int(error IS NOT NULL) AS is_rejected",
        )
        .withColumn("is_head", F.lag("seq", rule.n_recent).over(slice_window).isNull())
        .withColumn("is_tail", F.lead("seq", rule.n_recent).over(slice_window).isNull())
        .withColumn(
            "signal", F.when(~F.col("is_head"), _threshold_crossing(slice_window, rule))
        )
        .withColumn("was_alerted", _last_non_null(F.col("signal"), slice_window))
        .filter(
            "is_head OR is_tail OR (signal IS NOT NULL AND NOT signal <=> was_alerted)"
        )
    )


def detect_alert_changes(
    candidates: DataFrame, state: DataFrame, rule: AlertRule
) -> tuple[DataFrame, DataFrame]:
    """Resume from `state` and return the alert changes in `candidates` and the updated state."""
    is_resolved = F.expr("NOT (is_head OR is_tail OR was_alerted IS NULL)")
    queue_window = Window.partitionBy("queue").orderBy("seq")
    is_alerted = F.coalesce("signal", "was_alerted")
    boundary_rows = (
        candidates.filter(~is_resolved)
        .unionByName(state, allowMissingColumns=True)
        .withColumn(
            "signal",
            F.nvl(
                "signal",
                F.when(F.col("is_head"), _threshold_crossing(queue_window, rule)),
            ),
        )
        .withColumn(
            "was_alerted",
            F.nvl("was_alerted", _last_non_null(is_alerted, queue_window)),
        )
    )
    changes = (
        candidates.filter(is_resolved)
        .unionByName(boundary_rows)
        .filter("signal != (was_alerted IS TRUE)")
        .selectExpr(
            "seq",
            "queue",
            "received_at",
            "if(signal, 'raised', 'cleared') AS alert",
            f"if(signal, {rule.raise_at}, {rule.clear_at}) AS n_recent_rejects",
        )
    )
    updated_state = (
        boundary_rows.withColumn(
            "much_later", F.lead("seq", rule.n_recent).over(queue_window)
        )
        .filter("much_later IS NULL")
        .select("queue", "seq", "is_rejected", is_alerted.alias("was_alerted"))
    )
    return changes, updated_state


def _threshold_crossing(window: WindowSpec, rule: AlertRule) -> Column:
    """Return true where the reject count rises to `raise_at`, false where it falls to `clear_at`,
    and null otherwise."""
    n_rejects = F.sum("is_rejected").over(window.rowsBetween(1 - rule.n_recent, 0))
    delta = F.col("is_rejected") - F.lag("is_rejected", rule.n_recent, 0).over(window)
    should_raise = (delta > 0) & (n_rejects == rule.raise_at)
    should_clear = (delta < 0) & (n_rejects == rule.clear_at)
    return F.when(should_raise, True).when(should_clear, False)


def _last_non_null(value: Column, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.last(value, ignorenulls=True).over(preceding_window)
