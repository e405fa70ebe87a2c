"""Approximate metrics built on mergeable sketches, whose size is independent of message volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.clock import micros_between, received_day

# 2**14 registers give a standard error below 1%.
HLL_REGISTER_BITS = 14
QUANTILE_ACCURACY = 2_000


def daily_payload_sketches(messages: DataFrame) -> DataFrame:
    """Count non-null bodies and build a HyperLogLog sketch of them per queue and day.

    Bodies are hashed first, because the sketch would ignore empty values.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("body"), HLL_REGISTER_BITS)
    return (
        messages.filter("body IS NOT NULL")
        .groupBy("queue", received_day())
        .agg(F.count("*").alias("n_messages"), sketch.alias("sketch"))
    )


def distinct_payloads(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct body count per queue, for each day and overall (period 'all')."""
    return (
        sketches.selectExpr(
            "*", "explode(array(string(received_day), 'all')) AS period"
        )
        .groupBy("queue", "period")
        .agg(
            F.expr("sum(n_messages) AS n_messages"),
            F.expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n_messages)) n_distinct"
            ),
        )
    )


def lag_quantiles(
    events: DataFrame, time_col: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-queue lag percentiles from `time_col` to `received_at`, in microseconds."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_queue = (
        events.select("queue", micros_between(time_col, "received_at").alias("lag"))
        .groupBy("queue")
        .agg(
            F.count("*").alias("n_records"),
            F.min("lag").alias("lowest"),
            F.max("lag").alias("highest"),
            F.percentile_approx("lag", fractions, QUANTILE_ACCURACY).alias("lag"),
            F.lit(list(percentiles)).alias("pct"),
        )
    )
    # Clamp to the true min and max: the sketch stores doubles, which can round huge lags past them.
    return per_queue.selectExpr(
        "queue", "n_records", "lowest", "highest", "inline(arrays_zip(pct, lag))"
    ).selectExpr(
        "queue", "pct", "n_records", "greatest(least(lag, highest), lowest) AS lag_us"
    )


def reduce_counters(counts: DataFrame, n_counters: int) -> DataFrame:
    """Reduce rows of `key` and `n` to a Misra-Gries summary of at most `n_counters` keys.

    Rows with `is_total` hold the total record count. A key is undercounted by at most
    `total / (n_counters + 1)`, and merging summaries with this function keeps that bound (Agarwal
    et al., "Mergeable Summaries", 2012).
    """
    top_counters = (
        counts.groupBy("is_total", "key")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("is_total"), F.desc("n"), "key")
        .limit(n_counters + 2)
        .agg(F.expr("sort_array(collect_list((is_total, n, key)), false) AS counters"))
    )
    cutoff_sql = f"coalesce(get(counters, {n_counters + 1}).n, 0)"
    return (
        top_counters.selectExpr(f"{cutoff_sql} AS cut", "inline(counters)")
        .selectExpr("is_total", "key", "if(is_total, n, n - cut) AS n")
        .filter("n > 0")
    )


def frequent_keys(summary: DataFrame, min_share: float) -> DataFrame:
    """Return keys with an estimated share of at least `min_share`, with the total record count."""
    return (
        summary.agg(
            F.expr("max(n) FILTER (WHERE is_total) AS n_total"),
            F.expr(
                "collect_list((key, n AS n_estimate)) FILTER (WHERE NOT is_total) AS counters"
            ),
        )
        .selectExpr("inline(counters)", "n_total")
        .filter(f"n_estimate >= {min_share} * n_total")
    )
