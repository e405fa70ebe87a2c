"""Stream-stream interval joins on a join key and `received_at`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.clock import DAY_US, SECOND_US
from quayside.operators.lookup import lookup_join
from quayside.operators.ordered import get_max_rows_per_slice
from quayside.session import materialise
from quayside.sources.logs import BATCH_BYTES_PER_CORE, get_batch_bytes

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Watermarks start at the Unix epoch and drop earlier rows, so event times on both sides are
# shifted forward by the same offset.
CLOCK_SHIFT_US = 2_000 * 366 * DAY_US


def join_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return the session settings for starting a query that uses `join_within`.

    Spark never coalesces a stateful operator's partitions, and each writes several files per batch,
    so the partition count is capped at what one batch can use. No-data micro-batches are disabled
    because an inner join emits nothing in them, and the next batch with data evicts state anyway.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_batch_bytes(spark) // BATCH_BYTES_PER_CORE,
    )
    return {
        SHUFFLE_PARTITIONS: min(
            int(spark.conf.get(SHUFFLE_PARTITIONS)), max_partitions
        ),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }


def hot_key_splits(
    left_df: DataFrame, right_df: DataFrame, key: str, max_gap_seconds: int
) -> DataFrame:
    """Find the (key, time bucket) pairs too large for one task, using static data for both sides,
    and return the number of salt values that each side needs for each pair."""
    bucketed_dfs = [
        _assign_time_buckets(
            df.select(key, "seq", "received_at"), key, side, max_gap_seconds
        )
        for side, df in (("left", left_df), ("right", right_df))
    ]
    rows_per_task = get_max_rows_per_slice(left_df.sparkSession)
    salt_count_exprs = (
        f"int(ceil(count(`{side}`) / {rows_per_task})) AS n_{side}"
        for side in ("left", "right")
    )
    combined_df = bucketed_dfs[0].unionByName(bucketed_dfs[1], allowMissingColumns=True)
    salt_counts_df = combined_df.groupBy("key", "span").agg(
        *map(F.expr, salt_count_exprs)
    )
    return materialise(salt_counts_df.filter("n_left > 1 OR n_right > 1"), "hot-keys")


def join_within(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    max_gap_seconds: int,
    watermark_delay: str,
    splits_df: DataFrame | None = None,
) -> DataFrame:
    """Join rows with equal `key` whose `received_at` values are at most `max_gap_seconds` apart.

    Each pair is returned as `left` and `right` structs. Both streams are watermarked on
    `received_at`. Rows more than `watermark_delay` late may be dropped, as reported by
    `replay.count_dropped_late_rows`. Spark evicts a row from state once the watermark shows that
    it can no longer match.

    Rows are joined within time buckets. Hot keys in `splits_df` (see `hot_key_splits`) are also
    salted by seq, with the other side replicated for each salt value. The splits must not change
    for the lifetime of a checkpoint.
    """

    def prepare_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = _assign_time_buckets(df, key, side, max_gap_seconds).withWatermark(
            "at", watermark_delay
        )
        if splits_df is None:
            df = df.selectExpr("*", "1 AS n_left", "1 AS n_right")
        else:
            df = lookup_join(df, splits_df, "key", "span")
        return df.selectExpr(
            *("key", "span", "at", f"`{side}`"),
            f"pmod(hash(seq), greatest(n_{side}, 1)) AS own_share",
            f"explode(sequence(0, greatest(n_{other_side}, 1) - 1)) AS other_share",
        ).alias(side[0])

    gap = f"INTERVAL {max_gap_seconds} SECONDS"
    join_condition = f"""l.key = r.key AND l.span = r.span
                AND l.own_share = r.other_share AND l.other_share = r.own_share
                AND r.at >= l.at - {gap} AND r.at <= l.at + {gap}"""
    joined_df = prepare_side(left_df, "left", "right").join(
        prepare_side(right_df, "right", "left"), F.expr(join_condition)
    )
    return joined_df.select("left", "right")


def _assign_time_buckets(
    df: DataFrame, key: str, side: str, max_gap_seconds: int
) -> DataFrame:
    """Assign left rows to their own time bucket and right rows to every bucket they could match."""
    gap_us = max_gap_seconds * SECOND_US
    margin_us = gap_us if side == "right" else 0
    bucket_width_us = max(2 * gap_us, 1)
    event_time_sql = f"unix_micros(received_at) + {CLOCK_SHIFT_US}"
    first_bucket, last_bucket = (
        f"({event_time_sql} {sign} {margin_us}) div {bucket_width_us}" for sign in "-+"
    )
    return df.filter(F.isnotnull(key)).selectExpr(
        f"{key} AS key",
        "seq",
        f"struct(*) AS `{side}`",
        f"timestamp_micros({event_time_sql}) AS at",
        f"explode(sequence({first_bucket}, {last_bucket})) AS span",
    )
