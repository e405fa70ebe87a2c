"""Reports on decoding outcomes: accepted messages, rejected messages and recurring errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.binary import body_size
from quayside.operators.decoding import Decoder, rejected
from quayside.operators.ordered import slice_by_width
from quayside.session import checkpointed


def outcome_report(decoded: DataFrame, keys: Sequence[str] = ("queue",)) -> DataFrame:
    """Aggregate message count, bytes and time range by key and outcome ('accepted' or error)."""
    return decoded.groupBy(*keys, F.expr("coalesce(error, 'accepted') AS outcome")).agg(
        F.count("*").alias("n_messages"),
        F.sum(body_size()).alias("n_bytes"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def find_poison_messages(decoded: DataFrame, min_deliveries: int = 3) -> DataFrame:
    """Find repeatedly delivered undecodable bodies and count the affected queues and channels."""
    return (
        rejected(decoded)
        .filter("body IS NOT NULL")
        .groupBy("body", "error")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("queue").alias("n_queues"),
            F.count_distinct("channel_id").alias("n_channels"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .filter(f"n_messages >= {min_deliveries}")
    )


def find_reject_bursts(
    deliveries: DataFrame, decoder: Decoder, min_length: int = 3
) -> DataFrame:
    """Find runs of consecutive rejected deliveries per channel, each with its most frequent error.

    Runs are identified by grouping on the channel's last accepted delivery tag (gaps and islands).
    """
    sliced = slice_by_width(deliveries, ["channel_id"], "delivery_tag")
    outcomes = sliced.map_once(
        lambda df: decoder(df).select(
            *sliced.groups, "delivery_tag", "received_at", "error"
        )
    )
    return (
        outcomes.running(
            last_accepted=(F.max, F.expr("if(error IS NULL, delivery_tag, null)"))
        )
        .rows.filter("error IS NOT NULL")
        .groupBy("channel_id", "last_accepted", "error")
        .agg(
            F.expr("min(delivery_tag) AS first_tag"),
            F.expr("max(delivery_tag) AS last_tag"),
            F.expr("count(*) AS n"),
            F.expr("min(received_at) AS first_at"),
        )
        .groupBy("channel_id", "last_accepted")
        .agg(
            F.expr("min(first_tag) AS first_tag"),
            F.expr("max(last_tag) AS last_tag"),
            F.expr("sum(n) AS n_messages"),
            F.expr("min(first_at) AS first_at"),
            F.expr("min_by(error, (-n, error)) AS main_error"),
        )
        .filter(f"n_messages >= {min_length}")
        .drop("last_accepted")
    )


def sample_rejects(decoded: DataFrame, per_group: int = 5, seed: int = 0) -> DataFrame:
    """Sample rejected messages uniformly per queue and error, including each group's total count.

    Messages are ranked by a seeded hash of `seq`, so the sample is independent of input order
    and partitioning. Spark applies the `per_group` limit within each partition before the shuffle.
    """
    keys = ["queue", "error"]
    rejects = checkpointed(rejected(decoded).select(*keys, "seq", "body"))
    window = Window.partitionBy(*keys).orderBy(F.xxhash64(F.lit(seed), "seq"), "seq")
    sampled = rejects.withColumn("pick", F.row_number().over(window)).filter(
        f"pick <= {per_group}"
    )
    counts = rejects.groupBy(*keys).agg(F.count("*").alias("n_rejected"))
    return sampled.join(counts, keys).select(*keys, "pick", "n_rejected", "seq", "body")
