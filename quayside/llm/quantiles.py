"""Mergeable quantile sketches as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts non-negative values in logarithmic buckets. Sketches merge by summing their counts,
so the result is independent of partitioning and row order. Each group uses about 115 buckets per
order of magnitude that its values span, regardless of row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
ZERO_BUCKET = -100_000


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of `value_col` per group, returning the key columns, `bucket` and `n`."""
    bucket = F.coalesce(
        F.ceil(F.log(BUCKET_GROWTH_FACTOR, value_col)), F.lit(ZERO_BUCKET)
    ).alias("bucket")
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, bucket)
        .agg(F.count("*").alias("n"))
    )


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each group's count `n` and the named quantiles, accurate to within RELATIVE_ERROR."""
    window = Window.partitionBy(*keys)
    cumulative_df = merge(sketches_df, keys).withColumn(
        "share", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    bucket_value = (
        2 * F.pow(BUCKET_GROWTH_FACTOR, "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(
            F.min(F.when(F.col("share") >= q, bucket_value)).alias(name)
            for name, q in quantiles.items()
        ),
    )
