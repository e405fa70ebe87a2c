"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sources.settings import CONFIG_COLUMNS, QueueSettings

MAX_BROADCAST_BYTES = "spark.quayside.maxBroadcastBytes"


def is_small(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the MAX_BROADCAST_BYTES setting."""
    max_bytes = int(df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(4 << 20)))
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if is_small(df) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Enrich `df` with the non-key columns of `lookup_df`, whose keys must be unique and non-null.

    The lookup is broadcast if its estimated size is small enough. Otherwise, adaptive query
    execution (AQE) splits skewed partitions. AQE does this only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. Joining on a struct of the
    keys ensures both, even when `lookup_df` is itself aggregated by the same keys.
    """
    if is_small(lookup_df):
        joined = df.join(F.broadcast(lookup_df), list(keys), how)
    else:
        keyed_lookup = lookup_df.withColumn("lookup_key", F.struct(*keys)).drop(*keys)
        joined = df.join(keyed_lookup, F.struct(*keys) == F.col("lookup_key"), how)
    return joined.select(
        *df.columns, *(name for name in lookup_df.columns if name not in keys)
    )


def with_settings(df: DataFrame, configs: DataFrame, *names: str) -> DataFrame:
    """Add the named settings of each row's queue as columns, with their defaults applied."""
    settings = configs.selectExpr(
        "queue", *(f"{CONFIG_COLUMNS[name]} AS {name}" for name in names)
    )
    defaults = {
        name: F.coalesce(name, F.lit(getattr(QueueSettings, name))) for name in names
    }
    return lookup_join(df, settings, "queue").withColumns(defaults)
