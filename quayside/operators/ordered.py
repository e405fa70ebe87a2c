"""Skew-tolerant window functions.

A standard window sends all rows for a key to one task, and a single queue or channel may make up a
third of a log. This module splits each key into slices of consecutive rows and runs the window per
slice. Aggregates over preceding slices are computed separately and prepended to each slice as a
carry-in row. Only these rows, one per slice, need to be processed together in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import checkpointed, materialise

SLICE_COLUMN = "slice"
MAX_ROWS_PER_SLICE = "spark.quayside.maxRowsPerSlice"
MAX_BROADCAST_GROUPS = 100_000

Aggregate = tuple[Callable[[str], Column], Column | str]


def get_max_rows_per_slice(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a task processes together."""
    return int(spark.conf.get(MAX_ROWS_PER_SLICE, "250000"))


@dataclass(frozen=True)
class SlicedRows:
    """Rows partitioned by `keys` and ordered by the integer column `order`.

    If `is_split`, SLICE_COLUMN identifies ranges of consecutive rows and increases with `order`.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    is_split: bool

    @property
    def groups(self) -> list[str]:
        """The columns that partition rows into groups small enough for one task."""
        return [*self.keys, SLICE_COLUMN] if self.is_split else list(self.keys)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> SlicedRows:
        """Apply a row-wise transform, which must preserve the group and order columns."""
        return replace(self, rows=transform(self.rows))

    def map_once(self, transform: Callable[[DataFrame], DataFrame]) -> SlicedRows:
        """Apply an expensive transform like `map`, checkpointing split rows as they are read twice."""
        return (
            self.map(transform).map(checkpointed)
            if self.is_split
            else self.map(transform)
        )

    def running(
        self,
        *,
        descending: bool = False,
        inclusive: bool = True,
        **aggregates: Aggregate,
    ) -> SlicedRows:
        """Add a running aggregate column `name` for each `name=(F.sum | F.min | F.max, value)`.

        Inclusive aggregates cover the current row and its ties. Exclusive ones need a unique order.
        """
        direction = F.desc_nulls_first if descending else F.asc_nulls_first
        df = self.rows.withColumns(
            {
                name: F.col(v) if isinstance(v, str) else v
                for name, (_, v) in aggregates.items()
            }
        )
        agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}
        if self.is_split:
            slice_window = Window.partitionBy(*self.keys).orderBy(
                direction(SLICE_COLUMN)
            )
            preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
            carry_in_df = (
                df.groupBy(*self.groups)
                .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
                .withColumns(
                    {
                        name: expr.over(preceding_slices)
                        for name, expr in agg_exprs.items()
                    }
                )
            )
            df = df.unionByName(carry_in_df, allowMissingColumns=True)

        window = Window.partitionBy(*self.groups).orderBy(direction(self.order))
        if not inclusive:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        df = df.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )
        return replace(self, rows=df.filter(F.isnotnull(self.order)))


def slice_by_width(
    df: DataFrame, keys: Sequence[str], order_col: str, width: int | None = None
) -> SlicedRows:
    """Slice into fixed-width ranges of `order_col`. Runs no job and suits counters such as tags."""
    width = width or get_max_rows_per_slice(df.sparkSession)
    sliced_df = df.withColumn(SLICE_COLUMN, F.expr(f"{order_col} div {width}"))
    return SlicedRows(sliced_df, tuple(keys), order_col, is_split=True)


def slice_by_time(df: DataFrame, keys: Sequence[str], micros_col: str) -> SlicedRows:
    """Slice rows already aggregated to one per key and timestamp, regardless of skew over time.

    The input is materialized first because it is read again for row counts and running totals.
    """
    return slice_by_size(materialise(df, "instants"), keys, micros_col)


def slice_by_size(
    df: DataFrame, keys: Sequence[str], order_col: str, max_rows: int | None = None
) -> SlicedRows:
    """Slice only the keys with more than `max_rows` rows, for any distribution of `order_col`.

    Oversized groups are split into equal-width ranges between their min and max `order_col`,
    repeating for any slice that is still too large. Each iteration counts rows, reading only the
    key and order columns. SLICE_COLUMN is null for keys that are not split.
    """
    if df.isStreaming:
        raise ValueError(
            "this needs a table or one batch; see quayside.streaming.stateful"
        )
    max_rows = max_rows or get_max_rows_per_slice(df.sparkSession)
    slices = SlicedRows(df, tuple(keys), order_col, is_split=False)
    while True:
        oversized_groups = (
            slices.rows.groupBy(*slices.groups)
            .agg(
                F.count("*").alias("n"),
                F.min(order_col).alias("low"),
                F.max(order_col).alias("high"),
            )
            .filter(f"n > {max_rows} AND low < high")
            .selectExpr(
                *slices.groups,
                "low",
                f"(CAST(high AS DECIMAL(20)) - low) div ceil(4 * n / {max_rows}) + 1 AS width",
            )
        )
        collected_groups = oversized_groups.limit(MAX_BROADCAST_GROUPS + 1).toArrow()
        if not collected_groups.num_rows:
            return slices
        if collected_groups.num_rows <= MAX_BROADCAST_GROUPS:
            oversized_groups = F.broadcast(
                df.sparkSession.createDataFrame(collected_groups)
            )
        else:
            oversized_groups = checkpointed(oversized_groups)
        # Identify each slice by the lower bound of its `order_col` range.
        slice_id = F.expr(
            f"greatest(low, try_subtract({order_col}, pmod({order_col}, width)))"
        )
        sliced_df = slices.rows.join(
            oversized_groups, slices.groups, "left"
        ).withColumn(
            SLICE_COLUMN,
            F.coalesce(slice_id, SLICE_COLUMN) if slices.is_split else slice_id,
        )
        slices = replace(slices, rows=sliced_df.drop("low", "width"), is_split=True)


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], *rank_cols: Column | str
) -> DataFrame:
    """Return each key's row with the highest `rank_cols`, partially aggregating before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    top_row = F.max_by(F.struct(*value_cols), F.struct(*rank_cols)).alias("best")
    return df.groupBy(*keys).agg(top_row).select(*keys, "best.*")


def earliest_seq_rank() -> Column:
    """Return a rank expression that makes `top_row_per_key` select the lowest seq."""
    return F.bitwise_not("seq")
