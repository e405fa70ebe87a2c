"""Message arrival analysis: idle gaps, out-of-order events and traffic forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.clock import (
    DAY_US,
    MINUTE_US,
    SECOND_US,
    micros_between,
    start_of_day,
)
from quayside.operators.decoding import Decoder
from quayside.operators.ordered import slice_by_size, slice_by_time
from quayside.session import materialise

LATENESS_THRESHOLDS = {"10s": 10 * SECOND_US, "30m": 30 * MINUTE_US, "1d": DAY_US}


def longest_idle_gaps(messages: DataFrame, n_gaps: int = 10) -> DataFrame:
    """Return each queue's longest gaps between consecutive arrivals, earliest first on ties."""
    arrivals = messages.selectExpr(
        "queue", "unix_micros(received_at) AS instant"
    ).distinct()
    sliced = slice_by_time(arrivals, ["queue"], "instant")
    gap_window = Window.partitionBy("queue").orderBy(F.desc("idle_us"), "idle_from")
    return (
        sliced.running(inclusive=False, previous=(F.max, "instant"))
        .rows.filter("previous IS NOT NULL")
        .selectExpr(
            "queue",
            "timestamp_micros(previous) AS idle_from",
            "timestamp_micros(instant) AS idle_to",
            "instant - previous AS idle_us",
        )
        .withColumn("gap_rank", F.row_number().over(gap_window))
        .filter(f"gap_rank <= {n_gaps}")
        .select("queue", "gap_rank", "idle_from", "idle_to", "idle_us")
    )


def disorder_report(
    messages: DataFrame, decoder: Decoder, time_field: str
) -> DataFrame:
    """Report per queue how far each record's `time_field` lags the running maximum event time.

    Records dated after their arrival are counted separately and excluded from the running maximum.
    """
    sliced = slice_by_size(messages, ["queue"], "seq")
    time_sql = f"if(record.{time_field} > received_at, null, record.{time_field}) AS at"
    event_times = sliced.map_once(
        lambda df: decoder(df)
        .filter("error IS NULL")
        .selectExpr(*sliced.groups, "seq", time_sql)
    )
    return (
        event_times.running(latest=(F.max, "at"))
        .rows.withColumn("late_us", micros_between("at", "latest"))
        .groupBy("queue")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count_if(at IS NULL) AS n_future"),
            *(
                F.expr(f"count_if(late_us > {us}) n_over_{n}")
                for n, us in LATENESS_THRESHOLDS.items()
            ),
            F.expr("max(late_us) AS max_late_us"),
        )
    )


def forecast_hourly_traffic(messages: DataFrame, day: date) -> DataFrame:
    """Forecast each queue's hourly message count for `day` from all preceding days.

    Each hour's median, which is robust to one-off spikes, is smoothed 1:2:1 with the adjacent
    hours. The median covers every day since the queue's first message, including empty hours,
    except days with no messages in the entire log, which result from outages and clock errors.
    `n_actual` and `n_previous_day` are included for evaluating the forecast.
    """
    start = int(start_of_day(day).timestamp())
    hours = f"floor((unix_seconds(received_at) - {start}) / 3600)"
    counts = materialise(
        messages.filter(F.col("received_at") < start_of_day(day + timedelta(days=1)))
        .selectExpr(
            "queue", f"floor({hours} / 24) AS day", f"int(pmod({hours}, 24)) AS hour"
        )
        .groupBy("queue", "day", "hour")
        .count(),
        "hourly-traffic",
    )
    history = counts.filter("day < 0")
    days = history.select("day").distinct()
    days = days.withColumn("n_days", F.row_number().over(Window.orderBy(F.desc("day"))))
    grid = history.groupBy("queue").agg(F.min("day").alias("day")).join(days, "day")
    grid = grid.selectExpr("queue", "n_days", "explode(sequence(0, 23)) AS hour")

    # Empty hours would sort last in descending order, so a rank with no row has a count of 0.
    count_window = Window.partitionBy("queue", "hour", F.expr("day < 0")).orderBy(
        F.desc("count")
    )
    lower, upper = (
        f"max(if(day < 0 AND rank = (n_days + {n}) div 2, count, 0))" for n in (1, 2)
    )
    hourly = (
        grid.join(counts, ["queue", "hour"], "left")
        .withColumn("rank", F.row_number().over(count_window))
        .groupBy("queue", "hour")
        .agg(
            F.expr("max(if(day = 0, count, 0)) AS n_actual"),
            F.expr("max(if(day = -1, count, 0)) AS n_previous_day"),
            F.expr(f"({lower} + {upper}) / 2 AS median"),
        )
    )
    medians = F.expr(
        "map_from_entries(collect_list((hour, median)) OVER (PARTITION BY queue))"
    )
    return hourly.withColumn("usual", medians).selectExpr(
        "queue",
        f"timestamp_seconds({start}L + hour * 3600) AS hour_start",
        "n_actual",
        "n_previous_day",
        "(usual[(hour + 23) % 24] + 2 * median + usual[(hour + 1) % 24]) / 4 AS n_forecast",
    )
