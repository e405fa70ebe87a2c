import math
from collections import Counter
from datetime import date, timedelta

from quayside.plans import traffic
from tests.support.brute_force import ACTIVITY, DAY, HOUR, MINUTE, SECOND, group_rows
from tests.support.rows import assert_same_rows, to_python_rows

MARCH_10 = 19_792 * DAY


def test_event_disorder_report_matches_brute_force(spark, truth):
    expected = []
    for queue, events in group_rows(truth.records(ACTIVITY), "queue"):
        max_ts, lateness = -math.inf, []
        for event in events:
            if event["ts"] <= event["received_at"]:
                lateness.append(max(max_ts - event["ts"], 0))
                max_ts = max(max_ts, event["ts"])
        expected.append(
            {
                "queue": queue,
                "n_records": len(events),
                "n_future": len(events) - len(lateness),
                "n_over_10s": sum(delay > 10 * SECOND for delay in lateness),
                "n_over_30m": sum(delay > 30 * MINUTE for delay in lateness),
                "n_over_1d": sum(delay > DAY for delay in lateness),
                "max_late_us": max(lateness, default=None),
            }
        )
    assert_same_rows(traffic.event_disorder_report(spark, truth.folder), expected)


def test_forecast_beats_previous_day_baseline(spark, truth):
    counts = Counter(
        (m["queue"], m["received_at"] // HOUR * HOUR) for m in truth[ACTIVITY]
    )
    expected = [
        {
            "queue": queue,
            "hour_start": hour,
            "n_actual": counts[queue, hour],
            "n_previous_day": counts[queue, hour - DAY],
        }
        for queue in {queue for queue, hour in counts if hour < MARCH_10}
        for hour in range(MARCH_10, MARCH_10 + DAY, HOUR)
    ]
    rows = to_python_rows(traffic.forecast_queue_traffic(spark, truth.folder))
    forecasts = [row.pop("n_forecast") for row in rows]
    assert_same_rows(rows, expected)
    assert all(0 <= forecast < math.inf for forecast in forecasts)
    if len(truth[ACTIVITY]) >= 10_000:
        error = sum(
            abs(forecast - row["n_actual"]) for forecast, row in zip(forecasts, rows)
        )
        assert error <= 0.9 * sum(
            abs(row["n_previous_day"] - row["n_actual"]) for row in rows
        )


def test_approx_distinct_payloads_within_tolerance(spark, truth):
    def get_received_date(message):
        return str(date(1970, 1, 1) + timedelta(message["received_at"] // DAY))

    with_payload = [
        message for message in truth[ACTIVITY] if message["body"] is not None
    ]
    by_period = dict(
        group_rows(with_payload, lambda m: (m["queue"], get_received_date(m)))
    )
    by_period |= dict(group_rows(with_payload, lambda m: (m["queue"], "all")))
    rows = to_python_rows(traffic.approx_distinct_payloads(spark, truth.folder))
    assert sorted((row["queue"], row["period"]) for row in rows) == sorted(by_period)
    for row in rows:
        messages = by_period[row["queue"], row["period"]]
        n_distinct = len({message["body"] for message in messages})
        assert row["n_messages"] == len(messages)
        assert abs(row["n_distinct"] - n_distinct) <= max(2, 0.05 * n_distinct)


def test_approx_lag_quantiles_within_tolerance(spark, truth):
    rows = to_python_rows(traffic.approx_lag_quantiles(spark, truth.folder))
    by_queue = dict(group_rows(truth.records(ACTIVITY), "queue"))
    expected_keys = [(queue, pct) for queue in by_queue for pct in (50, 90, 99)]
    assert sorted((row["queue"], row["pct"]) for row in rows) == sorted(expected_keys)
    for row in rows:
        lags = sorted(
            event["received_at"] - event["ts"] for event in by_queue[row["queue"]]
        )
        min_rank = max(math.floor((row["pct"] - 0.5) * len(lags) / 100), 1)
        max_rank = min(math.ceil((row["pct"] + 0.5) * len(lags) / 100) + 1, len(lags))
        assert row["n_records"] == len(lags)
        assert lags[min_rank - 1] <= row["lag_us"] <= lags[max_rank - 1]
