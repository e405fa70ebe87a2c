"""Tests for bounded streaming state and recovery from failures between output and state commits."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quayside import Table, decode_raw, fixed_limits, stream_log
from quayside.operators.alerts import AlertRule
from quayside.operators.ordered import MAX_ROWS_PER_SLICE
from quayside.session import overriding, create_small_df
from quayside.sources.logs import DELIVERY_LOG_SCHEMA
from quayside.streaming import joins, stateful, totals
from quayside.streaming.replay import Replay
from quayside.streaming.sessions import SessionTable
from tests.support.brute_force import HOUR, MINUTE, compute_alerts
from tests.support.rows import (
    assert_same_rows,
    make_message_rows,
    make_messages_df,
    to_python_rows,
    write_parquet_file,
)

EVENTS_SCHEMA = "seq bigint, received_at timestamp, id bigint"


def replay(logs, batch_boundaries):
    return Replay(logs, F.col("seq"), batch_boundaries)


@pytest.fixture
def with_crash(monkeypatch, drain):
    """Return a helper that runs a job with an injected state commit failure, then retries it."""
    original_commit = Table.commit

    def failing_commit(table, *args, **kwargs):
        if table.path.startswith(drain.checkpoint):
            raise OSError("state lost")
        original_commit(table, *args, **kwargs)

    def crash_and_retry(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(Table, "commit", failing_commit)
            job()
        job()

    return crash_and_retry


def test_blocks_continue_across_batches(spark, tmp_path, drain, with_crash):
    rows = [(seq, "q", 0, b"ab", 1, seq + 1, False) for seq in range(8)]
    source = replay([create_small_df(spark, rows, DELIVERY_LOG_SCHEMA)], [2, 6])
    closed_blocks = Table(spark, str(tmp_path / "blocks"))
    limits = fixed_limits([3], [1])
    for _ in source:
        with_crash(
            lambda: stateful.keep_block_manifest(
                source.streams[0], limits, closed_blocks, drain
            )
        )
    assert closed_blocks.read().count() == 2
    assert sorted(
        row[2:] for row in stateful.read_block_manifest(closed_blocks, drain).collect()
    ) == [
        (0, 0, 2, 3, 6, "count"),
        (1, 3, 5, 3, 6, "count"),
        (2, 6, 7, 2, 4, None),
    ]


def test_alerts_raise_and_clear_across_batches(spark, tmp_path, drain, with_crash):
    bodies = [None if marker == "x" else b"" for marker in "x.x..xx....xx"]
    source = replay([make_messages_df(spark, bodies)], [2, 5, 8])
    alerts = Table(spark, str(tmp_path / "alerts"))
    rule = AlertRule(3, raise_at=2, clear_at=0)
    for _ in source:
        with_crash(
            lambda: stateful.keep_reject_alerts(
                source.streams[0], decode_raw, alerts, drain, rule
            )
        )
    transitions = sorted(
        alerts.read().select("seq", "alert", "n_recent_rejects").collect()
    )
    assert transitions == [(2, "raised", 2), (9, "cleared", 0), (12, "raised", 2)]
    assert Table(spark, f"{drain.checkpoint}/recent").read().count() == 3


@pytest.mark.parametrize("thresholds", [(4, 3, 1), (2, 2, 0), (1, 1, 0)])
def test_hot_queue_alerts_are_independent_of_slice_boundaries(
    spark, tmp_path, drain, thresholds
):
    rng = random.Random(6)
    messages_df = make_messages_df(
        spark, rng.choices([None, b""], weights=[2, 3], k=3_000)
    )
    source = replay([messages_df], [1_400])
    alerts = Table(spark, str(tmp_path / "alerts"))
    rule = AlertRule(*thresholds)
    with overriding(spark, {MAX_ROWS_PER_SLICE: 80}):
        for _ in source:
            stateful.keep_reject_alerts(
                source.streams[0], decode_raw, alerts, drain, rule
            )
    assert_same_rows(
        alerts.read(),
        compute_alerts(to_python_rows(decode_raw(messages_df)), *thresholds),
    )


def test_duplicates_extend_dedup_window_and_old_ids_expire(
    spark, tmp_path, drain, with_crash
):
    arrivals = [
        (0, 1),
        (0, 2),
        (HOUR, 1),
        (2 * HOUR, 1),
        (2 * HOUR, 2),
        (3 * HOUR + 1, 1),
    ]
    events_df = create_small_df(
        spark, [(seq, *row) for seq, row in enumerate(arrivals)], EVENTS_SCHEMA
    )
    source = replay([events_df], [2, 3])
    sink = Table(spark, str(tmp_path / "passed"))
    for _ in source:
        with_crash(
            lambda: stateful.suppress_repeats(source.streams[0], "id", sink, drain)
        )
    assert sorted(row.seq for row in sink.read().collect()) == [0, 1, 4, 5]
    assert [
        row.id for row in Table(spark, f"{drain.checkpoint}/recent").read().collect()
    ] == [1]


def test_join_salted_on_both_sides_emits_pairs_once_and_evicts_state(
    spark, tmp_path, drain
):
    rows = [(seq, seq * 20 * MINUTE, 7 if seq % 4 else seq % 8) for seq in range(120)]
    events_df = create_small_df(spark, rows, EVENTS_SCHEMA)
    with overriding(spark, {MAX_ROWS_PER_SLICE: 4}):
        splits_df = joins.hot_key_splits(events_df, events_df, "id", 3600)
    assert not splits_df.filter("n_left > 1 AND n_right > 1").isEmpty()
    source = replay([events_df] * 2, [60])
    joined_df = joins.join_within(*source.streams, "id", 3600, "1 minute", splits_df)
    for _ in source:
        query = drain.start(
            joined_df.writeStream.option("path", str(tmp_path / "pairs"))
        )
    actual = (
        spark.read.parquet(str(tmp_path / "pairs"))
        .select("left.seq", "right.seq")
        .collect()
    )
    expected = [
        (a[0], b[0])
        for a in rows
        for b in rows
        if a[2] == b[2] and abs(a[1] - b[1]) <= HOUR
    ]
    assert sorted(actual) == expected
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 32


def test_every_hot_key_is_split(spark):
    events_df = create_small_df(
        spark, [(seq, 0, seq % 40) for seq in range(400)], EVENTS_SCHEMA
    )
    with overriding(spark, {MAX_ROWS_PER_SLICE: 4}):
        splits_df = joins.hot_key_splits(events_df, events_df.limit(0), "id", 3600)
    assert sorted(splits_df.select("key", "n_left").collect()) == [
        (key, 3) for key in range(40)
    ]


def test_rows_dropped_by_watermark_raise_error(spark, tmp_path):
    events_df = create_small_df(
        spark, [(seq, (9 - seq) * 9 * HOUR, 1) for seq in range(4)], EVENTS_SCHEMA
    )
    source = replay([events_df] * 2, [1, 2, 3])
    joined_df = joins.join_within(*source.streams, "id", 60, "1 minute")
    writer = joined_df.writeStream.option("path", str(tmp_path / "pairs"))
    with pytest.raises(ValueError, match="dropped for being late"):
        source.feed(lambda run: run.start(writer), str(tmp_path / "progress"))


def test_out_of_order_batch_fails_job(spark, tmp_path):
    events_df = create_small_df(
        spark, [(0, 3 * HOUR, 1), (1, MINUTE, 1)], EVENTS_SCHEMA
    )
    source = replay([events_df], [1])
    sink = Table(spark, str(tmp_path / "passed"))
    job = partial(stateful.suppress_repeats, source.streams[0], "id", sink)
    with pytest.raises(StreamingQueryException, match="out of order"):
        source.feed(job, str(tmp_path / "progress"))
    assert sink.read().count() == 1


def test_replay_restarts_once_and_uses_one_file_per_batch(spark, tmp_path):
    messages_df = make_messages_df(spark, [b""] * 120).repartition(8)
    source = replay([messages_df], range(10, 120, 10))
    runs = []
    batches = []

    def start_query(run):
        runs.append(run)
        files_df = source.streams[0].selectExpr("seq div 10", "_metadata.file_path")
        return run.for_each_batch(
            files_df, lambda df, _: batches.append(df.distinct().collect())
        )

    source.feed(start_query, str(tmp_path / "progress"))
    assert len(runs) == 2
    assert [[row[0] for row in batch] for batch in batches] == [[n] for n in range(12)]


def test_label_blocks_measures_age_from_receiver_start(
    spark, tmp_path, drain, with_crash
):
    rows = [(seq, "q", HOUR + seq, b"ab", 1, seq + 1, False) for seq in range(6)]
    source = replay([create_small_df(spark, rows, DELIVERY_LOG_SCHEMA)], [2])
    sink = Table(spark, str(tmp_path / "labelled"))
    limits = fixed_limits([3], [9])
    channels_df = create_small_df(
        spark, [(1, 0)], "channel_id bigint, opened_at timestamp"
    )
    job = partial(stateful.label_blocks, source.streams[0], limits, channels_df, sink)
    for _ in source:
        with_crash(lambda: job(drain))
    labels = zip(
        [0, 1, 1, 1, 2, 2], [1, 1, 2, 3, 1, 2], ["age", None, None, "count", None, None]
    )
    actual = sorted(tuple(row.values()) for row in to_python_rows(sink.read()))
    assert actual == [row + label for row, label in zip(rows, labels)]


@pytest.mark.parametrize("failing", ["sessions", "events"])
def test_late_event_merges_two_sessions(spark, tmp_path, drain, monkeypatch, failing):
    arrivals = [(0, 1, 10), (1, 1, 30), (2, 1, 10), (3, 1, 20), (4, 1, 41), (5, 1, 0)]
    events_df = create_small_df(
        spark, arrivals, "seq bigint, user_id bigint, ts timestamp"
    )
    source = replay([events_df], [2, 5])
    sessions = SessionTable(spark, str(tmp_path), {"n": F.lit(True)}, gap_us=10)
    original_commit, snapshots = Table.commit, []

    def failing_commit(table, *args, **kwargs):
        assert not table.path.endswith(failing), "table lost"
        original_commit(table, *args, **kwargs)

    for _ in source:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(Table, "commit", failing_commit)
            sessions.keep(source.streams[0].drop("seq"), drain)
        sessions.keep(source.streams[0].drop("seq"), drain)
        snapshots.append(
            sorted(tuple(row.values())[1:] for row in to_python_rows(sessions.read()))
        )
    assert snapshots == [
        [(10, 10, 1), (30, 30, 1)],
        [(10, 30, 3), (41, 41, 1)],
        [(0, 30, 4), (41, 41, 1)],
    ]


def test_counter_table_has_bounded_size_and_estimation_error(spark, tmp_path, drain):
    rng = random.Random(5)
    ids = [1] * 300 + [
        rng.choice([2, *rng.sample(range(3, 900), 3)]) for _ in range(1_700)
    ]
    events_df = create_small_df(
        spark, [(seq, 0, key) for seq, key in enumerate(ids)], EVENTS_SCHEMA
    )
    source = replay([events_df], [400, 900, 1_500])
    table = totals.counter_table(spark, str(tmp_path / "counters"), n_counters=19)
    for _ in source:
        totals.merge_stream(
            totals.key_occurrences(source.streams[0], "id"), table, drain
        )
        assert table.read().count() <= 20
    estimates = {row.key: row.n for row in table.read().collect()}
    assert estimates.pop(None) == len(ids)
    assert all(
        0 <= n - estimates.get(key, 0) <= len(ids) / 20
        for key, n in Counter(ids).items()
    )


def test_ingest_metrics_are_reported_after_every_batch(spark, tmp_path, drain):
    reports = []
    table = totals.summed_table(
        spark, str(tmp_path / "metrics"), ["queue", "window_start"]
    )
    for batch_index, bodies in enumerate([[b"a", None, b"bc"], [], [None]]):
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_index}.parquet", make_message_rows(bodies)
        )
        decoded_df = decode_raw(stream_log(spark, str(tmp_path / "inbox")))
        totals.maintain_ingest_metrics(
            decoded_df, table, drain, on_batch=reports.append
        )
    assert [(r["n_accepted"], r["n_rejected"]) for r in reports] == [
        (2, 1),
        (0, 0),
        (0, 1),
    ]
    assert [row[2:] for row in table.read().collect()] == [(2, 2, 3)]
