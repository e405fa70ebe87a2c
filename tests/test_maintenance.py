"""Tests for idempotency and failure recovery in backfill, quarantine replay and compaction."""

from datetime import UTC, date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside import Destination, Table, decode_text, parse_with, unframe
from quayside.operators import maintenance
from quayside.operators.lookup import MAX_BROADCAST_BYTES
from quayside.session import collect_small, overriding, create_small_df
from quayside.sources.logs import MESSAGE_LOG_SCHEMA
from tests.support.brute_force import DAY
from tests.support.rows import assert_same_rows, make_messages_df, physical_plan


@pytest.fixture
def three_days(spark):
    bodies = [None, b"", b"x"]
    rows = [
        (-n, "ba"[n % 2], (n % 3 - 1) * DAY + n, bodies[n % 5 % 3]) for n in range(90)
    ]
    return create_small_df(spark, rows, MESSAGE_LOG_SCHEMA)


def folders_by_day(table):
    return {part.partition: part.folder for part in table.parts}


def test_backfill_overwrites_only_requested_partitions(spark, three_days, tmp_path):
    table = Table(spark, str(tmp_path))
    maintenance.backfill(three_days, decode_text, table)
    original_df = table.read()
    folders_before = folders_by_day(table)
    maintenance.backfill(three_days, decode_text, table, [date(1969, 12, 31)])
    assert_same_rows(table.read(), original_df)
    assert [
        day
        for day in folders_before
        if folders_by_day(table)[day] != folders_before[day]
    ] == ["1969-12-31"]
    assert table.unused_folders() == [str(tmp_path / folders_before["1969-12-31"])]

    maintenance.backfill(three_days.limit(0), decode_text, table, [date(1970, 1, 2)])
    assert maintenance.list_stored_days(table) == [date(1969, 12, 31), date(1970, 1, 1)]


def test_replay_recovers_from_failure_and_is_idempotent(spark, tmp_path, monkeypatch):
    destination = Destination.at(spark, str(tmp_path))
    destination.store(unframe(make_messages_df(spark, [b"\0a", b"\1b", b"\2c", None])))
    replay = partial(
        maintenance.replay_quarantine,
        destination.records,
        destination.quarantine,
        partial(unframe, magic=1),
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(destination.quarantine, "commit", None)
        replay()
    for _ in range(2):
        replay()
        assert sorted(destination.read().select("seq", "record").collect()) == [
            (0, b"a"),
            (1, b"b"),
        ]
        quarantine_df = destination.quarantine.read().select("seq", "body", "error")
        assert sorted(quarantine_df.collect()) == [
            (2, b"\2c", "bad_magic"),
            (3, None, "null_body"),
        ]


def test_compaction_sorts_rows_and_skips_unchanged_partitions(
    spark, three_days, tmp_path
):
    log = Table(spark, str(tmp_path))
    log.append(three_days, rows_per_file=2)
    maintenance.compact_log(log)
    files = log.read().inputFiles()
    folders_before = folders_by_day(log)
    assert len(files) == len(folders_before) == 3
    for file in files:
        table = pq.read_table(file, columns=["queue", "seq"])
        assert table == table.sort_by([("queue", "ascending"), ("seq", "ascending")])

    late_df = make_messages_df(spark, [b"late"]).withColumn("seq", F.lit(2**40))
    log.append(late_df)
    assert log.read().count() == 91
    maintenance.compact_log(log)
    maintenance.compact_log(log)
    assert [
        day for day in folders_before if folders_by_day(log)[day] != folders_before[day]
    ] == ["1970-01-01"]
    assert_same_rows(log.read().drop("received_day"), three_days.unionByName(late_df))


def test_compaction_rejects_files_with_mismatched_columns(spark, three_days, tmp_path):
    log = Table(spark, str(tmp_path))
    log.append(three_days.withColumn("channel_id", F.lit(1)))
    log.append(three_days)
    with pytest.raises(ValueError, match="differ in their columns"):
        maintenance.compact_log(log)


@pytest.mark.parametrize("damage", ["nullif(body, X'')", "if(seq = -2, X'00', body)"])
def test_compaction_does_not_commit_corrupted_files(
    spark, three_days, tmp_path, damage
):
    class CorruptingTable(Table):
        def stage(self, df, **options):
            return super().stage(df.withColumn("body", F.expr(damage)), **options)

    Table(spark, str(tmp_path)).append(three_days)
    with pytest.raises(maintenance.VerificationError):
        maintenance.compact_log(CorruptingTable(spark, str(tmp_path)))
    assert_same_rows(Table(spark, str(tmp_path)).read(), three_days)


def test_expiry_retains_unstored_messages_and_newer_partitions(
    spark, three_days, tmp_path
):
    log = Table(spark, str(tmp_path / "log"))
    destination = Destination.at(spark, str(tmp_path))
    log.append(three_days)
    destination.store(decode_text(three_days))
    maintenance.compact_log(log)
    folders_before = folders_by_day(log)
    cutoff = datetime(1970, 1, 1, 0, 0, 0, 40, UTC)
    for _ in range(2):
        maintenance.expire_log(log, destination.records, cutoff)
    assert (
        log.n_versions == 3
        and folders_by_day(log)["1970-01-02"] == folders_before["1970-01-02"]
    )
    retained_df = three_days.filter(F.isnull("body") | (F.col("received_at") >= cutoff))
    assert_same_rows(log.read().drop("received_day"), retained_df)


def test_erasure_recovers_from_failure_and_purges_rows_from_disk(
    spark, tmp_path, monkeypatch
):
    log = Table(spark, str(tmp_path / "log"))
    destination = Destination.at(spark, str(tmp_path))
    decoder = partial(
        parse_with, parser=lambda _: F.expr("struct(string(body) AS user_id)")
    )
    log.append(make_messages_df(spark, [b"gone", b"stays", None, b"gone"]))
    destination.store(decoder(log.read()))
    users_df = create_small_df(spark, [("gone",), ("gone",), (None,)], "user_id string")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(destination.records, "commit", None)
        maintenance.erase(log, destination.records, decoder, users_df)
    assert maintenance.erase(
        log, destination.records, decoder, users_df
    ) == maintenance.ErasureResult(1, [])
    seqs_on_disk = [
        pq.read_table(file)["seq"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert sorted(sum(seqs_on_disk, [])) == [1, 1, 2, 2]


def decode_user(messages):
    return parse_with(
        messages, lambda _: F.expr("struct(string(body) AS user_id, body AS rest)")
    )


def test_erasure_lookup_prunes_columns_and_avoids_shuffle(spark, tmp_path, monkeypatch):
    log = Table(spark, str(tmp_path / "log"))
    destination = Destination.at(spark, str(tmp_path))
    messages_df = make_messages_df(spark, [b"gone", b"stays", None, b"gone"])
    plans = []
    for predicate in ("seq < 2", "seq >= 2"):
        log.append(messages_df.filter(predicate))
    destination.store(decode_user(log.read()))

    def capture_plan_and_collect(df, *limits):
        plans.append(physical_plan(df))
        return collect_small(df, *limits)

    monkeypatch.setattr(maintenance, "collect_small", capture_plan_and_collect)
    users_df = create_small_df(spark, [("gone",)], "user_id string")
    maintenance.erase(log, destination.records, decode_user, users_df)
    (lookup_plan,) = [plan for plan in plans if "LeftSemi" in plan]
    assert "ReadSchema: struct<record:struct<user_id:string>>" in lookup_plan
    assert "Exchange hashpartitioning" not in lookup_plan


@pytest.mark.parametrize("many_people", [False, True])
@pytest.mark.parametrize("compacted", [False, True])
def test_erasure_with_duplicates_and_nulls_skips_unaffected_parts(
    spark, tmp_path, compacted, many_people
):
    log = Table(spark, str(tmp_path / "log"))
    destination = Destination.at(spark, str(tmp_path))
    rows_by_day = [
        [(1, b"gone"), (1, b"gone"), (2, None), (2, None), (3, b"")],
        [(1, b"same seq"), (4, b"stays")],
        [(5, b"stays"), (6, None)],
        [(None, b"gone"), (None, None)],
    ]
    for day, rows in enumerate(rows_by_day):
        messages_df = create_small_df(
            spark,
            [(seq, "q", day * DAY, body) for seq, body in rows],
            MESSAGE_LOG_SCHEMA,
        )
        log.append(messages_df)
        destination.store(decode_user(messages_df))
    if compacted:
        maintenance.compact_log(log)
    parts_before = log.parts
    users_df = create_small_df(spark, [("gone",), (None,)] * 2, "user_id string")
    with overriding(spark, {MAX_BROADCAST_BYTES: -1} if many_people else {}):
        erase = partial(
            maintenance.erase, log, destination.records, decode_user, users_df
        )
        assert erase() == maintenance.ErasureResult(4, [])
        parts_after = log.parts + destination.records.parts
        assert (
            erase() == maintenance.ErasureResult(4, [])
            and log.parts + destination.records.parts == parts_after
        )
    assert [part in parts_after for part in parts_before] == [False, False, True, True]
    assert_same_rows(
        log.read()[["seq"]], [{"seq": n} for n in (2, 2, 3, 4, 5, 6, None, None)]
    )
    assert_same_rows(destination.read()[["seq"]], [{"seq": n} for n in (1, 3, 4, 5)])


def test_compaction_rejects_plain_parquet_directory(spark, three_days, tmp_path):
    three_days.write.parquet(str(tmp_path / "plain"))
    with pytest.raises(FileNotFoundError, match="not a table"):
        maintenance.compact_log(Table(spark, str(tmp_path / "plain")))
