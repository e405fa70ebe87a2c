"""Tests for streaming ingestion: exactly-once writes, with messages acknowledged after storage."""

import json
import time
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from quayside import (
    ConfiguredIngest,
    Destination,
    QueueSettings,
    Receipts,
    Run,
    SchemaError,
    Table,
    compact_log,
    consume,
    decode_avro,
    decode_raw,
    decode_text,
    ingest,
    land,
    land_in_blocks,
    outcome_report,
    read_log,
    stream_log,
)
from quayside.operators.lookup import MAX_BROADCAST_BYTES
from quayside.session import overriding
from quayside.sources.registry import RegisteredSchema, SchemaRegistry
from tests.support.rows import (
    make_message_rows,
    make_messages_df,
    outcomes,
    write_parquet_file,
)
from tests.support.slow_avro import array, logical, record, write


class DiskFullTable(Table):
    def stage(self, *args, **kwargs):
        raise OSError("no space left")


@pytest.fixture
def inbox(tmp_path):
    write_parquet_file(
        tmp_path / "inbox" / "0.parquet", make_message_rows([b"a", None, b""])
    )
    return tmp_path / "inbox"


def collect_seqs(df):
    return sorted(row.seq for row in df.select("seq").collect())


def count_input_rows(query):
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_land_rerun_appends_only_new_messages(spark, inbox, tmp_path, drain):
    stream_df = stream_log(spark, str(inbox))
    log_path = str(tmp_path / "log")
    assert [count_input_rows(land(stream_df, log_path, drain)) for _ in range(2)] == [
        3,
        0,
    ]
    write_parquet_file(inbox / "1.parquet", make_message_rows([b"a"], first_seq=3))
    assert count_input_rows(land(stream_df, log_path, drain)) == 1
    landed_rows = sorted(read_log(spark, log_path).collect())
    assert [row.body for row in landed_rows] == [b"a", None, b"", b"a"]


def test_landed_log_works_as_streaming_source(spark, inbox, tmp_path, drain):
    land(stream_log(spark, str(inbox)), str(tmp_path / "log"), drain)
    destination = Destination.at(spark, str(tmp_path))
    downstream_run = Run(str(tmp_path / "later"), drain=True)
    ingest(
        stream_log(spark, str(tmp_path / "log")),
        decode_text,
        destination,
        downstream_run,
    )
    assert (
        collect_seqs(destination.read()),
        collect_seqs(destination.quarantine.read()),
    ) == ([0, 2], [1])


def test_streaming_report_matches_batch_report(spark, inbox, drain):
    stream_report_df = outcome_report(decode_text(stream_log(spark, str(inbox))))
    drain.start(
        stream_report_df.writeStream.format("memory")
        .queryName("outcomes")
        .outputMode("complete")
    )
    batch_report_df = outcome_report(decode_text(read_log(spark, str(inbox))))
    assert sorted(spark.table("outcomes").collect()) == sorted(
        batch_report_df.collect()
    )


def test_rejects_input_missing_required_columns(spark, inbox, tmp_path, drain):
    write_parquet_file(
        tmp_path / "other" / "0.parquet", [(1, "text")], "seq bigint, body string"
    )
    with pytest.raises(
        ValueError, match="queue:string, received_at:timestamp, body:binary"
    ):
        stream_log(spark, str(tmp_path / "other"))
    with pytest.raises(ValueError, match="body:binary"):
        land(stream_log(spark, str(inbox)).drop("body"), str(tmp_path / "log"), drain)


@pytest.mark.parametrize("failing", ["records", "quarantine"])
def test_ingest_is_exactly_once_after_write_failure(
    spark, inbox, tmp_path, drain, failing
):
    stream_df = stream_log(spark, str(inbox))
    destination = Destination.at(spark, str(tmp_path))
    ingest(stream_df, decode_text, destination, drain)
    write_parquet_file(
        inbox / "1.parquet", make_message_rows([None, b"b"], first_seq=3)
    )
    failing_destination = replace(
        destination, **{failing: DiskFullTable(spark, str(tmp_path / failing))}
    )
    with pytest.raises(StreamingQueryException, match="no space left"):
        ingest(stream_df, decode_text, failing_destination, drain)

    assert (
        count_input_rows(
            ingest(stream_df, decode_text, Destination.at(spark, str(tmp_path)), drain)
        )
        == 2
    )
    assert (
        collect_seqs(destination.read()),
        collect_seqs(destination.quarantine.read()),
    ) == ([0, 2, 4], [1, 3])


def test_messages_stay_queued_after_write_failure(spark, inbox, tmp_path, drain):
    stream_df = stream_log(spark, str(inbox))
    receipts = Receipts(spark, str(tmp_path / "receipts"))
    with pytest.raises(StreamingQueryException):
        consume(
            stream_df, receipts, DiskFullTable(spark, str(tmp_path / "first")), drain
        )
    retry_table = Table(spark, str(tmp_path / "second"))
    consume(stream_df, receipts, retry_table, Run(str(tmp_path / "other"), drain=True))
    assert collect_seqs(retry_table.read()) == [0, 1, 2]
    assert [path.name for path in inbox.iterdir()] == ["0.parquet"]


def test_splits_large_file_into_blocks_of_max_count(spark, tmp_path, drain):
    write_parquet_file(
        tmp_path / "inbox" / "0.parquet", make_message_rows([b"x"] * 250)
    )
    log = Table(spark, str(tmp_path / "log"))
    land_in_blocks(
        stream_log(spark, str(tmp_path / "inbox")), log, drain, max_count=100
    )
    block_sizes = Counter(
        log.read().selectExpr("block_id", "input_file_name()").collect()
    )
    assert sorted(block_sizes.values()) == [50, 100, 100]
    assert (
        len({block_id for block_id, _ in block_sizes})
        == len({file for _, file in block_sizes})
        == 3
    )


def test_flushes_partial_block_after_max_wait(spark, inbox, tmp_path):
    log = Table(spark, str(tmp_path / "log"))
    hourly_run = Run(str(tmp_path / "progress"), 3600)
    query = land_in_blocks(
        stream_log(spark, str(inbox)), log, hourly_run, max_wait_seconds=0.2
    )
    try:
        query.processAllAvailable()
        write_parquet_file(
            inbox / "1.parquet", make_message_rows([b"last"], first_seq=3)
        )
        deadline = time.monotonic() + 60
        while len(log.parts) < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        query.stop()
    assert collect_seqs(log.read()) == [0, 1, 2, 3]


def test_schema_evolution_of_stored_records_matches_avro_resolution(
    spark, tmp_path, drain
):
    old_schema = record(
        "Item",
        id="int",
        kind="string",
        gone="boolean",
        code=["null", "int", "string"],
        at="long",
        parts=array(record("Part", weight="float")),
        sizes={"type": "map", "values": "int"},
    )
    new_schema = record(
        "Item",
        label=(["null", "string"], {"aliases": ["kind"]}),
        id="double",
        code=["string", "null", "long"],
        at=logical("long", "local-timestamp-millis"),
        parts=array(
            record("Part", weight="double", unit=("string", {"default": "kg"}))
        ),
        sizes={"type": "map", "values": "long"},
        day=(logical("int", "date"), {"default": 3}),
        price=(logical("bytes", "decimal", precision=4, scale=2), {"default": "\x7f"}),
        tags=(array("string"), {"default": ["new"]}),
        notes=({"type": "map", "values": "bytes"}, {"default": {"k": "\xff"}}),
        owner=(record("Owner", name="string"), {"default": {"name": "nobody"}}),
    )
    item = {"id": 7, "kind": "k", "gone": 1, "at": 5, "parts": [{"weight": 0.1}]}
    item["sizes"] = [("s", 1)]
    bodies = [
        write(old_schema, item | {"code": code})
        for code in [(0, None), (1, 5), (2, "five")]
    ]
    old_decoder = partial(decode_avro, schema=json.dumps(old_schema))
    new_decoder = partial(old_decoder, reader=json.dumps(new_schema))

    destination = Destination.at(spark, str(tmp_path))
    for i, decoder in enumerate([old_decoder, new_decoder]):
        write_parquet_file(
            tmp_path / "inbox" / f"{i}.parquet", make_message_rows(bodies, 3 * i)
        )
        ingest(stream_log(spark, str(tmp_path / "inbox")), decoder, destination, drain)
    stored_records = outcomes(
        destination.read().selectExpr("*", "string(null) AS error")
    )
    assert stored_records == outcomes(new_decoder(make_messages_df(spark, bodies * 2)))

    for incompatible_decoder in (old_decoder, decode_raw):
        with pytest.raises(SchemaError):
            ingest(
                stream_log(spark, str(tmp_path / "inbox")),
                incompatible_decoder,
                destination,
                drain,
            )


def test_queue_stays_pending_until_settings_are_valid(spark, tmp_path, drain, caplog):
    queue_names = ["ok", "typo", "peek"]
    rows = [
        make_message_rows([b"m", None], 2 * n, queue)
        for n, queue in enumerate(queue_names)
    ]
    write_parquet_file(tmp_path / "inbox" / "0.parquet", sum(rows, []))
    registry = SchemaRegistry([RegisteredSchema("broken", "s", None, "{")])
    # These are dummy credentials for this test.
    invalid_settings = QueueSettings(
        "typo", decoder="txet", username="made-up-user", password="made-up-word"
    )
    other_settings = [
        QueueSettings("ok", decoder="text"),
        QueueSettings("peek", decoder="text", acknowledge=False),
        QueueSettings("unparsed", decoder="avro", schema_name="broken"),
    ]

    def run_ingest(queue_settings):
        logs = {"log": str(tmp_path / "inbox")}
        output_path = str(tmp_path / "out")
        job = ConfiguredIngest(
            spark, logs, [queue_settings, *other_settings], registry, output_path
        )
        job.start(drain)
        return {row.queue: tuple(row[2:]) for row in job.report().collect()}

    ok_status = ("ok", 2, 1, 1)
    assert run_ingest(invalid_settings) == {
        "ok": ok_status,
        "peek": ok_status,
        "typo": ("invalid", 2, None, None),
    }
    assert run_ingest(replace(invalid_settings, decoder="text")) == dict.fromkeys(
        queue_names, ok_status
    )

    receipts = Receipts(spark, str(tmp_path / "out" / "receipts"))
    assert collect_seqs(
        receipts.waiting(spark.read.parquet(str(tmp_path / "inbox")))
    ) == [4, 5]
    assert "unknown decoder" in caplog.text and "invalid schema" in caplog.text
    assert "made-up" not in caplog.text + repr(invalid_settings)


@pytest.mark.parametrize("failing", ["quarantine", "text", "receipts"])
def test_crash_recovery_with_new_settings_writes_no_duplicates(
    spark, tmp_path, drain, monkeypatch, failing
):
    queue_names = ["ok", "peek", "late"]
    rows = [
        make_message_rows([b"m", None], 2 * n, queue)
        for n, queue in enumerate(queue_names)
    ]
    write_parquet_file(tmp_path / "inbox" / "0.parquet", sum(rows, []))
    logs = {"log": str(tmp_path / "inbox")}
    output_path = str(tmp_path / "out")
    original_commit = Table.commit

    def make_job(queues, decoder):
        settings = [
            QueueSettings(q, decoder=decoder, acknowledge=q != "peek") for q in queues
        ]
        return ConfiguredIngest(spark, logs, settings, SchemaRegistry([]), output_path)

    def failing_commit(table, *args, **kwargs):
        assert not table.path.endswith(failing), "table lost"
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="table lost"
    ):
        patch.setattr(Table, "commit", failing_commit)
        make_job(queue_names[:2], "text").start(drain)
    make_job(queue_names, "raw").start(drain)
    tables = ["records/text", "records/raw", "quarantine"]
    stored_seqs = [
        collect_seqs(Table(spark, f"{output_path}/{name}").read()) for name in tables
    ]
    assert stored_seqs == [[0, 2], [4], [1, 3, 5]]


def test_reads_each_message_once_across_decoders(spark, tmp_path, drain):
    queue_names = ["raw", "text", "own", "absent"]
    rows = [
        make_message_rows([b"m", None], 2 * n, queue)
        for n, queue in enumerate(queue_names)
    ]
    write_parquet_file(tmp_path / "inbox" / "0.parquet", sum(rows, []))
    settings = [QueueSettings(n, decoder=n) for n in queue_names]
    logs = {"log": str(tmp_path / "inbox")}
    decoders = {"own": decode_raw}
    job = ConfiguredIngest(
        spark, logs, settings, SchemaRegistry([]), str(tmp_path), decoders
    )
    assert job.problems["absent"] == ["unknown decoder"]
    assert [count_input_rows(query) for query in job.start(drain)] == [8]
    stored_seqs = {
        name: collect_seqs(table.read()) for name, table in job.records.items()
    }
    assert stored_seqs == {"raw": [0], "text": [2], "own": [4]}


def test_aggregates_batch_once_for_routing_and_receipts(spark, inbox, tmp_path, drain):
    logs = {"log": str(inbox)}
    job = ConfiguredIngest(
        spark, logs, [QueueSettings("q")], SchemaRegistry([]), str(tmp_path)
    )
    (query,) = job.start(drain)
    expected_jobs = [
        "cache",
        "group",
        "write receipts",
        "write quarantine",
        "write records",
    ]
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))
        <= len(expected_jobs)
    )


def test_report_counts_batches_of_duplicate_or_pending_messages(spark, tmp_path, drain):
    batches = [
        make_message_rows([b"m"], 0, "waiting") + make_message_rows([b"m"], 1, None),
        [],
        make_message_rows([b"", None], 2) * 2 + [(None, "q", None, b"m")],
    ]
    logs = {"log": str(tmp_path / "inbox")}
    output_path = str(tmp_path / "out")
    job = ConfiguredIngest(
        spark, logs, [QueueSettings("q")], SchemaRegistry([]), output_path
    )
    for i, rows in enumerate(batches):
        write_parquet_file(tmp_path / "inbox" / f"{i}.parquet", rows)
        job.start(drain)
    assert {row.queue: tuple(row[2:]) for row in job.report().collect()} == {
        "q": ("ok", 5, 3, 2),
        **dict.fromkeys(["waiting", None], ("unconfigured", 1, None, None)),
    }
    receipts = Receipts(spark, f"{output_path}/receipts")
    assert collect_seqs(receipts.waiting(spark.read.parquet(logs["log"]))) == [0, 1]
    assert receipts.table.read().count() == 1 and receipts.table.unused_folders() == []


def test_batch_is_not_acknowledged_when_decoder_fails(spark, inbox, tmp_path, drain):
    def run_ingest(decoder):
        settings = [QueueSettings("q", decoder="own")]
        logs = {"log": str(inbox)}
        registry = SchemaRegistry([])
        decoders = {"own": decoder}
        job = ConfiguredIngest(spark, logs, settings, registry, str(tmp_path), decoders)
        job.start(drain)
        return collect_seqs(job.outcomes())

    receipts = Receipts(spark, str(tmp_path / "receipts"))
    log_df = spark.read.parquet(str(inbox))
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_ingest(lambda _: 1 / 0)
    assert collect_seqs(receipts.waiting(log_df)) == [0, 1, 2]
    assert run_ingest(decode_raw) == [0, 1, 2]
    assert collect_seqs(receipts.waiting(log_df)) == []


@pytest.mark.parametrize("many_receipts", [False, True])
def test_backlog_is_read_and_filtered_once(spark, tmp_path, drain, many_receipts):
    rows = make_message_rows([b"m", None], 0, "early") + make_message_rows(
        [b"", None], 2, "late"
    )
    write_parquet_file(tmp_path / "inbox" / "0.parquet", rows)
    logs = {"log": str(tmp_path / "inbox")}
    plan_leaf_counts = []

    def decode(messages_df):
        plan_leaf_counts.append(
            messages_df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        )
        return decode_raw(messages_df)

    def make_job(*queues):
        settings = [QueueSettings(q, decoder="own") for q in queues]
        registry = SchemaRegistry([])
        return ConfiguredIngest(
            spark, logs, settings, registry, str(tmp_path), {"own": decode}
        )

    make_job("early").start(drain)
    resumed_job = make_job("early", "late")
    with overriding(spark, {MAX_BROADCAST_BYTES: -1} if many_receipts else {}):
        assert [count_input_rows(query) for query in resumed_job.start(drain)] == [4]
    assert plan_leaf_counts == [1, 2 if many_receipts else 1]
    assert collect_seqs(resumed_job.outcomes()) == [0, 1, 2, 3]
    assert collect_seqs(resumed_job.outcomes(since_start=True)) == [2, 3]
    resumed_job.start(drain)
    assert collect_seqs(resumed_job.outcomes(since_start=True)) == []


@pytest.mark.parametrize("in_blocks", [False, True])
def test_log_is_streamed_exactly_once_across_compactions(
    spark, inbox, tmp_path, drain, in_blocks
):
    log = Table(spark, str(tmp_path / "log"))
    stream_df = stream_log(spark, str(inbox))

    def run_consumer(name):
        destination = Destination.at(spark, str(tmp_path / name))
        run = Run(str(tmp_path / name / "progress"), drain=True)
        ingest(stream_log(spark, log.path), decode_text, destination, run)
        compact_log(destination.records)
        return collect_seqs(destination.read_all())

    for n in range(1, 5):
        write_parquet_file(
            inbox / f"{n}.parquet", make_message_rows([b"b"], first_seq=2 + n)
        )
        (
            land_in_blocks(stream_df, log, drain)
            if in_blocks
            else land(stream_df, log.path, drain)
        )
        if n == 1:
            assert run_consumer("follower") == [0, 1, 2, 3]
        elif n < 4:
            compact_log(log)
            assert log.clean_up() == [] and len(log.read().inputFiles()) == 1
    all_seqs = list(range(7))
    assert (
        run_consumer("follower")
        == run_consumer("new")
        == collect_seqs(read_log(spark, log.path))
        == all_seqs
    )


def test_receipts_remain_valid_after_log_compaction(spark, tmp_path, drain):
    rows = make_message_rows([b"a"], 0, "a") + make_message_rows([b"b"], 1, "b")
    write_parquet_file(tmp_path / "in" / "0.parquet", rows)
    log = Table(spark, str(tmp_path / "log"))
    land(
        stream_log(spark, str(tmp_path / "in")),
        log.path,
        Run(str(tmp_path / "at"), drain=True),
    )
    for queues in ("a", "ab"):
        settings = [QueueSettings(name) for name in queues]
        logs = {"log": log.path}
        job = ConfiguredIngest(spark, logs, settings, SchemaRegistry([]), str(tmp_path))
        job.start(drain)
        compact_log(log)
        log.clean_up()
    assert collect_seqs(job.outcomes()) == [0, 1]
