import hmac
from collections import Counter
from decimal import Decimal

from quayside.plans import ingest
from quayside.plans.catalog import TABLE_SCHEMAS
from tests.support.brute_force import (
    ACTIVITY,
    DAY,
    ORDERS,
    DEFAULT_LOG_DECODERS,
    SENSORS,
    TEXTS,
    TICKETS,
    group_rows,
    pick,
)
from tests.support.rows import (
    assert_same_rows,
    physical_plan,
    to_python_rows,
    write_parquet_file,
)

MARCH_8 = 19_790 * DAY


def test_text_queue(spark, truth):
    expected = [
        pick(m, "seq queue received_at") | {"value": m["record"]}
        for m in truth.decoded(TEXTS)
        if not m["error"]
    ]
    assert_same_rows(ingest.ingest_text_queue(spark, truth.folder), expected)


def test_avro_queue(spark, truth):
    expected = [
        pick(order, "seq queue order_id revision op changed_at user_id due_on gift")
        | pick(order["ship_to"], "city postcode")
        | {
            "total": Decimal(order["total"]).scaleb(-2),
            "voucher_number": (
                order["voucher"] if isinstance(order["voucher"], int) else None
            ),
            "voucher_text": (
                order["voucher"] if isinstance(order["voucher"], str) else None
            ),
            "n_lines": len(order["lines"]),
            "n_attrs": len(order["attrs"]),
        }
        for order in truth.records(ORDERS)
    ]
    assert_same_rows(ingest.ingest_avro_queue(spark, truth.folder), expected)


def test_framed_queue(spark, truth):
    expected = [
        pick(reading, "seq queue device_id taken_at wall_clock counter charge")
        | {
            "serial_hex": reading["serial"].hex().upper(),
            "n_samples": len(reading["samples"]),
            "extra_hex": reading["extra"].hex().upper(),
        }
        for reading in truth.records(SENSORS)
    ]
    assert_same_rows(
        ingest.ingest_framed_queue(spark, truth.folder), expected, tolerance=0
    )


def test_versioned_queue(spark, truth):
    expected = [
        pick(m, "seq queue magic") | m["record"] for m in truth.records(ACTIVITY)
    ]
    assert_same_rows(
        ingest.ingest_versioned_queue(spark, truth.folder), expected, tolerance=0
    )


def test_custom_queue(spark, truth):
    expected = [pick(m, "seq queue") | m["record"] for m in truth.records(TICKETS)]
    assert_same_rows(ingest.ingest_custom_queue(spark, truth.folder), expected)


def status(truth, queue):
    decoder = truth.setting(queue, "decoder")
    schema = truth.setting(queue, "schema_name")
    if decoder is None:
        return "unconfigured"
    # Draft schemas are invalid for the versioned decoder: none can read all the other drafts.
    has_valid_schema = schema in truth.schemas() and (decoder, schema[:5]) != (
        "versioned",
        "draft",
    )
    checks = [
        truth.setting(queue, "hostname"),
        1 <= truth.setting(queue, "port") <= 65_535,
        min(truth.limits(queue)) >= 1,
        decoder in ("raw", "text", "custom")
        or (decoder in ("avro", "framed", "versioned") and has_valid_schema),
    ]
    return "ok" if all(checks) else "invalid"


def test_configured_queues(spark, truth):
    expected = []
    for log in DEFAULT_LOG_DECODERS:
        for queue, messages in group_rows(truth[log], "queue"):
            row = {"log_name": log, "queue": queue, "status": status(truth, queue)}
            row |= {"n_messages": len(messages), "n_accepted": None, "n_rejected": None}
            if row["status"] == "ok":
                decoder = truth.setting(queue, "decoder"), truth.setting(
                    queue, "schema_name"
                )
                n_rejected = sum(
                    bool(truth.decode(m, *decoder)["error"]) for m in messages
                )
                row |= {
                    "n_accepted": len(messages) - n_rejected,
                    "n_rejected": n_rejected,
                }
            expected.append(row)
    assert_same_rows(ingest.ingest_configured_queues(spark, truth.folder), expected)


def test_after_settings_fix(spark, truth):
    expected, decoders = [], {}
    for log in sorted(DEFAULT_LOG_DECODERS):
        for queue, messages in group_rows(truth[log], "queue"):
            was_valid = status(truth, queue) == "ok"
            configured = truth.setting(queue, "decoder"), truth.setting(
                queue, "schema_name"
            )
            decoder = decoders.setdefault(
                queue, configured if was_valid else DEFAULT_LOG_DECODERS[log]
            )
            expected += [
                pick(truth.decode(m, *decoder), "seq queue error")
                | {
                    "log_name": log,
                    "run_no": 1 if was_valid and m["received_at"] < MARCH_8 else 2,
                }
                for m in messages
            ]
    assert_same_rows(ingest.ingest_after_settings_fix(spark, truth.folder), expected)


def test_run_assignment_handles_duplicates_and_nulls_without_join(spark, tmp_path):
    before_cutoff, at_cutoff = MARCH_8 - 1, MARCH_8
    tables = {
        "queue_configs": [
            {"queue": "ok", "hostname": "localhost", "port": 1, "decoder": "text"}
        ],
        TEXTS: [
            *[(1, "ok", before_cutoff, b"twice")] * 2,
            *[
                (2, "ok", received_at, None)
                for received_at in (before_cutoff, at_cutoff)
            ],
            *[(3, "fixed", before_cutoff, b"")] * 2,
            (None, "ok", before_cutoff, b"no seq"),
            (4, "ok", None, b"no time"),
        ],
    }
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(tmp_path / f"{name}.parquet", tables.get(name, []), schema)
    result = ingest.ingest_after_settings_fix(spark, str(tmp_path))
    assert Counter(row[1:] for row in result.collect()) == {
        (1, "ok", 1, None): 4,
        (2, "ok", 1, "null_body"): 2,
        (3, "fixed", 2, None): 2,
        (None, "ok", 2, None): 1,
        (4, "ok", 2, None): 1,
    }
    assert "Join" not in physical_plan(result)


def test_named_decoders(spark, truth):
    def build_expected_row(message):
        row = pick(None, "ticket_id subject level message n_lines") | pick(
            message, "seq queue"
        )
        if message["queue"].startswith("ticket."):
            ticket = truth.decode(message, "custom")
            row |= pick(ticket["record"], "ticket_id subject")
            return row | {"decoder": "ticket", "error": ticket["error"]}
        text = truth.decode(message, "text")["record"]
        row["decoder"] = (
            "note" if message["queue"] in ("text.desk", "text.print") else "entry"
        )
        if text is None:
            return row | {"error": "null_body"}
        if row["decoder"] == "note":
            return row | {"error": None, "n_lines": text.count("\n") + 1}
        if len(fields := text.split("|", 3)) < 4:
            return row | {"error": "malformed"}
        return row | {"error": None, "level": fields[0], "message": fields[3]}

    expected = [
        build_expected_row(m) | {"log_name": log}
        for log in (TEXTS, TICKETS)
        for m in truth[log]
    ]
    assert_same_rows(ingest.ingest_named_decoders(spark, truth.folder), expected)


def test_decoder_factory(spark, truth):
    def tokenize_user_id(ticket):
        user_id = pick(ticket, "user_id")["user_id"]
        digest = hmac.digest(ingest.TOKEN_KEY, str(user_id).encode(), "sha256")
        return {"user_token": None if user_id is None else digest.hex()}

    expected = [
        pick(m, "seq queue error")
        | pick(m["record"], "ticket_id")
        | tokenize_user_id(m["record"])
        for m in truth.decoded(TICKETS)
    ]
    assert_same_rows(ingest.ingest_with_decoder_factory(spark, truth.folder), expected)


def test_ingest_from_stored_blocks(spark, truth):
    rows = to_python_rows(ingest.ingest_from_stored_blocks(spark, truth.folder))
    block_sizes = Counter((row.pop("block_id"), row.pop("batch_no")) for row in rows)
    assert len(block_sizes) == len(
        {block_id for block_id, _ in block_sizes if block_id}
    )
    assert (
        max(block_sizes.values()) <= 12_500
        and len({batch_no for _, batch_no in block_sizes}) > 1
    )
    expected = [
        pick(m, "seq queue error") | pick(m["record"], "event_id event_type value")
        for m in truth.decoded(ACTIVITY)
    ]
    assert_same_rows(rows, expected)


def test_avro_archive(spark, truth):
    fields_by_log = {
        ACTIVITY: ("event_id", "ts", None),
        ORDERS: ("order_id", "changed_at", "lines"),
        SENSORS: ("device_id", "taken_at", "samples"),
    }
    expected = [
        pick(r, "log_name seq queue")
        | {
            "received_day": r["received_at"] // DAY,
            "record_id": r[id_field],
            "record_at": r[time_field],
        }
        | {
            "n_items": items_field and len(r[items_field]),
            "event_type": r.get("event_type"),
        }
        | {"total": Decimal(r["total"]).scaleb(-2) if log == ORDERS else None}
        for log, (id_field, time_field, items_field) in fields_by_log.items()
        for r in truth.records(log)
    ]
    assert_same_rows(ingest.archive_avro_files(spark, truth.folder), expected)


def test_bounded_intake(spark, truth):
    rows = to_python_rows(ingest.bounded_intake(spark, truth.folder))
    block_sizes = Counter(row.pop("block_id") for row in rows)
    assert None not in block_sizes and max(block_sizes.values()) <= 12_500
    expected = [
        pick(m, "seq queue")
        | {"n_bytes": None if m["body"] is None else len(m["body"])}
        for m in truth[ACTIVITY]
    ]
    assert_same_rows(rows, expected)


def test_ingest_with_restart(spark, truth):
    expected = [
        pick(m, "seq queue error")
        | pick(m["record"], "order_id revision")
        | {"outcome": "rejected" if m["error"] else "stored"}
        for m in truth.decoded(ORDERS)
    ]
    assert_same_rows(ingest.ingest_with_restart(spark, truth.folder), expected)


def test_reader_upgrade(spark, truth):
    expected = []
    for message in truth.decoded(ACTIVITY):
        run_no = 1 if message["received_at"] < MARCH_8 else 2
        if run_no == 1:
            writers = ["activity_v1", "activity_v2"]
            message = truth.decode(message, "versioned", "activity_v2", writers=writers)
        if not message["error"]:
            row = (
                {"origin": "na", "order_id": None, "run_no": run_no}
                | message
                | message["record"]
            )
            expected.append(
                pick(row, "seq run_no event_id event_type value props origin order_id")
            )
    assert_same_rows(
        ingest.upgrade_reader_schema(spark, truth.folder), expected, tolerance=0
    )
