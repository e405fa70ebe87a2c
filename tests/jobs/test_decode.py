import math
import re
from decimal import Decimal

from quayside.plans import decode
from tests.support.brute_force import (
    ACTIVITY,
    DAY,
    ORDERS,
    SENSORS,
    TEXTS,
    TRACES,
    finite,
    group_rows,
    pick,
)
from tests.support.rows import assert_same_rows


def flatten_spans(root):
    rows, stack = [], [(root, None, 1)]
    while stack:
        span, parent_no, depth = stack.pop()
        stack += [(child, len(rows), depth + 1) for child in reversed(span["children"])]
        node = {"node_no": len(rows), "parent_no": parent_no, "depth": depth}
        node["n_children"] = len(span["children"])
        rows.append(node | pick(span, "span_id name micros"))
    return rows


def test_event_type_totals(spark, truth):
    expected = [
        {
            "event_type": event_type,
            "n_events": len(events),
            "n_with_props": sum(event["props"] is not None for event in events),
            "total_value": math.fsum(finite(event["value"] for event in events)),
        }
        for event_type, events in group_rows(truth.records(ACTIVITY), "event_type")
    ]
    assert_same_rows(decode.event_type_totals(spark, truth.folder), expected)


def test_pinned_version(spark, truth):
    decoded = [
        truth.decode(m, "framed", "activity_v2", magic=0x32) for m in truth[ACTIVITY]
    ]
    fields = "event_id ts user_id event_type value props"
    expected = [pick(m, "seq magic error") | pick(m["record"], fields) for m in decoded]
    assert_same_rows(
        decode.decode_pinned_version(spark, truth.folder), expected, tolerance=0
    )


def test_narrow_reader(spark, truth):
    options = {"writers": truth.of_subject("activity"), "ranges": False}
    decoded = [
        truth.decode(m, "versioned", "draft_slim", **options) for m in truth[ACTIVITY]
    ]
    expected = [pick(m, "seq") | m["record"] for m in decoded if not m["error"]]
    assert len(expected) > len(truth.records(ACTIVITY))
    assert_same_rows(
        decode.decode_narrow_reader(spark, truth.folder), expected, tolerance=0
    )


def test_order_lines(spark, truth):
    expected = [
        pick(order, "seq order_id revision")
        | line
        | {"line_no": line_no, "unit_price": Decimal(line["unit_price"]).scaleb(-2)}
        for order in truth.records(ORDERS)
        for line_no, line in enumerate(order["lines"], start=1)
    ]
    assert_same_rows(decode.decode_order_lines(spark, truth.folder), expected)


def test_order_attributes(spark, truth):
    expected = [
        pick(order, "seq order_id") | {"attr_key": key, "attr_value": value}
        for order in truth.records(ORDERS)
        for key, value in order["attrs"].items()
    ]
    assert_same_rows(decode.decode_order_attributes(spark, truth.folder), expected)


def test_recursive_spans(spark, truth):
    expected = [
        pick(t, "seq") | span
        for t in truth.records(TRACES)
        for span in flatten_spans(t)
    ]
    assert_same_rows(decode.decode_recursive_spans(spark, truth.folder), expected)


def test_depth_limit(spark, truth):
    expected = []
    for message in truth.decoded(TRACES):
        spans = flatten_spans(message["record"]) if message["record"] else []
        n_levels = max((span["depth"] for span in spans), default=0)
        error = "malformed" if n_levels > 5 else message["error"]
        root = message["record"]
        values = (
            [None] * 4
            if error
            else [root["span_id"], root["name"], len(spans), n_levels]
        )
        summary = dict(
            zip(["root_span_id", "root_name", "n_spans", "n_levels"], values)
        )
        expected.append({"seq": message["seq"], "error": error} | summary)
    assert_same_rows(decode.decode_with_depth_limit(spark, truth.folder), expected)


def test_delimited_text(spark, truth):
    expected = []
    for message in truth.decoded(TEXTS):
        level, component, millis, text = [
            *(message["record"] or "").split("|", 3),
            *[None] * 3,
        ][:4]
        has_valid_format = (
            level in ("DEBUG", "INFO", "WARN", "ERROR") and text is not None
        )
        if has_valid_format and re.fullmatch("[0-9]{1,9}", millis):
            values = [None, level, component, int(millis), text]
        else:
            values = [message["error"] or "malformed", *[None] * 4]
        columns = ["error", "level", "component", "millis", "message"]
        expected.append(pick(message, "seq") | dict(zip(columns, values)))
    assert_same_rows(decode.decode_custom_delimited(spark, truth.folder), expected)


def test_sensor_rollup(spark, truth):
    deduplicated = {
        reading["body"]: reading for reading in truth.records(SENSORS)
    }.values()
    by_device_day = group_rows(
        deduplicated, lambda r: (r["device_id"], r["taken_at"] // DAY)
    )
    expected = []
    for (device_id, day), readings in by_device_day:
        samples = [sample for reading in readings for sample in reading["samples"]]
        finite_samples = finite(samples)
        expected.append(
            {
                "device_id": device_id,
                "taken_day": day,
                "n_readings": len(readings),
                "n_samples": len(finite_samples),
                "n_non_finite": len(samples) - len(finite_samples),
                "min_sample": min(finite_samples, default=None),
                "max_sample": max(finite_samples, default=None),
                "mean_sample": (
                    math.fsum(finite_samples) / len(finite_samples)
                    if finite_samples
                    else None
                ),
            }
        )
    assert_same_rows(decode.sensor_sample_rollup(spark, truth.folder), expected)
