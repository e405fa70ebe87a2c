"""Generate small versions of all tables with edge cases. All names, hosts and messages are fake.

The data is skewed: one queue, channel, user, order and log file each account for about a third
of their table. Timestamps are coarse to produce ties and exact boundary values, and rows are
distributed across files in random order.
"""

import gzip
import hashlib
import json
import math
import random
from collections import Counter

from quayside.plans.catalog import TABLE_SCHEMAS
from tests.support.rows import write_parquet_file
from tests.support.slow_avro import array, logical, record, write

MINUTE = 60_000_000
HOUR = 3_600_000_000
DAY = 86_400_000_000
MARCH_7 = 19_789 * DAY

TIMESTAMP_TYPE = logical("long", "timestamp-micros")
OPTIONAL_TEXT = (["null", "string"], {"default": None})
EVENT_TYPE = ("string", {"aliases": ["kind"]})
V3_FIELDS = {
    "event_id": "long",
    "ts": TIMESTAMP_TYPE,
    "event_type": EVENT_TYPE,
    "user_id": "long",
    "value": "double",
    "origin": ("string", {"default": "na"}),
    "order_id": (["null", "long"], {"default": None}),
    "props": OPTIONAL_TEXT,
}
ACTIVITY_V1 = record(
    "Activity",
    event_id="long",
    ts=TIMESTAMP_TYPE,
    user_id="int",
    kind="string",
    value="float",
    debug="boolean",
)
V2_FIELD_NAMES = ("event_id", "ts", "user_id", "event_type", "value", "props")
ACTIVITY_V2 = record("Activity", **{name: V3_FIELDS[name] for name in V2_FIELD_NAMES})
ACTIVITY_V3 = record("Activity", **V3_FIELDS)
ACTIVITY_CANARY = record("Activity", **V3_FIELDS, zone=("string", {"default": ""}))
ACTIVITY_NARROW = record(
    "Activity", **V3_FIELDS | {"user_id": "int", "value": "float", "origin": "string"}
)
ACTIVITY_SLIM = record(
    "Activity",
    amount=("double", {"aliases": ["value"]}),
    actor_id=("long", {"aliases": ["user_id"]}),
    tier=("string", {"default": "basic"}),
)
PRICE_TYPE = logical("bytes", "decimal", precision=10, scale=2)
ORDER_SCHEMA = record(
    "Order",
    order_id="long",
    revision="int",
    op={"type": "enum", "name": "Op", "symbols": ["CREATE", "UPDATE", "DELETE"]},
    changed_at=TIMESTAMP_TYPE,
    user_id="long",
    total=logical("bytes", "decimal", precision=12, scale=2),
    due_on=["null", logical("int", "date")],
    gift="boolean",
    ship_to=["null", record("Address", city="string", postcode=["null", "string"])],
    voucher=["null", "long", "string"],
    lines=array(record("Line", sku="string", quantity="int", unit_price=PRICE_TYPE)),
    attrs={"type": "map", "values": ["null", "string"]},
)
READING_SCHEMA = record(
    "Reading",
    device_id="long",
    taken_at=TIMESTAMP_TYPE,
    wall_clock=logical("long", "local-timestamp-micros"),
    serial={"type": "fixed", "name": "Serial", "size": 6},
    counter=["int", "long"],
    charge=["float", "double"],
    samples=array("float"),
    extra="bytes",
)
SPAN_SCHEMA = record(
    "Span", span_id="long", name="string", micros="long", children=array("Span")
)

SCHEMAS = [
    ("activity_v1", "activity", 0x00, ACTIVITY_V1),
    ("activity_v2", "activity", 0x32, ACTIVITY_V2),
    ("activity_v3", "activity", 0x83, ACTIVITY_V3),
    ("draft_canary", "draft", 0x84, ACTIVITY_CANARY),
    ("draft_narrow", "draft", 0x85, ACTIVITY_NARROW),
    ("draft_slim", "draft", 0x89, ACTIVITY_SLIM),
    ("order_v1", "order", None, ORDER_SCHEMA),
    ("reading_v1", "reading", None, READING_SCHEMA),
    ("span_v1", "span", None, SPAN_SCHEMA),
]

VERSIONED_CONFIG = {"decoder": "versioned", "schema_name": "activity_v3"}
CONFIGS = {
    "a.hot": VERSIONED_CONFIG
    | {"max_elements_per_store": 7, "store_time_interval": 3_600_000},
    "a.slow": VERSIONED_CONFIG
    | {"store_time_interval": 2**62, "alternative_host": None},
    "A.peek": VERSIONED_CONFIG
    | {"max_elements_per_store": 2, "acknowledge_receipt": False},
    "a.zero": VERSIONED_CONFIG
    | {"max_elements_per_store": 0, "store_time_interval": -1},
    "a.draft": VERSIONED_CONFIG | {"schema_name": "draft_narrow"},
    "o.hot": {"decoder": "avro", "schema_name": "order_v1"},
    "o.lost": {"decoder": "avro", "schema_name": "order_v0"},
    "O.hot": {"decoder": "versioned", "schema_name": "order_v1"},
    "s.zero": {"decoder": "framed", "schema_name": "reading_v1"},
    "s.two": {"decoder": "framed", "schema_name": "reading_v1", "magic_byte": 0x32},
    "s.wide": {"decoder": "avro", "schema_name": "reading_v1", "magic_byte": 256},
    "tr.all": {"decoder": "avro", "schema_name": "span_v1"},
    "tr.port": {"decoder": "avro", "schema_name": "span_v1", "port": 65_536},
    "t.utf8": {"decoder": "text", "charset": "utf-16le"},
    "t.latin": {"decoder": "text", "charset": "ISO-8859-1", "hostname": ""},
    "t.wide": {"decoder": "raw", "charset": "UTF-16LE"},
    "k.json": {"decoder": "custom"},
    "k.caps": {"decoder": "Custom"},
}

# Synthetic text payloads, many of them deliberately malformed.
TEXTS = [
    b"INFO|db|007|slow | slow\tquery\r\nagain",
    b"WARN||1|",
    b"info|db|1|lower case",
    b"ERROR|db|1234567890|ten digits",
    b"DEBUG|db|-1|negative",
    "INFO|db|٣|other digits".encode(),
    "\ufeffINFO|db|1|mark".encode(),
    "INFO|d\nb|2|café cafe\u0301 \U0001f600\u00a0\ufffd\0".encode(),
    "ERROR|ui|3|café".encode("latin-1"),
    "INFO|ui|4|\ufeff\U0001f600 wide".encode("utf-16-le"),
    b"a\0\0\xd8b\0\0\xdc\0\xd8c",
    b"cut \xe2\x82 \xed\xa0\x80 \xf0\x9f\x98",
    b"long " * 3_000 + b"end",
    b" | ",
]

# Synthetic ticket payloads, valid ones first.
TICKETS = [
    b'{"ticket_id": 1, "user_id": 2, "subject": "a\\u00e9\\n", "urgent": true, "tags": ["x", "x"]}',
    b' {"tags": [], "ticket_id": -9223372036854775808, "user_id": null, "new": {"a": 1.5}}\n',
    b'{"ticket_id": "1", "ticket_id": 3, "Subject": 7, "subject": "\\ud800 \\ud83d\\ude00"}',
    b'{"ticket\\u005fid": -0, "": 1e999, "\\udc00": false}',
    b'{"ticket_id": 9223372036854775808}',
    b'{"ticket_id": 1.0}',
    b'{"ticket_id": true}',
    b'{"ticket_id": 4, "urgent": 1}',
    b'{"ticket_id": 4, "subject": 5}',
    b'{"ticket_id": 4, "tags": "abc"}',
    b'{"ticket_id": 4, "tags": {"a": 1}}',
    b'{"ticket_id": 4, "tags": ["a", null]}',
    b'{"ticket_id": null}',
    b"{}",
    b'{"ticket_id": 4, "x": NaN}',
    b'{"ticket_id": 4} {}',
    b"{'ticket_id': 4}",
    b'{"ticket_id": 4,}',
    b'{"ticket_id": 04}',
    b'\xef\xbb\xbf{"ticket_id": 4}',
    b'{"ticket_id": 4, "subject": "\xff"}',
    b'{"ticket_id": 4, "subject": "a\nb"}',
    b'[{"ticket_id": 4}]',
]

LOG_MESSAGES = [
    "consuming from a.hot",
    "consuming from A.peek ",
    "consuming from ",
    "block stored for a.hot",
    "block stored for a\nb",
    "nothing waiting in x",
    "unknown first byte -125",
    "unknown first byte 1x",
    "store failed",
    "store failed\n",
    "connection lost",
    "Connection lost",
    "channel closed",
    " channel closed",
    "",
]
OTHER_LINES = [
    None,
    "",
    " at made.up(line 1)",
    "2024-02-30 10:00:00.000 INFO no such day",
    "2024-03-07 24:00:00.000 INFO no such hour",
    "2024-03-07 10:00:60.000 INFO no such second",
    "2024-03-07 10:00:00.000 INFO",
    "2024-03-07 10:00:00.000  INFO two spaces",
    "2024-03-07 10:00:00.000 TRACE no such level",
]


def write_synthetic_tables(folder, seed=7):
    rng = random.Random(seed)
    for name, rows in _tables(rng).items():
        rng.shuffle(rows)
        n_files = 3 if name.endswith("_messages") else 1
        for index in range(n_files):
            path = folder / f"{name}.parquet" / f"part-{index}.parquet"
            write_parquet_file(path, rows[index::n_files], TABLE_SCHEMAS[name])
    return folder


def _tables(rng):
    def skewed_choice(values):
        return values[0] if rng.random() < 0.3 else rng.choice(values)

    def random_timestamp():
        return MARCH_7 + rng.randrange(4) * DAY + rng.randrange(-8, 8) * 15 * MINUTE

    def maybe_null(value):
        return (1, value) if rng.random() < 0.7 else (0, None)

    def maybe_corrupt(body):
        corrupted = [
            None,
            b"",
            body[: len(body) // 2],
            body + b"\0\n",
            b"\xff" * 12,
            b"\x02" + body,
        ]
        return rng.choice(corrupted) if rng.random() < 0.2 else body

    def make_log(n_messages, queues, make_body):
        rows, seq = [], -50
        for ts in sorted(random_timestamp() for _ in range(n_messages)):
            seq += rng.choice([1, 1, 2, 1_000]) + (10**15 if rng.random() < 0.01 else 0)
            ts -= rng.choice([0] * 8 + [1, 5 * HOUR])
            if not rows:
                body = make_body(ts)
            else:
                body = (
                    skewed_choice(rows)["body"]
                    if rng.random() < 0.35
                    else maybe_corrupt(make_body(ts))
                )
            rows.append(
                {
                    "seq": seq,
                    "queue": skewed_choice(queues),
                    "received_at": ts,
                    "body": body,
                }
            )
        return rows

    def make_activity(received_at, **overrides):
        event_type = rng.choice(
            ["purchase", "purchase", "Purchase", "view ", "", b"caf\xe9"]
        )
        event_times = [
            received_at,
            received_at - 1,
            received_at - 30 * MINUTE,
            received_at + MINUTE,
            received_at - 2 * DAY,
            0,
            received_at * 1000,
        ]
        fields = {
            "event_id": rng.randrange(150),
            "ts": rng.choice(event_times),
            "user_id": skewed_choice([-7, *range(400)]),
            "value": rng.choice([0.1, -2.5, 40.0, 7.25, math.nan, -math.inf]),
            "order_id": maybe_null(skewed_choice(range(12))),
            "props": maybe_null(rng.choice(["", "{}", "x" * 200])),
            "event_type": event_type,
            "kind": event_type,
            "debug": 2,
            "origin": "app",
            "zone": "z",
        }
        _, _, magic, schema = (
            SCHEMAS[2] if overrides else rng.choice(SCHEMAS[:3] * 3 + SCHEMAS[3:4])
        )
        return bytes([magic]) + write(schema, fields | overrides)

    def make_order(ts, **overrides):
        line = {
            "sku": "s",
            "quantity": rng.randrange(-1, 3),
            "unit_price": rng.choice([0, -129]),
        }
        fields = {
            "order_id": skewed_choice(range(12)),
            "revision": rng.randrange(3),
            "op": rng.choice(["CREATE", "UPDATE", "DELETE"]),
            "changed_at": rng.choice([MARCH_7, MARCH_7 + 1, -62_135_596_800_000_000]),
            "user_id": -(2**63),
            "total": rng.choice(
                [1, 10**12 - 1, -5, b"\0" * 20 + b"\1"] * 3 + [10**12, b""]
            ),
            "due_on": maybe_null(rng.choice([0, -719_162, 19_800] * 3 + [2_932_897])),
            "gift": rng.randrange(3),
            "ship_to": maybe_null({"city": " Nowhere", "postcode": maybe_null("")}),
            "voucher": rng.choice([(0, None), (1, 0), (2, "")]),
            "lines": [line] * rng.choice([0, 1, 2, 3, 150]),
            "attrs": [
                (rng.choice(["", "a", "A"]), maybe_null("v"))
                for _ in range(rng.randrange(4))
            ],
        }
        return write(
            ORDER_SCHEMA, fields | overrides, block_size=rng.choice([None, None, 2])
        )

    def make_reading(ts):
        fields = {
            "device_id": skewed_choice(range(8)),
            "taken_at": rng.choice([ts // DAY * DAY, ts // DAY * DAY - 1, -1]),
            "wall_clock": ts,
            "serial": b"\0\1\2\xfd\xfe\xff",
            "counter": rng.choice([(0, -(2**31)), (1, 2**62 + 1)]),
            "charge": (rng.randrange(2), rng.choice([0.1, math.nan])),
            "samples": rng.choices(
                [0.1, -3.0, math.nan, math.inf], k=rng.choice([0, 1, 3, 200])
            ),
            "extra": rng.choice([b"", b"\xff"]),
        }
        return rng.choice([b"\0", b"2"]) + write(
            READING_SCHEMA, fields, rng.choice([None, 50])
        )

    def make_span(depth):
        leaves = [make_span(1) for _ in range(rng.randrange(3))] if depth > 1 else []
        children = leaves[:1] + [make_span(depth - 1)] + leaves[1:] if depth > 1 else []
        return dict(
            span_id=rng.randrange(5), name=f"n{depth}", micros=-1, children=children
        )

    def make_trace(_):
        return write(
            SPAN_SCHEMA, make_span(rng.choice([1, 2, 5, 6, 120])), rng.choice([None, 1])
        )

    def make_ticket(_):
        compressed = gzip.compress(
            body := skewed_choice(TICKETS[:4] * 4 + TICKETS), mtime=0
        )
        return rng.choice([body, body, body, compressed, compressed[:-5] + b"wrong"])

    activity_queues = [
        "a.hot",
        "a.slow",
        "A.peek",
        "a.zero",
        "a.draft",
        "a.unknown",
        "",
    ]
    queue_by_channel = activity_queues[:1] + [
        skewed_choice(activity_queues) for _ in range(39)
    ]
    deliveries = make_log(900, activity_queues, make_activity)
    delivery_tags = Counter()
    orders = make_log(200, ["o.hot", "O.hot", "o.lost", "t.utf8"], make_order)
    # A purchase and its order with timestamps near the Unix epoch, simulating unset receiver clocks.
    purchase = make_activity(-1, event_type="purchase", order_id=(1, 3), ts=-5)
    order_created = make_order(0, order_id=3, op="CREATE", total=1, due_on=(0, None))
    deliveries[5] |= {"received_at": -1, "body": purchase}
    orders[5] |= {"received_at": 0, "body": order_created}
    for row in deliveries:
        channel = skewed_choice(range(25))
        delivery_tags[channel] += rng.choice([1] * 9 + [4])
        row |= {"channel_id": channel, "delivery_tag": delivery_tags[channel]}
        row["redelivered"] = rng.random() < 0.4
        row["queue"] = (
            row["queue"] if rng.random() < 0.05 else queue_by_channel[channel]
        )

    ack_delays = [-1, 0, 900, HOUR, DAY]
    acks = [
        (
            row["channel_id"],
            row["delivery_tag"],
            row["received_at"] + rng.choice(ack_delays),
        )
        for row in rng.sample(deliveries, 200)
        if row["channel_id"] % 7 != 3
    ]
    acks += acks[:30] + [(1, 0, MARCH_7), (2, -5, MARCH_7), (4, 10**12, MARCH_7)]
    acks += [(99, 3, 0), (98, 0, 0)]

    channels = []
    for row_id in set(range(40)) - {5}:
        opened_at = MARCH_7 + row_id * MINUTE if row_id >= 20 else random_timestamp()
        closed_at = opened_at + rng.choice([-1, 0, MINUTE, 15 * MINUTE, HOUR])
        channels.append(
            (
                row_id,
                queue_by_channel[row_id],
                (
                    row_id - 1
                    if row_id > 20
                    else rng.choice([None, row_id, 5, *range(25)])
                ),
                rng.choice(
                    [None, "ONE.invalid", "two.INVALID", "one.invalid ", "one.İnvalid"]
                ),
                opened_at,
                None if row_id % 13 == 6 else closed_at,
                rng.choice(
                    [None, "stop", "store_failed", "connection_lost", "Connection_lost"]
                ),
            )
        )

    publishes = []
    for row_id, row in enumerate(rng.choices(orders, k=180)):
        digest = hashlib.md5(row["body"] or b"").hexdigest()
        digest = rng.choice([digest, digest, digest.upper(), None, f"{row_id:032x}"])
        publishes.append((row_id, row["queue"], None, random_timestamp(), digest))

    lines, line_no = [], Counter()
    for _ in range(500):
        log_id = skewed_choice(range(8))
        line_no[log_id] += rng.choice([1, 1, 3])
        timestamp = rng.choice(["2024-03-07 23:59:59.999", "2024-02-29 00:00:00.000"])
        entry = (
            f"{timestamp} {rng.choice(['INFO', 'ERROR'])} {rng.choice(LOG_MESSAGES)}"
        )
        line = rng.choice(
            [entry, entry, "\tat made.up(line 2)", rng.choice(OTHER_LINES)]
        )
        lines.append((log_id, line_no[log_id], line))

    host_config = {
        "hostname": "one.invalid",
        "port": 5672,
        "alternative_host": "Two.invalid",
    }
    return {
        "activity_messages": deliveries,
        "order_messages": orders,
        "sensor_messages": make_log(
            150, ["s.two", "s.zero", "s.wide", "s.unknown"], make_reading
        ),
        "trace_messages": make_log(40, ["tr.all", "tr.port"], make_trace),
        "text_messages": make_log(
            150, ["t.utf8", "t.latin", "t.wide"], lambda _: rng.choice(TEXTS)
        ),
        "ticket_messages": make_log(300, ["k.json", "k.caps"], make_ticket),
        "queue_configs": [
            {"queue": queue} | host_config | config for queue, config in CONFIGS.items()
        ],
        "avro_schemas": [(*row[:3], json.dumps(row[3])) for row in SCHEMAS],
        "channels": channels,
        "acks": acks,
        "publishes": publishes + publishes[:20],
        "receiver_logs": lines + lines[:60],
    }
