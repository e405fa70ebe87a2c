"""Reference implementation that decodes tables in memory, one message at a time, without Spark."""

import gzip
import json
from collections import defaultdict
from functools import cache
from operator import itemgetter

import pyarrow.parquet as pq

from tests.support import slow_avro
from tests.support.rows import to_python_rows

SECOND = 1_000_000
MINUTE = 60_000_000
HOUR = 3_600_000_000
DAY = 86_400_000_000

DEFAULT_LOG_DECODERS = {
    "activity_messages": ("versioned", "activity_v3"),
    "order_messages": ("avro", "order_v1"),
    "sensor_messages": ("framed", "reading_v1"),
    "trace_messages": ("avro", "span_v1"),
    "text_messages": ("text", None),
    "ticket_messages": ("custom", None),
}
ACTIVITY, ORDERS, SENSORS, TRACES, TEXTS, TICKETS = DEFAULT_LOG_DECODERS


class RejectedMessageError(Exception):
    pass


def pick(row, columns):
    """Select space-separated columns from a row. All values are None if the row is None."""
    return {name: row and row[name] for name in columns.split()}


def group_rows(rows, key):
    key = itemgetter(*key.split()) if isinstance(key, str) else key
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def n_bytes(messages):
    return sum(len(message["body"] or b"") for message in messages)


def time_span(messages):
    timestamps = [message["received_at"] for message in messages]
    return {"first_at": min(timestamps), "last_at": max(timestamps)}


def finite(values):
    return [value for value in values if abs(value) < float("inf")]


def split_into_blocks(messages, max_count, max_age_ms, anchor=None):
    """Return (messages, close reason) for each block. The last block is open and may be empty."""
    blocks, buffer = [], []
    for message in messages:
        anchor = message["received_at"] if anchor is None else anchor
        buffer.append(message)
        if (
            len(buffer) >= max_count
            or message["received_at"] > anchor + max_age_ms * 1000
        ):
            blocks.append((buffer, "count" if len(buffer) >= max_count else "age"))
            buffer, anchor = [], message["received_at"]
    return [*blocks, (buffer, None)]


def compute_alerts(decoded, window_size=20, raise_threshold=5, clear_threshold=1):
    transitions = []
    for _, messages in group_rows(decoded, "queue"):
        is_alerting = False
        for position, message in enumerate(messages, start=1):
            n = sum(
                bool(m["error"])
                for m in messages[max(position - window_size, 0) : position]
            )
            if n <= clear_threshold if is_alerting else n >= raise_threshold:
                is_alerting = not is_alerting
                transition = {
                    "alert": "raised" if is_alerting else "cleared",
                    "n_recent_rejects": n,
                }
                transitions.append(pick(message, "seq queue received_at") | transition)
    return transitions


def repair_surrogates(text):
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def parse_document(body):
    try:
        text = (gzip.decompress(body) if body[:2] == b"\x1f\x8b" else body).decode()
        document = json.loads(text, parse_constant=int)
        return {repair_surrogates(key): value for key, value in document.items()}
    except Exception:
        return None


def parse_ticket(body):
    document = parse_document(body) or {}
    ticket = {
        name: document.get(name)
        for name in "ticket_id user_id subject urgent tags".split()
    }
    ids = [ticket["ticket_id"], ticket["user_id"] or 0]
    tags = ticket["tags"]
    type_checks = zip(ticket.values(), [int, int, str, bool, list])
    if not (
        all(
            value is None or type(value) is expected_type
            for value, expected_type in type_checks
        )
        and all(number is not None and -(2**63) <= number < 2**63 for number in ids)
        and all(isinstance(tag, str) for tag in tags or [])
    ):
        raise RejectedMessageError("malformed")
    subject = ticket["subject"] and repair_surrogates(ticket["subject"])
    return ticket | {
        "subject": subject,
        "tags": tags and [repair_surrogates(tag) for tag in tags],
    }


class GroundTruth:
    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def __getitem__(self, name):
        rows = to_python_rows(pq.read_table(f"{self.folder}/{name}.parquet"))
        return sorted(rows, key=lambda row: row.get("seq", 0))

    @cache
    def setting(self, queue, name, default=None):
        values = [
            config[name] for config in self["queue_configs"] if config["queue"] == queue
        ]
        return default if values in ([], [None]) else values[0]

    def limits(self, queue):
        max_count = self.setting(queue, "max_elements_per_store", 12_500)
        return max_count, self.setting(queue, "store_time_interval", 1_800_000)

    def charset(self, queue):
        configured = self.setting(queue, "charset")
        return configured if configured in ("ISO-8859-1", "UTF-16LE") else "UTF-8"

    @cache
    def schemas(self):
        rows = self["avro_schemas"]
        return {row["schema_name"]: row | json.loads(row["definition"]) for row in rows}

    def of_subject(self, subject):
        return [
            name
            for name, schema in self.schemas().items()
            if schema["subject"] == subject
        ]

    def decode(self, message, decoder, schema_name=None, **options):
        """Decode a message and return it with `magic`, `error`, `record` and `n_trailing` added."""
        queue, body = message["queue"], message["body"]
        defaults = {
            "magic": body[0] if body else None,
            "record": None,
            "n_trailing": None,
        }
        try:
            record, n_trailing = self._decode(
                queue, body, decoder, schema_name, **options
            )
            return (
                message
                | defaults
                | {"record": record, "n_trailing": n_trailing, "error": None}
            )
        except (RejectedMessageError, slow_avro.MalformedAvroError) as error:
            return message | defaults | {"error": str(error) or "malformed"}

    @cache
    def decoded(self, log):
        return [
            self.decode(m, *DEFAULT_LOG_DECODERS[log]) | {"log_name": log}
            for m in self[log]
        ]

    def all_decoded(self):
        return [
            message for log in DEFAULT_LOG_DECODERS for message in self.decoded(log)
        ]

    def records(self, log):
        return [m | m["record"] for m in self.decoded(log) if not m["error"]]

    def _decode(
        self, queue, body, decoder, schema_name, magic=None, writers=None, ranges=True
    ):
        if body is None:
            raise RejectedMessageError("null_body")
        if decoder == "raw":
            return body, 0
        if decoder == "text":
            return body.decode(self.charset(queue), "replace"), 0
        if decoder == "custom":
            return parse_ticket(body), 0
        reader_schema = self.schemas()[schema_name]
        if decoder == "avro":
            return slow_avro.read(reader_schema, body)
        if not body:
            raise RejectedMessageError("empty_body")
        if decoder == "framed":
            by_magic = {
                (
                    self.setting(queue, "magic_byte", 0) if magic is None else magic
                ): reader_schema
            }
        else:
            names = writers or self.of_subject(reader_schema["subject"])
            by_magic = {
                self.schemas()[name]["magic"]: self.schemas()[name] for name in names
            }
        if body[0] not in by_magic:
            raise RejectedMessageError("bad_magic")
        record, n_trailing = slow_avro.read(by_magic[body[0]], body[1:], ranges)
        resolved = {}
        for field in reader_schema["fields"]:
            names = [
                name
                for name in (field["name"], *field.get("aliases", ()))
                if name in record
            ]
            resolved[field["name"]] = record[names[0]] if names else field["default"]
        return resolved, n_trailing
