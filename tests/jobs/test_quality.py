import hashlib
from collections import Counter
from itertools import groupby, product
from operator import itemgetter
from statistics import mean

from quayside.plans import quality
from tests.support.brute_force import (
    ACTIVITY,
    DAY,
    SENSORS,
    TEXTS,
    TICKETS,
    parse_document,
    group_rows,
    n_bytes,
    pick,
    time_span,
)
from tests.support.rows import assert_same_rows, to_python_rows


def body_hex(message):
    return None if message["body"] is None else message["body"].hex().upper()


def filter_rejected(messages):
    return [message for message in messages if message["error"]]


def test_ingest_report(spark, truth):
    expected = [
        {"log_name": log, "queue": queue, "outcome": error or "accepted"}
        | {"n_messages": len(messages), "n_bytes": n_bytes(messages)}
        | time_span(messages)
        for (log, queue, error), messages in group_rows(
            truth.all_decoded(), "log_name queue error"
        )
    ]
    assert_same_rows(quality.ingest_report(spark, truth.folder), expected)


def test_rejected_messages(spark, truth):
    expected = [
        pick(m, "log_name seq queue received_at error") | {"body_hex": body_hex(m)}
        for m in filter_rejected(truth.all_decoded())
    ]
    assert_same_rows(quality.rejected_messages(spark, truth.folder), expected)


def test_poison_messages(spark, truth):
    expected = [
        {
            "body_hex": body_hex(duplicates[0]),
            "error": duplicates[0]["error"],
            "n_messages": len(duplicates),
            "n_queues": len(group_rows(duplicates, "queue")),
            "n_channels": len(group_rows(duplicates, "channel_id")),
        }
        | time_span(duplicates)
        for body, duplicates in group_rows(
            filter_rejected(truth.decoded(ACTIVITY)), "body"
        )
        if body is not None and len(duplicates) >= 3
    ]
    assert_same_rows(quality.poison_messages(spark, truth.folder), expected)


def test_reject_bursts(spark, truth):
    ordered = sorted(
        truth.decoded(ACTIVITY), key=itemgetter("channel_id", "delivery_tag")
    )
    runs = [
        list(run)
        for _, run in groupby(ordered, lambda m: (m["channel_id"], not m["error"]))
    ]
    expected = [
        {
            "channel_id": run[0]["channel_id"],
            "first_tag": run[0]["delivery_tag"],
            "last_tag": run[-1]["delivery_tag"],
            "n_messages": len(run),
            "first_at": time_span(run)["first_at"],
            "main_error": Counter(sorted(m["error"] for m in run)).most_common(1)[0][0],
        }
        for run in runs
        if run[0]["error"] and len(run) >= 3
    ]
    assert expected
    assert_same_rows(quality.reject_bursts(spark, truth.folder), expected)


def test_sample_rejects(spark, truth):
    samples = dict(
        group_rows(
            to_python_rows(quality.sample_rejects(spark, truth.folder)), "queue error"
        )
    )
    groups = dict(group_rows(filter_rejected(truth.decoded(ACTIVITY)), "queue error"))
    assert samples.keys() == groups.keys()
    for key, rows in samples.items():
        sampled = {(row["seq"], row["body_hex"]) for row in rows}
        assert len(sampled) == min(5, len(groups[key]))
        assert sampled <= {(m["seq"], body_hex(m)) for m in groups[key]}
        assert sorted(row["pick"] for row in rows) == list(range(1, len(sampled) + 1))
        assert {row["n_rejected"] for row in rows} == {len(groups[key])}


def test_payload_clusters_cover_all_rejects(spark, truth):
    clusters = to_python_rows(quality.cluster_rejected_payloads(spark, truth.folder))
    reject_groups = dict(
        group_rows(filter_rejected(truth.all_decoded()), "log_name error")
    )
    assert len(group_rows(clusters, "log_name error")) == len(reject_groups)
    for key, rows in group_rows(clusters, "log_name error"):
        bodies = {body_hex(message) for message in reject_groups[key]}
        assert sum(row["n_messages"] for row in rows) == len(reject_groups[key])
        assert sum(row["n_bodies"] for row in rows) == len(bodies)
        assert all(set(row["examples_hex"]) <= bodies for row in rows)
        assert all(row["examples_hex"] or key[1] == "null_body" for row in rows)


def test_trailing_bytes(spark, truth):
    expected = [
        pick(m, "log_name seq queue n_trailing") | {"n_bytes": len(m["body"])}
        for m in truth.all_decoded()
        if m["n_trailing"]
    ]
    assert_same_rows(quality.trailing_bytes_audit(spark, truth.folder), expected)


def test_version_adoption(spark, truth):
    names_by_magic = {
        truth.schemas()[name]["magic"]: name for name in truth.of_subject("activity")
    }
    non_empty = [message for message in truth.decoded(ACTIVITY) if message["body"]]
    expected = [
        {
            "received_day": day,
            "queue": queue,
            "magic": magic,
            "schema_name": names_by_magic.get(magic),
            "n_messages": len(messages),
            "n_accepted": len(messages) - len(filter_rejected(messages)),
            "share": len(messages) / len(daily_messages),
        }
        for (day, queue), daily_messages in group_rows(
            non_empty, lambda m: (m["received_at"] // DAY, m["queue"])
        )
        for magic, messages in group_rows(daily_messages, "magic")
    ]
    assert_same_rows(quality.schema_version_adoption(spark, truth.folder), expected)


def test_rollout_impact(spark, truth):
    def is_incompatible(field, writer):
        writer_types = {f["name"]: f["type"] for f in writer["fields"]}
        types = [
            writer_types[name]
            for name in (field["name"], *field.get("aliases", ()))
            if name in writer_types
        ]
        if not types:
            return "default" not in field
        is_promotable = (types[0], field["type"]) in [
            ("int", "long"),
            ("float", "double"),
        ]
        return types[0] != field["type"] and not is_promotable

    expected = []
    for schema_names in product(
        truth.of_subject("draft"), truth.of_subject("activity")
    ):
        reader, writer = (truth.schemas()[name] for name in schema_names)
        problem_fields = sorted(
            field["name"]
            for field in reader["fields"]
            if is_incompatible(field, writer)
        )
        writer_records = [
            event
            for event in truth.records(ACTIVITY)
            if event["magic"] == writer["magic"]
        ]
        expected.append(
            {
                "reader_schema": schema_names[0],
                "writer_schema": schema_names[1],
                "compatible": not problem_fields,
                "problem_fields": ",".join(problem_fields),
                "n_records": len(writer_records),
                "n_queues": len(group_rows(writer_records, "queue")),
                "last_at": time_span(writer_records)["last_at"],
            }
        )
    assert_same_rows(quality.schema_rollout_impact(spark, truth.folder), expected)


def test_json_field_drift(spark, truth):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    parsed = [
        message | {"document": parse_document(message["body"])}
        for message in truth[TICKETS]
    ]
    expected = []
    for queue, documents in group_rows(
        [m for m in parsed if m["document"] is not None], "queue"
    ):
        field_occurrences = [
            message
            | {"field_name": key, "json_type": json_types.get(type(value), "number")}
            for message in documents
            for key, value in message["document"].items()
        ]
        expected += [
            {
                "queue": queue,
                "field_name": key,
                "json_type": json_type,
                "n_documents": len(matches),
            }
            | {"share": len(matches) / len(documents)}
            | time_span(matches)
            for (key, json_type), matches in group_rows(
                field_occurrences, "field_name json_type"
            )
        ]
    assert_same_rows(quality.json_field_drift(spark, truth.folder), expected)


def test_text_encoding_audit(spark, truth):
    expected = []
    for queue, messages in group_rows(truth.decoded(TEXTS), "queue"):
        non_null = [m for m in messages if m["body"] is not None]
        charset = truth.charset(queue)
        valid_texts = [
            m["record"] for m in non_null if m["record"].encode(charset) == m["body"]
        ]
        expected.append(
            {
                "queue": queue,
                "charset": charset,
                "n_messages": len(messages),
                "n_null": len(messages) - len(non_null),
                "n_ill_formed": len(non_null) - len(valid_texts),
                "n_non_ascii": sum(not text.isascii() for text in valid_texts),
                "n_code_points": sum(map(len, valid_texts)),
            }
        )
    assert_same_rows(quality.text_encoding_audit(spark, truth.folder), expected)


def test_payload_format_classifier_holdout_accuracy(spark, truth):
    bodies = {
        (m["log_name"], m["seq"]): m["body"] for m in truth.all_decoded() if m["body"]
    }
    rows = to_python_rows(quality.learn_payload_format(spark, truth.folder))
    assert sorted((row["log_name"], row["seq"]) for row in rows) == sorted(bodies)
    for body, duplicates in group_rows(
        rows, lambda row: bodies[row["log_name"], row["seq"]]
    ):
        assert len({row["predicted_log"] for row in duplicates}) == 1
        assert {row["held_out"] for row in duplicates} == {
            hashlib.md5(body).hexdigest()[0] in "0123"
        }

    held_out = group_rows([row for row in rows if row["held_out"]], "log_name")
    accuracy = mean(
        mean(row["predicted_log"] == log for row in log_rows)
        for log, log_rows in held_out
    )
    assert accuracy >= (0.9 if len(rows) >= 10_000 else 0.7)


def test_magic_byte_audit(spark, truth):
    expected = []
    for queue, messages in group_rows(
        [m for m in truth[SENSORS] if m["body"]], "queue"
    ):
        decoded = [
            truth.decode(m, "framed", "reading_v1", magic=m["body"][0])
            for m in messages
        ]
        counts = Counter(m["magic"] for m in decoded if not m["error"])
        configured_magic = truth.setting(queue, "magic_byte", 0)
        best_magic = max(
            [configured_magic, *sorted(counts)], key=lambda magic: counts[magic]
        )
        expected.append(
            {
                "queue": queue,
                "magic_byte": configured_magic,
                "n_accepted": counts[configured_magic],
                "best_magic_byte": best_magic if counts else None,
                "n_accepted_with_best": counts[best_magic],
            }
        )
    assert_same_rows(quality.magic_byte_audit(spark, truth.folder), expected)
