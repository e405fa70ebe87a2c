from itertools import product
from operator import itemgetter

import numpy as np

from quayside.plans import delivery
from tests.support.brute_force import (
    ACTIVITY,
    split_into_blocks,
    group_rows,
    n_bytes,
    pick,
)
from tests.support.rows import assert_same_rows


def group_by_channel(messages):
    return dict(
        group_rows(sorted(messages, key=itemgetter("delivery_tag")), "channel_id")
    )


def test_assign_blocks(spark, truth):
    expected = [
        pick(m, "seq queue")
        | {"block_id": block_id, "closed_by": closed_by if m is block[-1] else None}
        for queue, messages in group_rows(truth[ACTIVITY], "queue")
        for block_id, (block, closed_by) in enumerate(
            split_into_blocks(messages, *truth.limits(queue))
        )
        for m in block
    ]
    assert_same_rows(delivery.assign_blocks(spark, truth.folder), expected)


def test_compare_block_limits(spark, truth):
    expected = []
    queues = group_rows(truth[ACTIVITY], "queue")
    for (queue, messages), max_count, max_age_ms in product(
        queues, [10, 100, 12_500], [10_000, 1_800_000]
    ):
        channels = group_by_channel(messages).values()
        blocks = [
            block
            for channel in channels
            for block in split_into_blocks(channel, max_count, max_age_ms)
        ]
        expected.append(
            {
                "queue": queue,
                "max_count": max_count,
                "max_age_ms": max_age_ms,
                "n_by_count": sum(closed_by == "count" for _, closed_by in blocks),
                "n_by_age": sum(closed_by == "age" for _, closed_by in blocks),
                "n_left_open": sum(
                    len(block) for block, closed_by in blocks if closed_by is None
                ),
                "max_block_bytes": max(n_bytes(block) for block, _ in blocks),
            }
        )
    assert_same_rows(delivery.compare_block_limits(spark, truth.folder), expected)


def test_ack_rule_audit(spark, truth):
    expected = []
    messages = group_by_channel(truth[ACTIVITY])
    acks = group_by_channel(truth["acks"])
    for channel in truth["channels"]:
        channel_id, queue, expected_tags = (
            channel["channel_id"],
            channel["queue"],
            set(),
        )
        if truth.setting(queue, "acknowledge_receipt", True):
            channel_messages = messages.get(channel_id, [])
            blocks = split_into_blocks(
                channel_messages, *truth.limits(queue), anchor=channel["opened_at"]
            )
            expected_tags = {
                block[-1]["delivery_tag"] for block, closed_by in blocks if closed_by
            }
        acked_tags = {ack["delivery_tag"] for ack in acks.get(channel_id, [])}
        expected += [
            pick(channel, "channel_id queue")
            | {
                "delivery_tag": tag,
                "finding": "missing" if tag in expected_tags else "unexpected",
            }
            for tag in expected_tags ^ acked_tags
        ]
    assert_same_rows(delivery.ack_rule_audit(spark, truth.folder), expected)


def test_ack_latency(spark, truth):
    messages = group_by_channel(truth[ACTIVITY])
    observations = []
    for channel_id, acks in group_by_channel(truth["acks"]).items():
        by_tag = group_rows(acks, "delivery_tag")
        ack_times = {
            tag: min(ack["acked_at"] for ack in tag_acks) for tag, tag_acks in by_tag
        }
        end_tags = [
            tag
            for tag in ack_times
            if all(ack_times[t] > ack_times[tag] for t in ack_times if t > tag)
        ]
        for prev_tag, end_tag in zip([-np.inf, *end_tags], end_tags):
            block = [
                m
                for m in messages.get(channel_id, [])
                if prev_tag < m["delivery_tag"] <= end_tag
            ]
            if block and block[-1]["delivery_tag"] == end_tag:
                latency = (ack_times[end_tag] - block[-1]["received_at"]) / 1000
                observations.append([1, len(block), n_bytes(block) / 1000, latency])
    predictors = np.array(observations)[:, :3]
    latencies = np.array(observations)[:, 3]
    coefficients = np.linalg.lstsq(predictors, latencies)[0]
    rmse = float(np.sqrt(np.mean((predictors @ coefficients - latencies) ** 2)))
    expected = dict(
        zip(["base_ms", "ms_per_message", "ms_per_kb"], coefficients.tolist())
    )
    expected |= {"n_blocks": len(observations), "rmse_ms": rmse}
    assert_same_rows(
        delivery.learn_ack_latency(spark, truth.folder), [expected], tolerance=1e-7
    )


def test_acknowledged_rejects(spark, truth):
    acks = group_by_channel(truth["acks"])
    expected = []
    for (queue, error), messages in group_rows(truth.decoded(ACTIVITY), "queue error"):
        acked = [
            m
            for m in messages
            if any(
                a["delivery_tag"] >= m["delivery_tag"]
                for a in acks.get(m["channel_id"], [])
            )
        ]
        row = {"queue": queue, "error": error, "n_rejected": len(messages)}
        if error:
            expected.append(
                row | {"n_acked": len(acked), "acked_bytes": n_bytes(acked)}
            )
    assert_same_rows(delivery.acknowledged_rejects(spark, truth.folder), expected)
