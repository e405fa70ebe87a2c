"""Tests for report and model properties that a single expected result cannot verify."""

from collections import Counter
from datetime import date

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quayside import decode_raw
from quayside.operators import acks, channels, payload_models, rejects, traffic
from quayside.plans.catalog import TABLE_SCHEMAS
from quayside.session import create_small_df
from tests.support.brute_force import DAY, HOUR
from tests.support.rows import make_messages_df


def test_reject_sampling_is_uniform_and_deterministic_per_seed(spark):
    decoded_df = decode_raw(make_messages_df(spark, [None] * 8_000))
    decoded_df = decoded_df.withColumn("queue", F.expr("string(seq div 20)"))

    def sample(df, seed):
        return sorted(
            rejects.sample_rejects(df, seed=seed).select("seq", "pick").collect()
        )

    baseline = sample(decoded_df, 1)
    assert (
        baseline
        == sample(decoded_df.orderBy(F.desc("seq")).repartition(3), 1)
        != sample(decoded_df, 2)
    )
    position_counts = Counter(seq % 20 for seq, _ in baseline)
    assert len(position_counts) == 20 and all(
        70 <= n <= 130 for n in position_counts.values()
    )


@pytest.mark.parametrize(
    "sizes", [[], [(1, 9)], [(1, 9), (2, 18), (7, 63)], [(3, 1), (3, 9)] * 2]
)
def test_ack_latency_fit_is_null_for_rank_deficient_input(spark, sizes):
    rows = [(*size, float(n)) for n, size in enumerate(sizes)]
    blocks_df = create_small_df(
        spark, rows, "n_messages bigint, n_bytes bigint, ms double"
    )
    assert acks.fit_ack_latency(blocks_df).collect() == [
        (len(sizes), None, None, None, None)
    ]


def test_forecast_ignores_spikes_and_target_day_traffic(spark):
    baseline = [day * DAY + hour * HOUR for day in range(5) for hour in range(24)] * 2
    spike = [2 * DAY + HOUR] * 500
    holdout = [5 * DAY + 3 * HOUR] * 70
    rows = [("q", ts) for ts in baseline + spike + holdout] + [
        ("new", 5 * DAY),
        ("old", -900 * DAY),
    ]
    messages_df = create_small_df(spark, rows, "queue string, received_at timestamp")
    forecast_rows = traffic.forecast_hourly_traffic(
        messages_df, date(1970, 1, 6)
    ).collect()
    forecast_counts = Counter((row.queue, row.n_forecast) for row in forecast_rows)
    assert forecast_counts == {("q", 2): 24, ("old", 0): 24}
    assert sum(row.n_actual for row in forecast_rows) == 70


def test_restart_lineage_resolves_root_of_long_chain(spark):
    rows = [
        (n, "q", (n - 1) % 3_000, None, n, None, "store_failed") for n in range(3_000)
    ]
    lineage_df = channels.build_restart_lineage(
        create_small_df(spark, rows, TABLE_SCHEMAS["channels"])
    )
    assert sorted(lineage_df.collect()) == [(n, 0, n, n) for n in range(3_000)]


@pytest.mark.parametrize("formats", [["text"], ["binary", "text"]])
def test_reloaded_format_model_classifies_unseen_messages(spark, tmp_path, formats):
    body_factories = {
        "text": lambda n: b"words " * n,
        "binary": lambda n: bytes([0, 200, n] * n),
    }
    rows = [(name, body_factories[name](n)) for name in formats for n in range(1, 41)]
    train_df, test_df = (
        create_small_df(spark, rows[i::2], "kind string, body binary") for i in range(2)
    )
    payload_models.train_format_model(train_df, "kind").save(str(tmp_path / "model"))
    predictions_df = payload_models.predict_format(
        test_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert all(row.format == row.kind for row in predictions_df.collect())


def test_dissimilar_faults_are_clustered_separately(spark):
    # Synthetic malformed payloads: an error page, a zeroed buffer and a run of 0xFF bytes.
    faults = [b"<html>bad gateway</html>", b"\0" * 24, b"\xff" * 24]
    bodies = [fault + fault[:n] for fault in faults for n in range(10)] + [
        faults[0]
    ] * 500
    malformed_df = make_messages_df(spark, bodies).selectExpr(
        "*", "'log' AS log_name", "'malformed' AS error"
    )
    clusters = payload_models.cluster_faults(malformed_df, n_clusters=3).collect()
    assert sorted(row.n_messages for row in clusters) == [10, 10, 510]
    assert all(
        len({example[:8] for example in row.examples_hex}) == 1 for row in clusters
    )


def test_forecast_uses_long_term_history(spark):
    rows = [
        (0, "q", day * DAY, b"")
        for day in range(100)
        for _ in range(8 if day < 60 else 2)
    ]
    messages_df = create_small_df(spark, rows, TABLE_SCHEMAS["text_messages"])
    forecast_df = traffic.forecast_hourly_traffic(messages_df, date(1970, 4, 11))
    assert [row.n_forecast for row in forecast_df.orderBy("hour_start").take(3)] == [
        4,
        2,
        0,
    ]


def test_format_model_trains_on_bounded_sample(spark):
    messages_df = make_messages_df(spark, [b"{}", b"\0\1"] * 2_000).selectExpr(
        "*", "hex(body) AS kind"
    )
    model = payload_models.train_format_model(messages_df, "kind", rows_per_label=100)
    assert 100 < model.stages[0]._java_obj.rootNode().impurityStats().rawCount() < 300
    assert (
        payload_models.predict_format(messages_df, model)
        .filter("format = kind")
        .count()
        == 4_000
    )
