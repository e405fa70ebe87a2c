"""Tests for physical plan properties that affect performance on large inputs."""

import pytest
from pyspark.sql import functions as F

from quayside import accepted, decode_raw, unframe
from quayside.operators.lookup import MAX_BROADCAST_BYTES, lookup_join
from quayside.operators.ordered import MAX_ROWS_PER_SLICE
from quayside.plans import all_jobs
from quayside.plans.catalog import LOGS, Catalog
from quayside.session import overriding
from tests.support.rows import physical_plan


@pytest.mark.parametrize("log", LOGS)
def test_decoder_has_at_most_one_python_eval_and_no_shuffle(spark, sample, log):
    plan = physical_plan(accepted(Catalog(spark, sample.folder).decoded(log)))
    assert plan.count("EvalPython") == (0 if log == "text_messages" else 1)
    assert "Exchange hashpartitioning" not in plan


def test_raw_and_framed_decoding_use_no_python_udfs(spark, sample):
    messages_df = Catalog(spark, sample.folder)["sensor_messages"]
    assert "Python" not in physical_plan(decode_raw(unframe(messages_df)))


def test_decoder_preserves_predicate_pushdown_and_column_pruning(spark, sample):
    catalog = Catalog(spark, sample.folder)
    filtered_df = catalog["activity_messages"].filter(F.col("queue") == "q")
    plan = physical_plan(
        catalog.decoder("activity_messages")(filtered_df).select("record.ts")
    )
    assert (
        "EqualTo(queue,q)" in plan
        and "ReadSchema: struct<queue:string,body:binary>" in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "ack_coverage",
        "ack_rule_audit",
        "assign_blocks",
        "delivery_tag_gaps",
        "failover_report",
        "forecast_queue_traffic",
        "overdue_acks",
        "queue_idle_gaps",
    ],
)
def test_envelope_jobs_prune_body_column_and_avoid_cross_joins(spark, sample, name):
    job_df = all_jobs()[name](spark, sample.folder)
    assert not any(
        term in physical_plan(job_df) for term in ("body", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize(
    "name", ["queue_idle_gaps", "sample_rejects", "unacked_at_close"]
)
def test_top_n_jobs_apply_window_group_limit_before_shuffle(spark, sample, name):
    with overriding(spark, {MAX_ROWS_PER_SLICE: 1_000}):
        lines = physical_plan(all_jobs()[name](spark, sample.folder)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_lookup_join_on_large_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = (
        spark.range(90_000)
        .groupBy(F.expr("id div 2 AS key"))
        .agg(F.max("id").alias("last"))
    )
    skew_join_conf = {
        MAX_BROADCAST_BYTES: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
        "spark.sql.shuffle.partitions": 40,
    }
    with overriding(spark, skew_join_conf):
        totals_df = (
            lookup_join(df, lookup_df, "key")
            .groupBy("key")
            .agg(F.sum("last"), F.max("id"))
        )
        assert min(totals_df.collect()) == (0, 30_000, 89_997)
    assert "skew=true" in physical_plan(totals_df)


def test_sensor_rollup_does_not_shuffle_bodies_or_samples(spark, sample):
    lines = physical_plan(
        all_jobs()["sensor_sample_rollup"](spark, sample.folder)
    ).splitlines()
    assert not any(
        "Exchange" in line and ("body#" in line or "samples#" in line) for line in lines
    )


@pytest.mark.parametrize(
    ("name", "most"), [("peak_unacked", 2), ("learn_ack_latency", 4)]
)
def test_chained_running_totals_do_not_recompute_input(spark, sample, name, most):
    plan = physical_plan(all_jobs()[name](spark, sample.folder))
    assert plan.count("Exchange hashpartitioning") <= most
