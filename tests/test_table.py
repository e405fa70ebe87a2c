"""Tests for atomic table commits, idempotent batch retries and cleanup of owned data only."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside import Table
from quayside.sinks import table as table_module
from quayside.sinks.files import Folder, count_numbered_files
from quayside.sinks.table import BatchId, Part
from quayside.streaming.totals import latest_table, summed_table


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_batch_retry_is_idempotent_across_table_instances(spark, tmp_path):
    for batch_id in [
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 0),
    ]:
        Table(spark, str(tmp_path)).append(spark.range(2), batch_id)
    assert collect_ids(Table(spark, str(tmp_path)).read()) == [0, 0, 1, 1]


def test_readers_catch_up_from_any_version(spark, tmp_path):
    writer = Table(spark, str(tmp_path))
    lagging_reader = Table(spark, str(tmp_path))
    for i in range(14):
        added_parts = [Part(f"folder-{i}", i, f"schema {i // 5}")]
        writer.commit(added_parts, writer.parts[: i % 2], BatchId(f"query {i}", 0))
        new_reader = Table(spark, str(tmp_path))
        assert new_reader.parts == writer.parts and new_reader.has_applied(
            BatchId("query 0", 0)
        )
        if i % 6 == 0:
            assert lagging_reader.parts == writer.parts
    assert [part.n_bytes for part in writer.parts] == [13, 2, 4, 6, 8, 10, 12]


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), "id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_failed_merge_preserves_previous_version(spark, tmp_path):
    table = summed_table(spark, str(tmp_path), ["id"])
    table.merge(spark.range(3).withColumn("n", F.lit(1)))
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(9).selectExpr("id", "if(id = 7, raise_error('fault'), 1) AS n")
        )
    assert collect_ids(Table(spark, str(tmp_path)).read()) == [0, 1, 2]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert (collect_ids(snapshot_df), collect_ids(table.read())) == ([0, 1], [5])


def test_folders_are_deleted_only_on_cleanup_by_owning_process(spark, tmp_path):
    table, folders = Table(spark, str(tmp_path)), []
    table.append(spark.range(1))
    table_module._local_changes.remove(table.parts[0].folder)
    for n in (2, 3):
        folders.append(tmp_path / table.parts[0].folder)
        table.replace(spark.range(n))
    assert sorted(table.unused_folders()) == sorted(map(str, folders))
    assert table.clean_up() == [str(folders[0])]
    assert [folder.exists() for folder in folders] == [True, False]
    assert collect_ids(table.read()) == [0, 1, 2]


def test_small_increments_do_not_rewrite_large_table(spark, tmp_path):
    table = summed_table(spark, str(tmp_path), ["id"])
    table.merge(spark.range(50_000).withColumn("n", F.lit(1)))
    (base_part,) = table.parts
    for _ in range(3):
        table.merge(spark.range(2).withColumn("n", F.lit(1)))
    assert table.parts[0] == base_part
    assert dict(table.read().groupBy("n").count().collect()) == {4: 2, 1: 49_998}


def test_compaction_limits_increment_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_INCREMENTS", 4)
    table = summed_table(spark, str(tmp_path), ["id"])
    for start in range(0, 120_000, 10_000):
        table.merge(spark.range(start, start + 10_001).withColumn("n", F.lit(1)))
        assert len(table.parts) <= 4
    assert dict(table.read().groupBy("n").count().collect()) == {2: 11, 1: 119_990}


def test_concurrent_replace_raises_write_conflict(spark, tmp_path):
    stale_writer = Table(spark, str(tmp_path))
    other_writer = Table(spark, str(tmp_path))
    stale_writer.append(spark.range(1))
    stale_parts = stale_writer.parts
    other_writer.replace(spark.range(2).toDF("change"))
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.commit(stale_writer.stage(spark.range(3)), stale_parts)
    assert sorted(row.change for row in stale_writer.read().collect()) == [0, 1]


@pytest.mark.parametrize("seed", range(2))
def test_upsert_keeps_latest_revision_despite_reordering_and_duplicates(
    spark, tmp_path, seed
):
    increments = [
        [(1, 1, 10, "CREATE"), (2, 1, 11, "CREATE")],
        [(1, 3, 12, "DELETE"), (2, 2, 13, "DELETE")],
        [(1, 2, 14, "UPDATE"), (2, 3, 15, "UPDATE"), (2, 3, 16, "DELETE")],
    ] * 2
    random.Random(seed).shuffle(increments)
    table = latest_table(spark, str(tmp_path), "id", "revision")
    for rows in increments:
        table.merge(
            spark.createDataFrame(rows, "id int, revision int, seq bigint, op string")
        )
    assert sorted(table.read().collect()) == [
        (1, 3, 12, "DELETE"),
        (2, 3, 15, "UPDATE"),
    ]


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for i in range(11):
        assert count_numbered_files(folder, str) == i
        folder.publish_text(str(i), f"text {i}")
    with pytest.raises(FileExistsError):
        folder.publish_text("3", "other")
    assert folder.read_text("3") == "text 3"
