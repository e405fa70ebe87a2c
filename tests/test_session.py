from unittest.mock import Mock

import pytest

from quayside.session import (
    CHECKPOINT_DIR,
    collect_small,
    overriding,
    shared_folder,
    materialise,
)


def mock_session_without_checkpoint_dir(master):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(sparkContext=spark_context, conf={})


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR) in file for file in files)


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert shared_folder(mock_session_without_checkpoint_dir("local[2]")).startswith(
        str(tmp_path)
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
            shared_folder(mock_session_without_checkpoint_dir(master))


def test_overridden_config_is_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": 3, "spark.quayside.example": "on"}
    with pytest.raises(KeyError), overriding(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_collect_small_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 queues"):
        collect_small(spark.range(4), 3, "queues")
