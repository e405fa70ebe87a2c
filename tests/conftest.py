import os
from pathlib import Path

import pytest

from quayside import Run, get_session
from quayside.operators.lookup import MAX_BROADCAST_BYTES
from quayside.operators.ordered import MAX_ROWS_PER_SLICE
from quayside.session import overriding
from quayside.sources.logs import MAX_BYTES_PER_BATCH
from tests.support.brute_force import GroundTruth
from tests.support.made_up import write_synthetic_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def drain(tmp_path):
    return Run(str(tmp_path / "progress"), drain=True)


@pytest.fixture(scope="session")
def sample():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return GroundTruth(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def made_up(tmp_path_factory):
    return GroundTruth(write_synthetic_tables(tmp_path_factory.mktemp("made-up")))


@pytest.fixture(params=["sample", "made_up"])
def truth(request, spark):
    """Yield the ground truth for each dataset. The synthetic one uses settings that exercise the
    large-data code paths: sliced keys, multiple micro-batches and Arrow batches, and no broadcasts.
    """
    stress_conf = {
        MAX_ROWS_PER_SLICE: 40,
        MAX_BYTES_PER_BATCH: 16_000,
        MAX_BROADCAST_BYTES: -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with overriding(spark, stress_conf if request.param == "made_up" else {}):
        yield request.getfixturevalue(request.param)
