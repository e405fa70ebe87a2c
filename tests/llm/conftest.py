import os
from pathlib import Path

import pytest

from quayside.operators.lookup import MAX_BROADCAST_BYTES
from quayside.session import overriding


@pytest.fixture(scope="session")
def tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and shrink Arrow batches to exercise large-data code paths."""
    settings = {
        MAX_BROADCAST_BYTES: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with overriding(spark, settings):
        yield
