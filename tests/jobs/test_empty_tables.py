import pytest

from quayside.plans import all_jobs
from quayside.plans.catalog import TABLE_SCHEMAS
from quayside.session import overriding
from tests.support.rows import write_parquet_file


@pytest.fixture(scope="module")
def only_schemas(made_up, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        rows = made_up[name] if name == "avro_schemas" else []
        write_parquet_file(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


@pytest.mark.parametrize("name", all_jobs())
def test_job_handles_empty_input(spark, only_schemas, name):
    expected_counts = {"learn_ack_latency": 1, "schema_rollout_impact": 9}
    with overriding(spark, {"spark.sql.shuffle.partitions": 1}):
        assert all_jobs()[name](spark, only_schemas).count() == expected_counts.get(
            name, 0
        )
