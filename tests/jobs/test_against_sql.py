"""Check that jobs with reference SQL return the same rows as DuckDB running that SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.plans import all_jobs, reference_sql
from quayside.plans.catalog import TABLE_SCHEMAS
from tests.support.rows import assert_same_rows


@pytest.mark.parametrize("name", reference_sql())
def test_job_matches_reference_sql(spark, truth, name):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.register(table, pq.read_table(f"{truth.folder}/{table}.parquet"))
    expected = pa.table(connection.sql(reference_sql()[name]))
    actual = all_jobs()[name](spark, truth.folder)

    assert expected.num_rows > 0
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
