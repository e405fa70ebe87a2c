"""Helpers for rows as plain dicts, with timestamps in epoch microseconds and dates in epoch days."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.session import create_small_df
from quayside.sources.logs import MESSAGE_LOG_SCHEMA


def to_python_rows(table) -> list[dict]:
    if not isinstance(table, pa.Table):
        table = table.toArrow()
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        columns[name] = (
            column.cast(pa.int32()) if pa.types.is_date(column.type) else column
        )
    return pa.table(columns).to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order. `tolerance` allows for rounding error in float sums."""
    actual, expected = (
        r if isinstance(r, list) else to_python_rows(r) for r in (actual, expected)
    )

    def sort_key(row):
        return repr(
            sorted((name, v) for name, v in row.items() if not isinstance(v, float))
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row.keys() == expected_row.keys()
        assert all(values_match(row[name], expected_row[name]) for name in row), (
            row,
            expected_row,
        )


def make_message_rows(bodies, first_seq=0, queue="q"):
    return [
        (seq, queue, seq * 1_000_000, body)
        for seq, body in enumerate(bodies, first_seq)
    ]


def make_messages_df(spark, bodies):
    return create_small_df(spark, make_message_rows(bodies), MESSAGE_LOG_SCHEMA)


def outcomes(decoded_df) -> list:
    """Return each message's error, or its record if decoding succeeded, ordered by `seq`."""
    rows = sorted(decoded_df.toArrow().to_pylist(), key=lambda row: row["seq"])
    assert all(row["error"] is None or row["record"] is None for row in rows)
    return [row["error"] or row["record"] for row in rows]


def write_parquet_file(path, rows, schema_ddl=MESSAGE_LOG_SCHEMA):
    """Atomically write tuples or dicts to a single Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
