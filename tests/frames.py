"""Helpers for building small DataFrames and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark, schema, *rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def row_multiset(df, *columns):
    """Collect a DataFrame into a Counter of row tuples for order-independent comparison."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def get_physical_plan(df):
    """Return the physical plan as a string. After ``df`` is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, query):
    """Return a DuckDB relation for a query over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(query)


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` has the same columns and rows as the query result, rounding floats to nine decimal places."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.columns, f"{df.columns} instead of {expected.columns}"
    actual_rows = _rounded_multiset(df.collect())
    expected_rows = _rounded_multiset(expected.fetchall())
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}; missing: {list(expected_rows - actual_rows)[:3]}"


def _rounded_multiset(rows):
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
