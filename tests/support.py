"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pagelake.schemas import TEXT, columns
from pagelake.sources.export import EXPORT_SCHEMAS


def timestamp_at_minute(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after the test epoch, 2026-03-01 UTC."""
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_df(spark, schema, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts keyed by column name; omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def rows(*tuples: tuple) -> Counter:
    """Build a multiset from literal row tuples."""
    return Counter(tuples)


def run_sql(export: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an export."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in EXPORT_SCHEMAS:
            connection.read_parquet(f"{export}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and with a float tolerance."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    float_columns = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def to_row_counts(table: pa.Table) -> Counter:
        return Counter(
            zip(*table.select(exact_columns).to_pydict().values(), strict=True)
        )

    unexpected = to_row_counts(actual) - to_row_counts(expected)
    missing = to_row_counts(expected) - to_row_counts(actual)
    diff_sample = {"unexpected": list(unexpected)[:3], "missing": list(missing)[:3]}
    assert not any(diff_sample.values()), diff_sample
    sort_keys = [(name, "ascending") for name in exact_columns]
    for name in float_columns:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_values.is_null() == expected_values.is_null()
        expected_approx = pytest.approx(
            expected_values.drop_null().to_pylist(), rel=1e-9
        )
        assert actual_values.drop_null().to_pylist() == expected_approx


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def evaluate(
    spark, expression: Callable[[Column], Column], texts: list[str | None]
) -> list:
    """Evaluate a column expression on each text and return the results."""
    df = make_df(spark, columns(text=TEXT), [{"text": text} for text in texts])
    return [value for (value,) in df.select(expression(df["text"])).collect()]
