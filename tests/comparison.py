"""Helpers for comparing Spark results with reference SQL statements."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from fleetpulse.schemas import LANDED_SCHEMAS
from fleetpulse.sql import load_statement


def query_name(query: Callable) -> str:
    return query.__name__


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_live_shuffle_ids(spark: SparkSession) -> set[str]:
    """Return the ids of the shuffles whose files have not been cleaned up."""
    return set(
        spark._jsc.sc()
        .env()
        .mapOutputTracker()
        .shuffleStatuses()
        .keySet()
        .mkString(" ")
        .split()
    )


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [
        name
        for name in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if name in plan
    ] == []


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the landed tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in LANDED_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, statement_name: str, data_dir: str) -> int:
    """Assert that the schema and rows match those of the named SQL statement, and return the row count."""
    expected = run_sql(load_statement(statement_name), data_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(result_df.toArrow().to_pylist(), expected.to_pylist())
    return expected.num_rows


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that two lists contain the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert actual_row == expected_row or _close(
            actual_row, expected_row
        ), f"found {actual_row}\nexpected {expected_row}"


def _order(row: dict) -> tuple:
    non_float_key = repr(
        [value for value in row.values() if not isinstance(value, float)]
    )
    return non_float_key, [value for value in row.values() if isinstance(value, float)]


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, dict) and isinstance(other, dict):
        return one.keys() == other.keys() and all(
            _close(one[key], other[key]) for key in one
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_close, one, other))
    return one == other
