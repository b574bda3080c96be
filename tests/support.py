"""Test helpers for building small tables and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerpulse.plans import sql
from buyerpulse.sources.schemas import SCHEMAS

MONDAY = datetime(2024, 1, 1, tzinfo=UTC)


def at(days: float = 0) -> datetime:
    return MONDAY + timedelta(days=days)


def make_arrow_table(schema: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from records. `schema` is a DDL string or an input table name. Missing fields are null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def table(spark, schema: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_records(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result if isinstance(result, list) else result.to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in to_records(selected_df)), key=_sort_key
    )


def evaluate_expression(
    spark, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply a single-column function to each value and return the results in input order."""
    df = table(
        spark,
        f"place int, value {data_type}",
        [{"place": i, "value": v} for i, v in enumerate(values)],
    )
    return [
        result
        for _, result in to_sorted_tuples(df.select("place", column_fn(df["value"])))
    ]


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the input tables in `data_dir` and return its rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table().to_pylist()


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL query in DuckDB and return its rows."""
    return run_duckdb_query(data_dir, sql.load_query(name))


def report(out_dir: Path, name: str) -> dict:
    return json.loads((out_dir / "reports" / f"{name}.json").read_text())


@contextmanager
def settings(spark, values: dict[str, object]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in reversed(original_conf.items()):
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 5) if isinstance(value, float) else value)
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values()), tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows and column names match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        sorted(to_records(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
