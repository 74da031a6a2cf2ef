"""Helpers for building small test tables and comparing results."""

import inspect
import os
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lineloom.plans import sql
from lineloom.schemas import TABLES

START = datetime(2025, 1, 6, tzinfo=UTC)


class Stop(Exception):
    """Raised to simulate a job being killed."""


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def timestamp_at(**offset) -> datetime:
    return START + timedelta(**offset)


def make_access_record(source, target, query_id="q", user="ann", **offset) -> dict:
    """Build an access record with no ingestion delay (``loaded_at`` equals ``query_start_time``)."""
    return {
        "query_id": query_id,
        "query_start_time": timestamp_at(**offset),
        "user_name": user,
        "source_object_name": source,
        "modified_object_name": target,
        "loaded_at": timestamp_at(**offset),
    }


def make_entity(guid, type_name, qualified_name, **overrides) -> dict:
    key_fields = {
        "guid": guid,
        "type_name": type_name,
        "qualified_name": qualified_name,
    }
    return {**key_fields, "updated_at": START, **overrides}


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, TABLES.get(schema, schema)))


def write_tables(folder, **rows_by_table) -> str:
    """Write all input tables and return their directory. Unspecified tables are written empty."""
    for table_name in TABLES:
        append_table_file(folder, table_name, rows_by_table.get(table_name, []))
    return str(folder)


def append_table_file(folder, table_name: str, rows) -> None:
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename, so a running stream never reads a partial file.
    temp_file = table_dir / ".unfinished"
    pq.write_table(make_arrow_table(rows, TABLES[table_name]), temp_file)
    temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(
        tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))
    )


def values(df: DataFrame, column: str) -> list:
    return sorted(row[column] for row in collect_dicts(df.select(column)))


def find_plan_functions(*modules) -> list:
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def spy_on(monkeypatch, target, name: str, capture) -> list:
    """Patch a function or method to append ``capture(result, *args)`` to the returned list after each call."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append(capture(result, *args))
        return result

    monkeypatch.setattr(target, name, wrapper)
    return calls


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition, in ascending order."""
    return values(df.groupBy(spark_partition_id()).count(), "count")


def run_sql(tables_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that rows match, ignoring row and column order. Only double columns use a tolerance."""
    assert sorted(df.columns) == sorted(expected.column_names)
    approx_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    exact_columns = [name for name in df.columns if name not in approx_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + approx_columns]
    actual = df.toArrow().sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in approx_columns:
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), rel=1e-9
        )


def assert_matches_sql(df: DataFrame, tables_dir: str, query_name: str) -> None:
    assert_same_rows(df, run_sql(tables_dir, sql.statement(query_name)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the final adaptive (AQE) plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")
