"""Helpers for building test tables and comparing results."""

import inspect
import json
import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from stockpot.schema import JSON_KEYS, to_ddl
from stockpot.sources.tables import TABLE_SCHEMAS, table_path
from stockpot.sql import build_job_sql, prepend_ctes

START = datetime(2019, 11, 3)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Map Spark and DuckDB types to common categories. DuckDB widens integers freely, so tests with hand-computed results check widths.
_TYPE_CATEGORIES = {
    **dict.fromkeys(["int", "integer", "bigint", "hugeint"], "whole number"),
    **dict.fromkeys(["string", "varchar"], "text"),
    **dict.fromkeys(["timestamp_ntz", "timestamp"], "time"),
    **{data_type: data_type for data_type in ("boolean", "date", "double")},
}
# Tests run many tiny jobs, whose runtime is dominated by JIT compilation and spawning a process per local file.
_FAST_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-Djdk.lang.Process.launchMechanism=vfork",
]


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local SparkSession whose time zone has a DST transition on ``START``, to expose time zone dependence."""
    spark_conf = {
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        "spark.log.level": "OFF",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(_FAST_JVM_OPTIONS),
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return SparkSession.builder.master("local[4]").config(map=spark_conf).getOrCreate()


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def timestamp_at(minutes: float | None) -> datetime | None:
    return None if minutes is None else START + timedelta(minutes=minutes)


def record(record_id: int, day: int = 1, **fields: str | None) -> dict:
    """Build an archive record that arrived on the given day of October 2019."""
    return {"record_id": record_id, "arrival_date": date(2019, 10, day), **fields}


def change_event(
    event_id: int,
    url: str | None,
    changed: float | None,
    arrived: float,
    **fields: str | None,
) -> dict:
    """Build a change event. ``changed`` and ``arrived`` are offsets in minutes from ``START``."""
    return {
        "event_id": event_id,
        "url": url,
        "changed_at": timestamp_at(changed),
        "arrived_at": timestamp_at(arrived),
        **fields,
    }


def feed_line(
    line_id: int, raw_line: str, arrived: float = 0, file_id: int = 1
) -> dict:
    return {
        "line_id": line_id,
        "file_id": file_id,
        "line_no": line_id,
        "arrived_at": timestamp_at(arrived),
        "raw_line": raw_line,
    }


def json_line(**fields: str | None) -> str:
    return json.dumps({JSON_KEYS[field]: value for field, value in fields.items()})


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLE_SCHEMAS[table_name])
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(folder), table_name),
        )
    return str(folder)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    inputs: Iterable[str | None],
) -> dict:
    """Apply a column function to each input string and return a mapping from input to result."""
    df = spark.createDataFrame(
        pa.table({"text": pa.array(inputs, pa.string())})
    ).coalesce(1)
    return dict(df.select("text", column_fn("text")).collect())


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB statement with spilling disabled, so all-pairs queries on large inputs fail instead of filling the disk."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection.execute(statement)


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Query the tables in ``data_dir`` and the shared CTEs from ``stockpot.sql``, and return all rows."""
    return run_sql(data_dir, prepend_ctes(inspect.cleandoc(query))).fetchall()


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (collect_rows(actual_df), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(
    spark: SparkSession, job: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    actual_df = job(spark, data_dir)
    expected = run_sql(data_dir, build_job_sql(job))
    expected_schema = [
        (name, _TYPE_CATEGORIES[str(data_type).partition("(")[0].lower()])
        for name, data_type, *_ in expected.description
    ]
    assert [
        (name, _TYPE_CATEGORIES[data_type]) for name, data_type in actual_df.dtypes
    ] == expected_schema
    assert_same_rows(actual_df, expected.fetchall())


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.8g}" if isinstance(value, float) else str(value)
        for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
