"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockpot.schema import RAW_RECIPE_SCHEMA, Schema, to_ddl

TABLE_SCHEMAS: dict[str, Schema] = {
    "recipe_archive": {
        "record_id": "bigint",
        "arrival_date": "date",
        **RAW_RECIPE_SCHEMA,
    },
    "recipe_changes": {
        "event_id": "bigint",
        "changed_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
        **RAW_RECIPE_SCHEMA,
    },
    "feed_lines": {
        "line_id": "bigint",
        "file_id": "bigint",
        "line_no": "bigint",
        "arrived_at": "timestamp_ntz",
        "raw_line": "string",
    },
    "feed_files": {
        "file_id": "bigint",
        "file_path": "string",
        "sent_at": "timestamp_ntz",
        "declared_lines": "bigint",
    },
    "ingredient_keywords": {
        "keyword_id": "bigint",
        "keyword": "string",
        "parent_id": "bigint",
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data directory."""
    return read_table_at(spark, table_path(data_dir, name), name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input table from ``path``, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)


def create_empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: Schema
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    if not rows:
        return create_empty_table(spark, schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=list(schema)), to_ddl(schema)
    )
