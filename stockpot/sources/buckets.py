"""Bucketed Parquet folders that Spark can join on the bucket key without shuffling them.

Spark only tracks bucketing in its catalog. Each folder is registered as an external table just long
enough to plan a read or write, so no catalog metadata needs to be persisted.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stockpot.functions.expressions import quoted, quote_sql_string
from stockpot.schema import Schema, to_ddl
from stockpot.sources.files import Folder


def write_bucketed(
    df: DataFrame, folder: Folder, keys: Sequence[str], n_buckets: int
) -> None:
    """Write one file per bucket, overwriting any output from a previous attempt."""
    writer = df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
    with _temporary_table(folder.spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", mode="overwrite", path=folder.uri
        )


def read_bucketed(
    folders: Sequence[Folder], schema: Schema, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read sibling folders in a single scan. They must have the same bucket keys and bucket count."""
    parent = folders[0].parent
    bucket_spec = (
        f"CLUSTERED BY ({', '.join(map(quoted, keys))}) INTO {n_buckets} BUCKETS"
    )
    location = quote_sql_string(
        parent.uri + "/{" + ",".join(folder.name for folder in folders) + "}"
    )
    with _temporary_table(parent.spark) as table_name:
        parent.spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(schema)}) USING parquet {bucket_spec} LOCATION {location}"
        )
        return parent.spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"stockpot_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
