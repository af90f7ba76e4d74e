"""Structured Streaming file sources for landing folders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stockpot.schema import to_ddl
from stockpot.sources.tables import TABLE_SCHEMAS


@dataclass(frozen=True)
class BatchLimit:
    """Input limit per micro-batch: ``files`` files if set, otherwise approximately ``size`` bytes."""

    size: int = 256 * 2**30
    files: int | None = None


def create_file_stream_reader(
    spark: SparkSession, limit: BatchLimit
) -> DataStreamReader:
    """Create a stream reader that lists files recursively and processes each one once, oldest first."""
    limit_options = (
        {"maxFilesPerTrigger": limit.files}
        if limit.files
        else {"maxBytesPerTrigger": limit.size}
    )
    # Raise maxFileAge: by default, Spark silently skips files over a week older than the latest one it has seen.
    return spark.readStream.options(
        **limit_options, maxFileAge="36500d", recursiveFileLookup=True
    )


def stream_table(
    spark: SparkSession, folder: str, table_name: str, limit: BatchLimit = BatchLimit()
) -> DataFrame:
    """Stream a folder of Parquet files using the schema of the given input table."""
    return (
        create_file_stream_reader(spark, limit)
        .schema(to_ddl(TABLE_SCHEMAS[table_name]))
        .parquet(folder)
    )
