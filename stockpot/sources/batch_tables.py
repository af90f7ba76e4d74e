"""Parquet tables that streaming jobs append micro-batches to."""

from pyspark.sql import DataFrame, SparkSession

from stockpot.schema import Schema, to_ddl
from stockpot.sources.files import Folder
from stockpot.sources.tables import create_empty_table


class BatchTable:
    """A table partitioned by batch ID for idempotent writes: a replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition."""
        df.select(*self.schema).write.mode("overwrite").parquet(
            (self.folder / f"batch={batch_id}").path
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not self.folder.exists():
            return create_empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(self.folder.path)
            .select(*self.schema)
        )
