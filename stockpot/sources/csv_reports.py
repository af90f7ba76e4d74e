"""Read and write reports as CSV files with a header."""

import re

from pyspark.sql import Column, DataFrame, SparkSession

from stockpot.schema import Schema, to_ddl
from stockpot.sources.files import Folder

# Standard CSV: escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches the files and folders created by a completed or interrupted write.
_REPORT_ENTRY_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS)(\.crc)?|_temporary")


def write_report(df: DataFrame, path: str, *order: Column | str) -> None:
    """Overwrite the report at ``path`` with a single sorted file.

    Intended for aggregates whose row count does not grow with the input, such as one row per difficulty.
    Raises ``FileExistsError`` if the folder contains anything but a report, to prevent data loss from a wrong path.
    """
    for entry in Folder(df.sparkSession, path).children():
        if not _REPORT_ENTRY_PATTERN.fullmatch(entry.name):
            raise FileExistsError(f"{path} is no report: it holds {entry.name}")
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").options(
        **_CSV_OPTIONS
    ).csv(path)


def read_report(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a published report, failing if its header or values do not match the schema."""
    reader = spark.read.schema(to_ddl(schema)).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path)
