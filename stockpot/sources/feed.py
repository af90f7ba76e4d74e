"""Readers for the JSON Lines feed, and the validated and corrupted zones its records are routed to."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockpot.schema import CORRUPTED_RECORD_SCHEMA, VALIDATED_RECORD_SCHEMA
from stockpot.sources.scratch import cached
from stockpot.sources.streams import BatchLimit, create_file_stream_reader
from stockpot.sources.zones import Zone, rebalance_by_date

# Read lines as text and parse them later. Spark's JSON reader would expand a top-level array into
# any number of rows, which would break line-level reconciliation.
_LINE_SEPARATOR = "\n"
_LINE_COLUMNS = ("value AS raw_line", "_metadata.file_path AS source_file")

_IS_VALIDATED = "reason IS NULL"
_IS_CORRUPTED = "reason IS NOT NULL"


def stream_lines(
    spark: SparkSession, folder: str, limit: BatchLimit = BatchLimit()
) -> DataFrame:
    """Stream each ``raw_line`` and its ``source_file`` from a folder and its subfolders."""
    return (
        create_file_stream_reader(spark, limit)
        .text(folder, lineSep=_LINE_SEPARATOR)
        .selectExpr(*_LINE_COLUMNS)
    )


def read_lines(
    spark: SparkSession, folders: Sequence[str], recursive: bool = False
) -> DataFrame:
    """Read each ``raw_line`` and its ``source_file`` from the given folders, including subfolders if ``recursive``."""
    lines_df = spark.read.text(
        list(folders), lineSep=_LINE_SEPARATOR, recursiveFileLookup=recursive
    )
    return lines_df.selectExpr(*_LINE_COLUMNS)


class FeedZones:
    """Route feed records to the validated and corrupted zones.

    The input must be classified lines with a ``source_file`` column. It is cached to avoid recomputing it per zone.
    ``salvaged`` holds a copy of the validated records recovered from corrupted lines, which have no source line of their own.
    """

    def __init__(self, spark: SparkSession, validated_path: str, corrupted_path: str):
        self.validated = Zone(spark, validated_path, VALIDATED_RECORD_SCHEMA)
        self.corrupted = Zone(spark, corrupted_path, CORRUPTED_RECORD_SCHEMA)
        self.salvaged = Zone(
            spark, f"{corrupted_path}/_repairs/salvaged", VALIDATED_RECORD_SCHEMA
        )

    def write_day(self, df: DataFrame, day: date, load_id: str) -> None:
        """Write a load to one date partition, overwriting any previous attempt at the same load."""
        with cached(df):
            self.validated.write_day(df.filter(_IS_VALIDATED), day, load_id)
            # Rebalance to avoid small files, since each task has only a few corrupted rows.
            self.corrupted.write_day(
                df.filter(_IS_CORRUPTED).hint("rebalance"), day, load_id
            )

    def write_load(self, df: DataFrame, load_id: str) -> None:
        """Write a load like ``write_day``, partitioned by each record's ``execution_date``. Input may be unsorted."""
        with cached(df):
            self.validated.write_load(
                rebalance_by_date(df.filter(_IS_VALIDATED)), load_id
            )
            self.corrupted.write_load(
                rebalance_by_date(df.filter(_IS_CORRUPTED)), load_id
            )

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the given date partitions. Expects records read from files with one ``execution_date`` each."""
        with cached(df):
            self.validated.replace_days(df.filter(_IS_VALIDATED), days)
            self.corrupted.replace_days(
                rebalance_by_date(df.filter(_IS_CORRUPTED)), days
            )
        self.salvaged.remove_days(days)
