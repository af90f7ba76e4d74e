"""Load the archive into a zone partitioned by arrival date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockpot.logs import stage
from stockpot.operators.preprocess import process_fields
from stockpot.schema import VALIDATED_RECORD_SCHEMA, Schema
from stockpot.sources.scratch import new_scratch_path
from stockpot.sources.tables import read_table
from stockpot.sources.zones import Zone, rebalance_by_date

ARCHIVE_RECORD_SCHEMA: Schema = {"record_id": "bigint", **VALIDATED_RECORD_SCHEMA}


def process_archive(archive: DataFrame) -> DataFrame:
    """Process archive rows, using the arrival date as the execution date."""
    return rebalance_by_date(
        process_fields(archive.withColumnRenamed("arrival_date", "execution_date"))
    )


def store_archive(
    spark: SparkSession, data_dir: str, zone_path: str | None = None
) -> Zone:
    """Write the full processed archive to a zone. The write is idempotent."""
    zone = Zone(
        spark,
        zone_path or new_scratch_path(spark, "archive-zone"),
        ARCHIVE_RECORD_SCHEMA,
    )
    with stage("storing the archive"):
        zone.write_load(
            process_archive(read_table(spark, data_dir, "recipe_archive")), "archive"
        )
    return zone


def read_execution_day(
    spark: SparkSession, data_dir: str, day: date, zone_path: str | None = None
) -> DataFrame:
    """Write the archive to a zone and read back one execution date, scanning only that partition."""
    return store_archive(spark, data_dir, zone_path).read([day])
