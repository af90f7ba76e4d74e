"""Backfill zone partitions from input folders organized by arrival date."""

from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from stockpot.logs import stage
from stockpot.operators.feed import classify_lines
from stockpot.sources.feed import FeedZones, read_lines
from stockpot.sources.files import Folder


def find_day_folders(
    spark: SparkSession, input_folder: str, start_date: date, end_date: date
) -> dict[date, Folder]:
    """Return the existing ``YYYY/MM/DD`` folders in an inclusive date range."""
    date_range = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    folders = {
        day: Folder(spark, input_folder) / day.isoformat().replace("-", "/")
        for day in date_range
    }
    return {day: folder for day, folder in folders.items() if folder.exists()}


def backfill(
    spark: SparkSession,
    input_folder: str,
    zones: FeedZones,
    start_date: date,
    end_date: date,
) -> list[date]:
    """Overwrite both zones' partitions from ``start_date`` through ``end_date`` with the lines in ``YYYY/MM/DD``.

    Only the matching folders are read, in a single job. Partitions outside the range or without an
    input folder are left unchanged. Returns the overwritten dates.
    """
    folders = find_day_folders(spark, input_folder, start_date, end_date)
    days = list(folders)
    with stage(f"backfill of {len(days)} days from {start_date} to {end_date}"):
        if days:
            lines = read_lines(spark, [folders[day].path for day in days])
            date_path_expr = "left(substring_index(source_file, '/', -4), 10)"
            dated_lines = lines.withColumn(
                "execution_date", expr(f"date(replace({date_path_expr}, '/', '-'))")
            )
            zones.replace_days(
                classify_lines(dated_lines, zones.validated.added_columns()), days
            )
    return days
