"""Classify incoming feed records as new, changed or unchanged relative to the archive."""

from pyspark.sql import DataFrame

from stockpot.functions.text import fingerprint
from stockpot.operators.feed import parse_lines
from stockpot.operators.joins import lookup_join
from stockpot.operators.preprocess import process_fields
from stockpot.operators.versions import ARCHIVE_ORDER, get_latest_per_url
from stockpot.schema import CONTENT_FIELDS, Schema
from stockpot.sources.batch_tables import BatchTable
from stockpot.sources.keyed_tables import KeyedTable
from stockpot.sources.scratch import store, store_with_stats
from stockpot.streaming.runs import run_available_now

STATUS_SCHEMA: Schema = {
    "line_id": "bigint",
    "url": "string",
    "status": "string",
    "record_id": "bigint",
    "minutes_change": "double",
}
_INDEX_SCHEMA: Schema = {
    "url": "string",
    "record_id": "bigint",
    "archived_content": "binary",
    "archived_minutes": "double",
}
_STATUS_SQL = "CASE WHEN record_id IS NULL THEN 'new' WHEN content = archived_content THEN 'unchanged' ELSE 'changed' END"


def compare_with_archive(
    lines: DataFrame, folder: str, archive: DataFrame
) -> DataFrame:
    """Append a status to ``<folder>/statuses`` for each feed record with a URL, and return all statuses.

    A record is "new", "changed" or "unchanged" relative to the latest archive record for its URL. The archive
    is static, so only the first run reads it, storing a fingerprint and total cook time per URL in
    ``<folder>/archive_index``. The index is bucketed by URL to avoid shuffling it in each batch.
    """
    spark = lines.sparkSession
    status_table = BatchTable(spark, f"{folder}/statuses", STATUS_SCHEMA)
    index = KeyedTable(spark, f"{folder}/archive_index", _INDEX_SCHEMA, ["url"])
    if index.version() < 0:
        latest_df = get_latest_per_url(
            _process_and_fingerprint(archive),
            ARCHIVE_ORDER,
            ["content", "total_cook_time"],
        )
        index.create(
            latest_df.withColumnsRenamed(
                {"content": "archived_content", "total_cook_time": "archived_minutes"}
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed_df = store(batch_df, "feed-batch")
        archived_df = store_with_stats(
            index.read(feed_df.select("url").distinct()), "archived-versions"
        )
        joined_df = lookup_join(
            feed_df, archived_df, "url", spread_by="line_id", how="left"
        )
        status_df = joined_df.selectExpr(
            "*",
            f"{_STATUS_SQL} AS status",
            "total_cook_time - archived_minutes AS minutes_change",
        )
        status_table.append(status_df, batch_id)

    records_df = _process_and_fingerprint(parse_lines(lines)).select(
        "line_id", "url", "content", "total_cook_time"
    )
    run_available_now(
        records_df, "feed against archive", f"{folder}/checkpoint", process_batch
    )
    return status_table.read()


def _process_and_fingerprint(raw_df: DataFrame) -> DataFrame:
    return process_fields(raw_df.filter("url != ''")).withColumn(
        "content", fingerprint(*CONTENT_FIELDS)
    )
