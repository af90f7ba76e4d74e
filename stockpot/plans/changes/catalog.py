"""The recipe catalog: a persistent table with one row per recipe, updated by merging change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockpot.logs import stage
from stockpot.operators.preprocess import process_fields
from stockpot.operators.versions import get_latest_archive_records, get_latest_events
from stockpot.schema import CONTENT_FIELDS, PROCESSED_RECIPE_SCHEMA, Schema
from stockpot.sources.keyed_tables import KeyedTable
from stockpot.sources.scratch import store

CATALOG_SCHEMA: Schema = {
    "url": "string",
    "record_id": "bigint",
    "event_id": "bigint",
    "changed_at": "timestamp_ntz",
    **PROCESSED_RECIPE_SCHEMA,
}


class RecipeCatalog:
    """Recipe table keyed by url. Archive rows have a ``record_id``; event rows have ``event_id`` and ``changed_at``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, CATALOG_SCHEMA, ["url"])

    def read(self) -> DataFrame:
        """Read the current version of every recipe."""
        return self.table.read()

    def create(self, archive: DataFrame) -> None:
        """Initialize the catalog with each recipe's latest archive record."""
        with stage("starting the catalog"):
            self.table.create(
                _to_catalog_rows(get_latest_archive_records(archive, CONTENT_FIELDS))
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of change events, inserting new recipes and updating those with a newer edit.

        Only inserted and updated rows are written. The merge is idempotent and accepts batches in
        any order. An interrupted merge leaves the catalog unchanged.
        """
        with stage("merging into the catalog"):
            incoming = store(
                get_latest_events(changes, CONTENT_FIELDS), "catalog-batch"
            )
            existing = self.table.read(incoming.select("url")).filter(
                "event_id IS NOT NULL"
            )
            current_versions = existing.selectExpr(
                "url", "struct(changed_at, event_id) AS held"
            )
            upserts = incoming.join(current_versions, "url", "left").filter(
                "held IS NULL OR struct(changed_at, event_id) > held"
            )
            self.table.upsert(_to_catalog_rows(upserts))


def _to_catalog_rows(raw_df: DataFrame) -> DataFrame:
    records = process_fields(raw_df)
    missing_cols = CATALOG_SCHEMA.keys() - records.columns
    return records.withColumns(
        {name: lit(None).cast(CATALOG_SCHEMA[name]) for name in missing_cols}
    )
