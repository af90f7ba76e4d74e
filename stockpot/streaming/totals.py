"""Incremental totals per period. Unlike streaming state, they need no watermark, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from stockpot.sources.keyed_tables import KeyedTable


def increment_totals(table: KeyedTable, increments_df: DataFrame) -> DataFrame:
    """Return updated totals for the keys in ``increments_df`` by adding its non-key columns to the stored values."""
    sums = [
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in table.keys
    ]
    stored_df = table.read().select(
        *increments_df.columns, lit(False).alias("is_added")
    )
    union_df = increments_df.withColumn("is_added", lit(True)).union(stored_df)
    return (
        union_df.groupBy(table.keys)
        .agg(*sums, expr("any(is_added) AS touched"))
        .filter("touched")
        .drop("touched")
    )
