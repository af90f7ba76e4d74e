"""Helpers for running Python functions on row batches, with state initialized once per worker."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)

from stockpot.functions.expressions import quoted
from stockpot.llm.texts import BATCH_BYTES, text_slices
from stockpot.session import temporary_setting

T = TypeVar("T")

_ARROW_TYPES = {
    "binary": pa.binary(),
    "double": pa.float64(),
    "long": pa.int64(),
    "string": pa.string(),
}


class WorkerCachedBroadcast(Generic[T]):
    """Broadcasts plain data and lazily builds an object from it, which each Python worker caches across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *data: object):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"data": data})

    def get(self) -> T:
        """Return this worker's cached object, building it on first use."""
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]


def sanitize_text(column: str = "text") -> Column:
    """Return the column as text, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in batches of about ``batch_bytes`` bytes."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_slices(texts, batch_bytes):
                yield func(texts[batch_slice])

    return arrow_udf(apply, schema)(text_col)


def to_record_batch(rows: list[tuple] | list[dict], schema: str) -> pa.RecordBatch:
    """Build a record batch for a flat schema such as "id long, name string". Missing dict keys become null."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any columns with the same names. The struct is evaluated once."""
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        fields
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete each write's shuffle files as soon as it finishes, not at the next garbage collection."""
    return temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def compute_num_groups(
    spark: SparkSession, total_size: int, max_group_size: int
) -> int:
    """Return a group count that keeps groups within ``max_group_size`` and is at least the shuffle partition count."""
    return max(
        -(-total_size // max_group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
