"""Scratch storage in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from stockpot.functions.expressions import quoted
from stockpot.session import temporary_setting

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
TARGET_FILE_BYTES = 32 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """Give the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark).rstrip('/')}/stockpot-{app_id}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with its row count and uncompressed size, used to choose a join strategy."""

    rows: DataFrame
    n_rows: int
    n_bytes: int


def store(
    rows: DataFrame, prefix: str, estimated_bytes: int | None = None
) -> DataFrame:
    """Materialize a DataFrame in the shared folder and read it back.

    This truncates the lineage, so downstream steps neither recompute it nor depend on any executor.
    ``estimated_bytes`` is an upper bound on the size, used to avoid writing one small file per shuffle partition.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    _reduce_partitions(rows, estimated_bytes).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_with_stats(
    rows: DataFrame, prefix: str, estimated_bytes: int | None = None
) -> SizedTable:
    """Materialize a DataFrame like ``store``, collecting its row count and size in the same pass."""
    observation = Observation()
    row_size_sql = " + ".join(_field_size_sql(field) for field in rows.schema)
    metrics = expr("count(1) AS n_rows"), expr(
        f"coalesce(sum({row_size_sql}), 0) AS n_bytes"
    )
    stored_df = store(
        _reduce_partitions(rows, estimated_bytes).observe(observation, *metrics), prefix
    )
    return SizedTable(stored_df, **observation.get)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across outputs and unpersist it on exit. Lost partitions are recomputed."""
    # Disable in-memory compression, which is slow on free text and saves little space.
    with temporary_setting(
        rows.sparkSession, "spark.sql.inMemoryColumnarStorage.compressed", False
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _reduce_partitions(rows: DataFrame, estimated_bytes: int | None) -> DataFrame:
    if estimated_bytes is None:
        return rows
    n_files = estimated_bytes // TARGET_FILE_BYTES + 1
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_files) if 2 * n_files < n_partitions else rows


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="stockpot-")


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "16L"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return f"24L + 8L * coalesce(array_size({quoted(field.name)}), 0)"
    raise TypeError(
        f"cannot measure column {field.name} of type {field.dataType.simpleString()}"
    )
