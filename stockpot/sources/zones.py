"""Data zones: Parquet directories of processed records, partitioned by execution date.

A zone is laid out as ``execution_date=<day>/load=<name>/part-*.parquet`` and can be read by any
Parquet reader. A load is the output of one batch. Rewriting a load overwrites it, which makes
batch replays idempotent. A zone supports one writer at a time, and reads have no side effects.
"""

import uuid
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract

from stockpot.schema import VALIDATED_RECORD_SCHEMA, Schema, to_ddl
from stockpot.sources.files import Folder
from stockpot.sources.tables import create_empty_table

LOAD_COLUMN = "load"
_PARTITION_PREFIX = "execution_date="


class SchemaMismatchError(ValueError):
    """Raised when a zone's files do not match its expected schema."""


class Zone:
    """A zone directory. ``schema`` is its initial schema and must list ``execution_date`` last."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema = VALIDATED_RECORD_SCHEMA
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._base_schema = schema
        self._additions = self.folder / "_added_columns"
        self._staged = self.folder / "_staged"
        self._replaced = self.folder / "_replaced"

    @property
    def schema(self) -> Schema:
        """The current schema, including columns added after the zone was created."""
        *fields, partition_field = self._base_schema.items()
        return dict(
            [
                *fields,
                *((name, "string") for name in self.added_columns()),
                partition_field,
            ]
        )

    def added_columns(self) -> list[str]:
        """List the string columns added by ``add_column``, in order."""
        return [entry.name.partition("-")[2] for entry in self._additions.children()]

    def add_column(self, name: str) -> None:
        """Add a string column unless already added. Data files are not rewritten, so it is null for existing rows."""
        added = self.added_columns()
        if name not in added:
            (self._additions / f"{len(added):04d}-{name}").create()

    def days(self) -> list[date]:
        """List the execution dates that have a partition."""
        names = {
            folder.name for folder in self.folder.children() + self._half_swapped()
        }
        return [
            _parse_partition_date(name)
            for name in sorted(names)
            if name.startswith(_PARTITION_PREFIX)
        ]

    def read(
        self, days: Iterable[date] | None = None, except_load: str | None = None
    ) -> DataFrame:
        """Read the whole zone, or list and scan only the partitions for ``days``. Missing paths yield no rows."""
        schema = self.schema
        requested = None if days is None else set(map(_format_partition_name, days))
        live_dirs = (
            [self.folder]
            if requested is None
            else [self.folder / partition for partition in requested]
        )
        sources = [
            (self.folder, [folder.path for folder in live_dirs if folder.exists()])
        ]
        sources += [
            (day.parent, [day.path])
            for day in self._half_swapped()
            if requested is None or day.name in requested
        ]
        reader = self.spark.read.schema(to_ddl({**schema, LOAD_COLUMN: "string"}))
        scans = [
            reader.option("basePath", base.path).parquet(*paths)
            for base, paths in sources
            if paths
        ]
        if not scans:
            return create_empty_table(self.spark, schema)
        df = reduce(DataFrame.unionByName, scans)
        return (
            df.filter(col(LOAD_COLUMN) != except_load) if except_load else df
        ).select(*schema)

    def file_counts(self) -> DataFrame:
        """Return ``n_files`` and ``n_bytes`` per execution date. Uses a file listing, so files with no rows count."""
        if not self.folder.exists():
            return create_empty_table(
                self.spark,
                {"execution_date": "date", "n_files": "bigint", "n_bytes": "bigint"},
            )
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        day = (
            regexp_extract("path", f"/{_PARTITION_PREFIX}([^/]+)/[^/]+/[^/]+$", 1)
            .cast("date")
            .alias("execution_date")
        )
        aggregations = expr("count(1) AS n_files"), expr("sum(length) AS n_bytes")
        return reader.load(self.folder.path).groupBy(day).agg(*aggregations)

    def write_load(self, df: DataFrame, load: str) -> None:
        """Write ``df`` as a named load, overwriting the output of any previous attempt at that load."""
        self.finish_swaps()
        writer = self._writer(df, load).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.folder.path)

    def write_day(self, df: DataFrame, day: date, load: str) -> None:
        """Write or overwrite a load directly in a single date partition, without sorting."""
        self.finish_swaps()
        output_df = self._with_added(df).select(
            [column for column in self.schema if column != "execution_date"]
        )
        output_df.write.mode("overwrite").parquet(
            (self.folder / _format_partition_name(day) / f"{LOAD_COLUMN}={load}").path
        )

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``, which may itself read from those partitions.

        All new files are staged before the first partition is swapped, and each swap takes two renames. If a swap
        is interrupted between them, readers use the staged files and the next writer completes it. Nothing is
        deleted: the old files remain in ``_replaced``, hidden from readers, and can be restored.
        """
        self.finish_swaps()
        load = f"rewrite-{uuid.uuid4().hex}"
        self._writer(df, load).parquet((self._staged / load).path)
        for partition in map(_format_partition_name, sorted(set(days))):
            live_dir = self.folder / partition
            backup_dir = self._replaced / load / partition
            if live_dir.exists():
                live_dir.move_to(backup_dir)
            self._move_in(load, partition)
        (self._staged / load).move_to(self._replaced / load / "_finished")

    def remove_days(self, days: Iterable[date]) -> None:
        """Drop the partitions for ``days``. Their files are retained in ``_replaced``."""
        if existing_days := set(days) & set(self.days()):
            self.replace_days(
                create_empty_table(self.spark, self.schema), existing_days
            )

    def finish_swaps(self) -> None:
        """Complete any interrupted partition swaps. Only the zone's writer may call this."""
        for partition_dir in self._half_swapped():
            self._move_in(partition_dir.parent.name, partition_dir.name)

    def check_schema(self) -> None:
        """Raise ``SchemaMismatchError`` if the stored files do not match the zone's schema."""
        if not self.days():
            return
        actual = dict(
            self.spark.read.option("mergeSchema", True)
            .parquet(self.folder.path)
            .drop(LOAD_COLUMN)
            .dtypes
        )
        if not self._base_schema.items() <= actual.items() <= self.schema.items():
            raise SchemaMismatchError(
                f"{self.folder.path} holds ({to_ddl(actual)}), not ({to_ddl(self.schema)})"
            )

    def _writer(self, df: DataFrame, load: str):
        output_df = self._with_added(df).select(
            *self.schema, lit(load).alias(LOAD_COLUMN)
        )
        return output_df.write.partitionBy("execution_date", LOAD_COLUMN)

    def _with_added(self, df: DataFrame) -> DataFrame:
        """Fill added columns missing from ``df`` with nulls, so writers on an older schema still work."""
        missing_columns = (
            name for name in self.added_columns() if name not in df.columns
        )
        return df.select(
            "*", *(lit(None).cast("string").alias(name) for name in missing_columns)
        )

    def _move_in(self, load: str, partition: str) -> None:
        relative_path = f"{partition}/{LOAD_COLUMN}={load}"
        if (self._staged / load / relative_path).exists():
            (self._staged / load / relative_path).move_to(self.folder / relative_path)

    def _half_swapped(self) -> list[Folder]:
        """List partitions with an interrupted swap: the old files are moved out, but the new files are still staged."""
        return [
            staging_dir / partition_dir.name
            for staging_dir in self._staged.children()
            for partition_dir in (self._replaced / staging_dir.name).children()
            if (
                staging_dir / partition_dir.name / f"{LOAD_COLUMN}={staging_dir.name}"
            ).exists()
        ]


def rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance rows by execution date to avoid writing many small files.

    Spark splits skewed partitions and coalesces small ones, unless the result is cached.
    """
    return df.hint("rebalance", "execution_date")


def _format_partition_name(day: date) -> str:
    return _PARTITION_PREFIX + day.isoformat()


def _parse_partition_date(partition: str) -> date:
    return date.fromisoformat(partition.removeprefix(_PARTITION_PREFIX))
