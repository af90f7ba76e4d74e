"""Parquet tables that support upserts by key, used for catalogs and streaming job outputs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stockpot.schema import Schema
from stockpot.sources.buckets import read_bucketed, write_bucketed
from stockpot.sources.files import Folder
from stockpot.sources.tables import create_empty_table

BUCKET_BYTES = 128 * 2**20

_COMMIT_MARKER = "_complete"


class _Layer(NamedTuple):
    """A single write: one version's delta ("changes"), deltas compacted up to it ("folded"), or a full "snapshot"."""

    version: int
    kind: str
    n_buckets: int

    @property
    def name(self) -> str:
        return f"{self.version:012d}-{self.kind}-{self.n_buckets}"


class KeyedTable:
    """A merge-on-read table: a full snapshot plus versioned deltas containing only the rows of changed keys.

    All layers share the same bucketing, so lookups and upserts shuffle only the incoming batch, never
    the stored data. A layer is visible only once it has a commit marker, so an interrupted write leaves
    the table unchanged. Once ``max_updates`` deltas accumulate, they are compacted into one, or into a new
    snapshot if they have reached a quarter of the current snapshot's size. Concurrent writers are not supported.

    The bucket count starts at ``min_buckets`` (one per core by default) and grows with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        max_updates: int = 16,
        min_buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.max_updates = max_updates
        self.min_buckets = min_buckets or spark.sparkContext.defaultParallelism

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        snapshot, deltas = self._current_layers()
        return max((layer.version for layer in snapshot + deltas), default=-1)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``keys``, which must be distinct."""
        snapshot, deltas = self._current_layers()
        if keys is not None:
            lookup_keys_df = keys.select(self.keys).repartition(
                self._n_buckets(snapshot + deltas), *self.keys
            )
            return self._newest(
                self._scan(snapshot + deltas).join(
                    lookup_keys_df.hint("shuffle_hash"), self.keys
                )
            )
        changed_df = self._scan(deltas)
        unchanged_df = self._scan(snapshot).join(
            changed_df.select(self.keys).hint("shuffle_hash"), self.keys, "left_anti"
        )
        return self._newest(changed_df).unionByName(unchanged_df.drop("version"))

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot of a new table."""
        if self.version() >= 0:
            raise FileExistsError(self.folder.path)
        self._write(df, _Layer(0, "snapshot", self.min_buckets))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert rows, replacing all existing rows with matching keys.

        Streaming jobs pass their batch ID as ``version``. Versions at or below the latest committed
        version are skipped, so replays are idempotent.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        snapshot, deltas = self._current_layers()
        deltas.append(_Layer(version, "changes", self._n_buckets(snapshot + deltas)))
        self._write(df, deltas[-1])
        if len(deltas) >= self.max_updates:
            self._fold(snapshot, deltas)

    def _fold(self, snapshot: list[_Layer], deltas: list[_Layer]) -> None:
        snapshot_bytes, delta_bytes = (
            sum((self.folder / layer.name).size() for layer in layers)
            for layers in (snapshot, deltas)
        )
        if 4 * delta_bytes < snapshot_bytes:
            self._write(
                self._newest(self._scan(deltas)), max(deltas)._replace(kind="folded")
            )
        else:
            n_buckets = max(
                self.min_buckets, (snapshot_bytes + delta_bytes) // BUCKET_BYTES
            )
            max_buckets = int(
                self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
            )
            self._write(
                self.read(),
                _Layer(max(deltas).version, "snapshot", min(n_buckets, max_buckets)),
            )

    def _write(self, df: DataFrame, layer: _Layer) -> None:
        typed_columns = (
            col(name).cast(data_type) for name, data_type in self.schema.items()
        )
        versioned_df = df.select(*typed_columns, expr(f"{layer.version}L AS version"))
        write_bucketed(
            versioned_df, self.folder / layer.name, self.keys, layer.n_buckets
        )
        (self.folder / layer.name / _COMMIT_MARKER).create()

    def _current_layers(self) -> tuple[list[_Layer], list[_Layer]]:
        """Return the latest committed snapshot, if any, and the active deltas written after it."""
        deltas = []
        for folder in reversed(self.folder.children()):
            version, kind, n_buckets = folder.name.split("-")
            is_superseded = (
                deltas and deltas[-1].kind == "folded" and kind != "snapshot"
            )
            if not is_superseded and (folder / _COMMIT_MARKER).exists():
                layer = _Layer(int(version), kind, int(n_buckets))
                if kind == "snapshot":
                    return [layer], deltas
                deltas.append(layer)
        return [], deltas

    def _n_buckets(self, layers: list[_Layer]) -> int:
        return layers[0].n_buckets if layers else self.min_buckets

    def _scan(self, layers: list[_Layer]) -> DataFrame:
        schema = {**self.schema, "version": "bigint"}
        if not layers:
            return create_empty_table(self.spark, schema)
        return read_bucketed(
            [self.folder / layer.name for layer in layers],
            schema,
            self.keys,
            layers[0].n_buckets,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(*self.keys))
        return (
            df.withColumn("newest", latest_version)
            .filter("version = newest")
            .select(*self.schema)
        )
