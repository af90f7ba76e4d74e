"""Memory-mappable shards of raw token IDs for training, with constant-time lookup by document ID.

Folder layout:

- ``tokens-*.bin``: raw little-endian token IDs. Read in filename order, they contain all documents sorted by ID.
- ``index-*.mph``: a minimal perfect hash for each partition of the document IDs. Stores the pilots, then one slot
  per document with its token location and an ID fingerprint used to reject unknown IDs.
- ``manifest.json``: the token dtype, shard offsets and index partition sizes. It is written last.
"""

import itertools
import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from stockpot.llm.arrays import (
    to_binary_array,
    splitmix64_finalize,
    offsets,
    run_slices,
    slice_by_size,
)
from stockpot.llm.binary_files import new_file, create_output_folder, open_file
from stockpot.llm.perfect_hash import (
    PILOT_DTYPE,
    compute_buckets,
    find_pilots,
    pilot_count,
    compute_slots,
)
from stockpot.llm.tasks import WorkerCachedBroadcast, sanitize_text
from stockpot.llm.text_encoder import TextEncoder
from stockpot.llm.texts import BATCH_BYTES, text_slices
from stockpot.sources.files import Folder
from stockpot.sources.scratch import store_with_stats

KEYS_PER_PART = 2**15

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<u4"), ("n_tokens", "<u4")]
)
_LOCATIONS_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_SHARDS_PER_TASK = 10**6


@dataclass(frozen=True)
class TokenShards:
    """Reader for a tokenized corpus. ``shard_starts`` maps each shard to its global token offset."""

    uri: str
    id_type: str
    shard_starts: dict[int, int]
    part_sizes: list[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenShards":
        """Open the corpus in ``folder`` by reading its manifest."""
        uri = Folder(spark, folder).uri
        with open_file(f"{uri}/manifest.json") as file:
            manifest = json.loads(file.read())
        return cls(
            uri,
            manifest["id_type"],
            dict(manifest["shard_starts"]),
            manifest["part_sizes"],
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or None if not found. Reads only one pilot, one slot and the tokens."""
        location = self._locate(
            zlib.crc32(str(doc_id).encode()) % len(self.part_sizes),
            np.array([doc_id], np.int64),
        )
        return self._read(location) if len(location) else None

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up the tokens for each ``doc_id``. Unknown and null IDs are dropped; duplicates return one row each.

        Output columns: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` (little-endian
        uint32). Only document IDs and locations are shuffled, so that each file is read sequentially.
        """
        shards = WorkerCachedBroadcast(
            keys_df.sparkSession,
            TokenShards,
            self.uri,
            self.id_type,
            self.shard_starts,
            self.part_sizes,
        )
        lookup_keys_df = (
            keys_df.select(col("doc_id").cast("long"))
            .dropna()
            .withColumn("part", _index_partition_id(len(self.part_sizes)))
        )
        locations_df = (
            lookup_keys_df.repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(partial(_locate, shards), _LOCATIONS_SCHEMA)
        )
        # Set the partition count explicitly because the small size of location rows does not reflect the read cost.
        sorted_df = locations_df.repartition(
            len(self.shard_starts) or 1, "shard"
        ).sortWithinPartitions("shard", "offset")
        return sorted_df.mapInArrow(
            partial(_read, shards),
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def _locate(self, part: int, doc_ids: np.ndarray) -> pa.RecordBatch:
        n_keys = self.part_sizes[part]
        hashes = splitmix64_finalize(doc_ids)
        slots = np.zeros(len(doc_ids), _SLOT_DTYPE)
        if n_keys:
            with open_file(_index_partition_uri(self.uri, part)) as file:
                pilots = _read_items(
                    file, 0, PILOT_DTYPE, compute_buckets(hashes, n_keys)
                )
                slots = _read_items(
                    file,
                    pilot_count(n_keys) * PILOT_DTYPE.itemsize,
                    _SLOT_DTYPE,
                    compute_slots(hashes, pilots, n_keys),
                )
        is_found = (slots["fingerprint"] == hashes) & (slots["n_tokens"] > 0)
        location_columns = {
            name: slots[name][is_found].astype(np.int64)
            for name in ("shard", "offset", "n_tokens")
        }
        return pa.record_batch({"doc_id": doc_ids[is_found], **location_columns})

    def _read(self, places: pa.RecordBatch) -> np.ndarray:
        """Read the token IDs at the given locations in one shard, coalescing adjacent ranges into a single read."""
        starts = places["offset"].to_numpy()
        lengths = places["n_tokens"].to_numpy()
        bytes_per_token = np.dtype(self.id_type).itemsize
        with open_file(_shard_uri(self.uri, places["shard"][0].as_py())) as file:
            contiguous_runs = (
                run for _, run in run_slices(starts - offsets(lengths)[:-1])
            )
            chunks = [
                file.read_at(
                    lengths[run].sum() * bytes_per_token,
                    starts[run.start] * bytes_per_token,
                )
                for run in contiguous_runs
            ]
        return np.frombuffer(b"".join(chunks), self.id_type)


def write_token_shards(
    docs_df: DataFrame, folder: str, encoder: TextEncoder, shard_bytes: int = 2**28
) -> TokenShards:
    """Tokenize each ``text`` in full and write the token IDs to a new folder, sorted by ``doc_id``.

    Null text is treated as empty and produces only the end token. Rows with a null ID are dropped, and duplicate
    IDs keep the text that sorts first. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs_df.sparkSession
    uri = create_output_folder(spark, folder)
    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter("doc_id IS NOT NULL")
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_shards = partial(
        _write_shards, uri=uri, encoder=encoder, shard_bytes=shard_bytes
    )
    locations = store_with_stats(
        sorted_df.mapInArrow(write_shards, _LOCATIONS_SCHEMA), "token-places"
    )

    def write_index_partition(partition_locations: pa.Table) -> pa.Table:
        return _write_index_partition(partition_locations, uri)

    n_partitions = locations.n_rows // KEYS_PER_PART + 1
    grouped_locations = locations.rows.withColumn(
        "part", _index_partition_id(n_partitions)
    ).groupBy("part")
    # Safe to collect: the manifest has only one entry per file.
    partition_sizes = dict(
        grouped_locations.applyInArrow(
            write_index_partition, "part long, n_keys long"
        ).collect()
    )
    shard_sizes = dict(
        sorted(locations.rows.groupBy("shard").sum("n_tokens").collect())
    )
    manifest = {
        "id_type": encoder.id_type,
        "shard_starts": list(
            zip(shard_sizes, itertools.accumulate(shard_sizes.values(), initial=0))
        ),
        "part_sizes": [
            partition_sizes.get(partition_id, 0) for partition_id in range(n_partitions)
        ],
    }
    with new_file(f"{uri}/manifest.json") as file:
        file.write(json.dumps(manifest).encode())
    return TokenShards.open(spark, folder)


def _index_partition_id(n_partitions: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_partitions


def _shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/tokens-{shard:014d}.bin"


def _index_partition_uri(folder: str, part: int) -> str:
    return f"{folder}/index-{part:07d}.mph"


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[tuple[int, bytes]]:
    prev_doc_id = None
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        for doc_id, token_ids in zip(
            docs["doc_id"].to_pylist(), encoder.encode(docs["text"])
        ):
            if doc_id != prev_doc_id:
                yield doc_id, token_ids
            prev_doc_id = doc_id


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: TextEncoder, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    documents = _encode_documents(batches, encoder)
    bytes_per_token = np.dtype(encoder.id_type).itemsize
    for shard, first_doc in enumerate(
        documents, TaskContext.get().partitionId() * _SHARDS_PER_TASK
    ):
        locations = []
        with new_file(_shard_uri(uri, shard)) as file:
            for doc_id, token_ids in itertools.chain([first_doc], documents):
                locations.append(
                    (
                        doc_id,
                        shard,
                        file.tell() // bytes_per_token,
                        len(token_ids) // bytes_per_token,
                    )
                )
                file.write(token_ids)
                if file.tell() >= shard_bytes:
                    break
        yield pa.record_batch(
            list(zip(*locations)), names=["doc_id", "shard", "offset", "n_tokens"]
        )


def _write_index_partition(places: pa.Table, uri: str) -> pa.Table:
    places = places.sort_by("doc_id")
    partition_id = places["part"][0].as_py()
    hashes = splitmix64_finalize(places["doc_id"].to_numpy())
    pilots = find_pilots(hashes)
    slot_indices = compute_slots(
        hashes, pilots[compute_buckets(hashes, len(hashes))], len(hashes)
    )
    slots = np.empty(len(hashes), _SLOT_DTYPE)
    slots["fingerprint"][slot_indices] = hashes
    for name in ("shard", "offset", "n_tokens"):
        slots[name][slot_indices] = (
            places[name].cast(pa.from_numpy_dtype(_SLOT_DTYPE[name])).to_numpy()
        )
    with new_file(_index_partition_uri(uri, partition_id)) as file:
        file.write(pilots.tobytes() + slots.tobytes())
    return pa.table({"part": [partition_id], "n_keys": [len(hashes)]})


def _read_items(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Return the elements of an on-disk array at ``indices``, reading only the byte range that spans them."""
    min_index = indices.min()
    max_index = indices.max()
    buffer = file.read_at(
        (max_index - min_index + 1) * dtype.itemsize,
        base_offset + min_index * dtype.itemsize,
    )
    return np.frombuffer(buffer, dtype)[indices - min_index]


def _locate(
    shards: WorkerCachedBroadcast[TokenShards], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for partition_id, run in run_slices(batch["part"].to_numpy()):
            yield shards.get()._locate(partition_id, batch["doc_id"][run].to_numpy())


def _read(
    shards: WorkerCachedBroadcast[TokenShards], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, run in run_slices(batch["shard"].to_numpy()):
            for row_slice in slice_by_size(
                batch["n_tokens"][run].to_numpy(), BATCH_BYTES // 4
            ):
                locations = batch[run][row_slice]
                token_ids = to_binary_array(
                    shards.get()._read(locations).astype("<u4"),
                    locations["n_tokens"].to_numpy(),
                )
                starts = (
                    shards.get().shard_starts[shard] + locations["offset"].to_numpy()
                )
                columns = [
                    locations["doc_id"],
                    starts,
                    locations["n_tokens"],
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "token_ids"]
                )
