"""Read WARC archives in parallel byte-range splits, without an index, by validating the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so
tasks first emit every candidate with the offset of its successor. The valid records are those
reachable from the start of the file. They are found by pointer jumping: first within each
split, then across splits with O(log n) joins, where n is the number of splits per file.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from stockpot.llm.binary_files import open_file
from stockpot.llm.tasks import to_record_batch
from stockpot.llm.texts import BATCH_BYTES
from stockpot.llm.warc_records import WarcRecord, WarcSplit
from stockpot.llm.warc_writer import PAGE_ID_FIELD
from stockpot.operators.joins import lookup_join
from stockpot.sources.scratch import store, store_with_stats

_RECORDS_SCHEMA = (
    "path string, offset long, record_type string, record_id string, page_id long, url string, "
    "original_id string, payload binary"
)


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 4 * 2**20, strict: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder into a DataFrame with one row per record.

    Output columns: ``path``, ``offset``, ``record_type``, ``record_id``, ``page_id``, ``url``, ``original_id`` (the
    record a revisit refers to) and the raw ``payload``. Missing fields are null, and empty files produce no rows.
    A corrupt or truncated record raises an error if ``strict``; otherwise the rest of its file is skipped.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits_df = files_df.filter("length > 0").select("path", "length", split_starts)
    splits_df = splits_df.select(
        "path", "start", least(col("start") + split_bytes, "length").alias("end")
    )
    n_splits, max_start = splits_df.agg(
        count("*"), coalesce(F.max("start"), lit(0))
    ).first()
    n_partitions = max(
        n_splits // 16, min(n_splits, spark.sparkContext.defaultParallelism), 1
    )

    schema = "path string, offset long, successor long, exit long"
    candidates_df = store(
        splits_df.repartition(n_partitions).mapInArrow(_find_candidates, schema),
        "warc-candidates",
    )
    entry_offsets_df = _find_split_entry_offsets(
        candidates_df, splits_df, n_jumps=(max_start // split_bytes).bit_length()
    )
    read_ranges_df = entry_offsets_df.withColumn(
        "start", expr(f"offset - offset % {split_bytes}")
    ).join(splits_df, ["path", "start"])
    return read_ranges_df.repartition(n_partitions).mapInArrow(
        partial(_read_records, strict=strict), _RECORDS_SCHEMA
    )


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from its original record and add the original's page ID as ``refers_to``.

    These columns are null if the original is not in the input. Other records keep their values, with a null ``refers_to``.
    """
    records_df = store(records_df.drop("refers_to"), "warc-records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    referenced_ids = store_with_stats(
        records_df.filter(is_revisit).select("original_id").distinct(),
        "warc-references",
    )
    non_revisits_df = records_df.filter(~is_revisit).selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *columns
    )
    originals_df = lookup_join(
        non_revisits_df, referenced_ids, "original_id", spread_by="refers_to"
    ).dropDuplicates(["original_id"])
    revisits_df = records_df.filter(is_revisit).drop(*columns)
    resolved_df = lookup_join(
        revisits_df,
        store_with_stats(originals_df, "originals"),
        "original_id",
        "record_id",
        how="left",
    )
    return records_df.filter(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _find_split_entry_offsets(
    candidates_df: DataFrame, splits_df: DataFrame, n_jumps: int
) -> DataFrame:
    """Return the ``path`` and first ``offset`` in each split that is reachable from the start of the file."""
    join_keys = ["path", "offset"]
    reachable_df = splits_df.filter("start = 0").selectExpr("path", "start AS offset")
    # A candidate can only be an entry point if it starts the file or is pointed to from another split.
    targets_df = reachable_df.union(
        candidates_df.selectExpr("path", "exit AS offset").distinct()
    )
    jumps_df = (
        candidates_df.join(targets_df, join_keys, "left_semi")
        .filter("exit IS NOT NULL")
        .select(*join_keys, "exit")
    )
    for _ in range(n_jumps):
        jumps_df = store(jumps_df, "warc-jumps")
        reachable_df = store(
            reachable_df.union(
                reachable_df.join(jumps_df, join_keys).select("path", "exit")
            ),
            "warc-entries",
        )
        next_jumps_df = jumps_df.selectExpr(
            "path", "offset AS exit", "exit AS later_exit"
        )
        jumps_df = jumps_df.join(next_jumps_df, ["path", "exit"]).selectExpr(
            *join_keys, "later_exit AS exit"
        )
    return reachable_df


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's successor and the ``exit`` offset where its chain leaves the split (null if broken)."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        with open_file(split["path"]) as file:
            candidates = sorted(
                WarcSplit(file, split["start"], split["end"]).candidates()
            )
        if not candidates:
            continue
        offsets, successors = np.array(candidates).T
        successor_indices = np.minimum(
            np.searchsorted(offsets, successors), len(candidates) - 1
        )
        tail_indices = np.where(
            offsets[successor_indices] == successors,
            successor_indices,
            np.arange(len(candidates)),
        )
        for _ in range(len(candidates).bit_length()):
            tail_indices = tail_indices[tail_indices]
        exit_offsets = pa.array(
            successors[tail_indices], mask=successors[tail_indices] < split["end"]
        )
        paths = pa.repeat(split["path"], len(candidates))
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets,
                "successor": successors,
                "exit": exit_offsets,
            }
        )


def _read_records(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for read_range in (row for batch in batches for row in batch.to_pylist()):
        with open_file(read_range["path"]) as file:
            offset = read_range["offset"]
            split = WarcSplit(file, offset, read_range["end"])
            while offset < read_range["end"] and (record := split.record(offset)):
                rows.append(_record_to_row(read_range["path"], offset, record))
                offset, buffered_bytes = (
                    record.end,
                    buffered_bytes + len(record.payload) + 1024,
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield to_record_batch(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        if strict and offset < read_range["end"]:
            raise ValueError(
                f"no complete WARC record starts at byte {offset} of {read_range['path']}"
            )
    yield to_record_batch(rows, _RECORDS_SCHEMA)


def _record_to_row(path: str, offset: int, record: WarcRecord) -> dict:
    get_field = record.fields.get
    page_id = get_field(PAGE_ID_FIELD.lower())
    return {
        "path": path,
        "offset": offset,
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "page_id": int(page_id) if page_id else None,
        "url": get_field("warc-target-uri"),
        "original_id": get_field("warc-refers-to"),
        "payload": record.payload,
    }
