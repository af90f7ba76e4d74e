"""Write pages to WARC archives with payload deduplication."""

import base64
import itertools
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha1,
    struct,
)

from stockpot.llm.binary_files import new_file, create_output_folder
from stockpot.llm.tasks import sanitize_text
from stockpot.llm.texts import text_slices
from stockpot.llm.warc_records import format_record
from stockpot.operators.joins import lookup_join
from stockpot.sources.scratch import store, store_with_stats

PAGE_ID_FIELD = "Stockpot-Page-ID"

# Standard WARC profile for a revisit record whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder and return the file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as a
    response record and the rest as revisit records that refer to it. Null HTML becomes an empty payload, a
    null URL becomes ``about:blank``, and null IDs sort lowest. Duplicate rows are all written, as identical
    records. Other columns are ignored.
    """
    uri = create_output_folder(pages.sparkSession, folder)
    url = coalesce(make_valid_utf8("url"), lit("about:blank")).alias("url")
    records = pages.select(
        col("page_id").cast("long"),
        url,
        sanitize_text("html").cast("binary").alias("payload"),
    )
    records = records.withColumn("digest", sha1("payload"))
    record_hash = md5(concat_ws(" ", "digest", "page_id", "url"))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = records.withColumn("record_id", record_id)

    latest_record = F.max(struct("page_id", "record_id", "url")).alias("newest")
    by_digest = records.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(latest_record, count("*").alias("n")).filter("n > 1")
    originals = duplicates.selectExpr(
        "digest", "newest.record_id AS original_id", "newest.url AS original_url"
    )
    records = lookup_join(
        records,
        store_with_stats(originals, "originals"),
        "digest",
        spread_by="record_id",
        how="left",
    )

    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files, folder=uri, date=now, compress=compress, file_bytes=file_bytes
    )
    # Sort deterministically so that a retried task writes identical files.
    sorted_records = records.sortWithinPartitions("page_id", "record_id")
    return store(
        sorted_records.mapInArrow(write_partition, "path string, n_records long"),
        "warc-files",
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    compress: bool,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in text_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    for file_index, first_page in enumerate(pages):
        path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc{'.gz' if compress else ''}"
        n_records = 0
        with new_file(path) as file:
            for page in itertools.chain([first_page], pages):
                file.write(_format_page(page, date, compress))
                n_records += 1
                if file.tell() >= file_bytes:
                    break
        yield pa.record_batch({"path": [path], "n_records": [n_records]})


def _format_page(page: dict, date: str, compress: bool) -> bytes:
    is_revisit = page["original_id"] not in (None, page["record_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if not is_revisit:
        return format_record(fields, http_header + page["payload"], compress)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": page["original_id"],
        "WARC-Refers-To-Target-URI": page["original_url"],
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, http_header, compress)
