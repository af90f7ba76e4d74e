"""WARC read and write tests. All fake and corrupt records are synthetic test data."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from stockpot.llm.jobs import archive_pages
from stockpot.llm.warc_reader import read_warc, resolve_revisits
from stockpot.llm.warc_writer import write_warc
from stockpot.sql import build_job_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def record(name: str, payload: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: {name}\r\ncontent-length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


FORGED_RECORD = record("forged", b"x" * 40)
# The last embedded record shares the enclosing record's terminator, so it ends on a real record boundary.
EMBEDDED_RECORDS_PAYLOAD = (FORGED_RECORD * 30)[:-4]
PAGES = [
    (n, f"http://site.example/{n}", html)
    for n, html in enumerate(
        [*EDGE_CASE_TEXTS, EMBEDDED_RECORDS_PAYLOAD.decode(), "x", "x"], -3
    )
]


@pytest.mark.parametrize(
    "member",
    [bytes, lambda data: gzip.compress(data, compresslevel=0)],
    ids=["plain", "gzip"],
)
def test_ignores_records_embedded_in_payloads_across_split_boundaries(
    spark, tmp_path, member
):
    payloads = [
        EMBEDDED_RECORDS_PAYLOAD,
        b"",
        gzip.compress(FORGED_RECORD) * 9,
        b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n",
        EMBEDDED_RECORDS_PAYLOAD,
    ]
    payloads += [b"WARC/1.1\r\n" * 99]
    records = [
        member(record(f"true-{n}", payload)) for n, payload in enumerate(payloads)
    ]
    (tmp_path / "a file.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc.gz").touch()
    expected = [
        (sum(map(len, records[:n])), f"true-{n}", payload)
        for n, payload in enumerate(payloads)
    ]
    assert_same_rows(
        read_warc(spark, str(tmp_path), split_bytes=331).select(
            "offset", "url", "payload"
        ),
        expected,
    )


def test_corrupt_record_raises_in_strict_mode_and_otherwise_skips_rest_of_file(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        record("whole", b"a") + record("cut", EMBEDDED_RECORDS_PAYLOAD)[:-500]
    )
    with pytest.raises(
        PythonException, match=f"byte {len(record('whole', b'a'))} of .*cut.warc"
    ):
        read_warc(spark, str(tmp_path)).collect()
    assert_same_rows(
        read_warc(spark, str(tmp_path), split_bytes=2000, strict=False).select("url"),
        [("whole",)],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_restores_deduplicated_payloads(spark, tmp_path, compress):
    pages = [
        *PAGES,
        PAGES[3],
        (None, None, "x"),
        (99, "a\r\nWARC-Type: b" * 99_999, generate_text(1, 50_000)),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, pages, "pages"), "payload", "digest", "record_id"
    )
    files = write_warc(pages_df, str(tmp_path), compress, file_bytes=900).collect()
    assert sum(file.n_records for file in files) == len(pages)
    assert len(files) == len(list(tmp_path.iterdir())) > 4

    records_df = read_warc(spark, str(tmp_path), split_bytes=100_000)
    assert records_df.filter("record_type = 'response'").count() == len(
        {html or "" for _, _, html in pages}
    )
    expected = [
        (
            page_id,
            (url or "about:blank").replace("\r\n", "%0D%0A"),
            (html or "").encode(),
        )
        for page_id, url, html in pages
    ]
    assert_same_rows(
        resolve_revisits(records_df).select("page_id", "url", "payload"), expected
    )


def test_writes_standard_gzip_without_deduplicating_small_payloads(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(1, "a", "long"), (2, "b", "long"), (3, "c", "x"), (4, "d", "x")],
        "pages",
    )
    write_warc(pages_df.coalesce(1), str(tmp_path), min_revisit_bytes=2)
    (archive,) = (gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir())
    assert archive.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n")
    assert archive.count(b"WARC-Type: response") == 3
    assert (
        archive.count(
            b"WARC-Payload-Digest: sha1:"
            + base64.b32encode(hashlib.sha1(b"long").digest())
        )
        == 2
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_archive_pages_matches_reference_sql(spark, tmp_path, pages):
    data_dir = write_corpus(tmp_path, pages=pages)
    assert_same_rows(
        archive_pages(spark, data_dir),
        query_corpus(data_dir, build_job_sql(archive_pages)),
    )
