"""Tests for WARC round trips, third-party archives and corrupt archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from larder.llm import warc
from larder.llm.warc_format import gzip_record, read_records
from tests.llm import corpora
from tests.llm.corpora import make_df
from tests.support.rows import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(header: str, block: bytes, length: int | None = None) -> bytes:
    length = len(block) if length is None else length
    header_bytes = f"WARC/1.0\r\n{header}\r\ncontent-length: {length}\r\n\r\n".encode()
    return gzip.compress(header_bytes + block + b"\r\n\r\n")


def read(*members: bytes):
    return list(read_records(io.BytesIO(b"".join(members))))


def test_round_trip_stores_duplicate_payloads_as_revisits(spark, tmp_path):
    at_threshold = "é" * 50
    small = "x" * 99
    large = corpora.text("large", 400_000)
    embedded_framing = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    # (page_id, payload, expected refers_to)
    pages = [
        (5, at_threshold, -3),
        (-3, at_threshold, None),
        (-3, at_threshold, None),
        (None, at_threshold, -3),
    ]
    pages += [(6, small, None), (7, small, None), (8, None, None), (9, "", None)]
    pages += [
        (10, large, None),
        (11, large, 10),
        (11, large, 10),
        (None, embedded_framing, None),
    ]
    urls = [None, "http://a.example/x y\r\nWARC-Type: z", "http://a.example/ü"]
    rows = [(page_id, urls[i // 4], html) for i, (page_id, html, _) in enumerate(pages)]
    pages_df = corpora.with_clashing_columns(
        make_df(spark, rows, PAGE_SCHEMA), "digest", "payload"
    )
    folder = tmp_path / "new archives"
    archives = warc.write_warc(pages_df, str(folder), archive_bytes=1000)
    assert (
        sum(row.records for row in archives.collect())
        == len(pages)
        > archives.count()
        > 1
    )

    records = warc.read_warc(warc.list_archives(spark, str(folder)))
    expected = []
    for page_id, html, refers_to in pages:
        payload = (html or "").encode()
        type_and_payload = (
            ("response", payload) if refers_to is None else ("revisit", b"")
        )
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (page_id, len(payload), digest, refers_to, *type_and_payload, 200, None)
        )
    columns = "page_id payload_bytes payload_digest refers_to record_type payload http_status error"
    assert_same_rows(records.select(columns.split()), expected)

    actual = records.drop("payload").collect()
    by_id = {row.record_id: row for row in actual}
    assert len(by_id) == len(pages)
    assert all(
        by_id[r.refers_to_record].page_id == r.refers_to for r in actual if r.refers_to
    )
    escaped_url = "http://a.example/x%20y%0D%0AWARC-Type:%20z"
    assert {row.url for row in actual} == {"about:blank", escaped_url, urls[2]}
    for row in actual:
        content = (folder / row.path.rpartition("/")[2]).read_bytes()[row.offset :]
        assert gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_empty_input_writes_no_files_and_non_empty_folder_raises(spark, tmp_path):
    assert warc.read_warc(
        warc.write_warc(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    ).isEmpty()
    (tmp_path / "mine.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        warc.write_warc(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    header = (
        "WARC-Type: response\r\nContent-Type: application/http;\r\n\tmsgtype=response"
    )
    info, response = read(
        make_gzip_member(
            "WARC-Type: warcinfo\r\nWARC-Block-Digest: other:1", b"software: test"
        ),
        make_gzip_member(
            f"{header}\r\nWARC-Payload-Digest: sha1:{digest}",
            b"HTTP/1.0 404 No\r\n\r\nbody",
        ),
    )
    assert (info.payload, info.http_status, info.error) == (
        b"software: test",
        None,
        None,
    )
    assert (response.payload, response.http_status, response.error) == (
        b"body",
        404,
        None,
    )


VALID_RECORD = gzip_record(
    {"WARC-Type": "resource"}, random.Random(0).randbytes(40_000), 6
)
# Deliberately corrupt gzip members, keyed by a substring of the expected error message.
CORRUPT_RECORDS = {
    "block digest": make_gzip_member(f"WARC-Block-Digest: sha256:{'0' * 64}", b"abc"),
    "payload digest": make_gzip_member("WARC-Payload-Digest: sha1:???", b"abc"),
    "announced length": make_gzip_member("WARC-Type: resource", b"abc", 2),
    "the announced": make_gzip_member("WARC-Type: resource", b"abc", 10**15),
    "lacks its version": make_gzip_member("WARC-Type: resource", b"abc", -3),
    "does not end": gzip.compress(b"WARC/1.1\r\n"),
    "incorrect data check": VALID_RECORD[:-8] + b"\0\0\0\0" + VALID_RECORD[-4:],
    "incorrect header check": b"junk \x1f\x8b\x08 more junk" * 2000,
}


@pytest.mark.parametrize("error", CORRUPT_RECORDS)
def test_corrupt_record_does_not_affect_adjacent_records(error):
    before, corrupt, after = read(VALID_RECORD, CORRUPT_RECORDS[error], VALID_RECORD)
    assert error in corrupt.error and corrupt.offset == len(VALID_RECORD)
    assert (after.payload, after.error) == (before.payload, None)
    assert after.offset == len(VALID_RECORD) + len(CORRUPT_RECORDS[error])


@pytest.mark.parametrize("length", [1, 12, 20_000, len(VALID_RECORD) - 1])
def test_reports_truncated_file(length):
    errors = [record.error for record in read(VALID_RECORD, VALID_RECORD[:length])]
    assert errors == [None, "the file ends inside a record"]
