"""Write pages to WARC archives and read archives into DataFrames.

Tasks stream files through Arrow file systems (local or mounted, S3, GCS, Azure, HDFS), so memory
use is independent of archive size. Each file is read sequentially by a single task.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm.common.frames import checkpoint, prepare
from larder.llm.warc_format import WarcRecord, parse_digest, gzip_record, read_records
from larder.toolkit import filesystem
from larder.toolkit.filesystem import resolve_arrow_path
from larder.toolkit.relational import skew_join

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "digest_algorithm": pa.string(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_SUFFIX = ".warc.gz"
# The profile URI that the WARC standard defines for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES, _ROW_BYTES = 1 << 22, 1 << 10


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 28,
    date: datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits of it. A new archive is started once the current
    one reaches ``archive_bytes``. Returns each archive's ``path`` and number of ``records``.

    Null ``html`` is treated as empty, and a null ``url`` is written as ``about:blank``. Spaces and
    control characters in URLs are percent-encoded. Null ids sort last. Rows that tie on the smallest
    id, such as duplicate rows, are all written as responses. Other columns are ignored, and empty
    input produces no files.

    Each file is renamed to its final path only once complete, and task retries are idempotent.
    """
    if filesystem.children(prepare(pages.sparkSession), output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    file_system, path = filesystem.resolve_hadoop_path(pages.sparkSession, output_dir)
    file_system.mkdirs(path)
    location = filesystem.qualify_path(pages.sparkSession, output_dir)
    timestamp = (
        f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gzip_members = _serialize_records(
            (row for batch in batches for row in batch.to_pylist()),
            timestamp,
            compression_level,
        )
        for file_index, first_member in enumerate(gzip_members):
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}{_SUFFIX}"
            )
            record_count = _write_archive(
                location, file_name, chain([first_member], gzip_members), archive_bytes
            )
            yield pa.record_batch(
                {"path": [f"{location}/{file_name}"], "records": [record_count]}
            )

    records_df = _deduplicate_payloads(pages, min_revisit_bytes)
    sorted_df = records_df.sortWithinPartitions("page_id", "url", "digest")
    return checkpoint(
        sorted_df.mapInArrow(write_partition, "path string, records long")
    )


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path`` of every ``.warc.gz`` file at or under ``location``."""
    reader = prepare(spark).read.format("binaryFile")
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=f"*{_SUFFIX}")
    return reader.load(location).select("path")


def read_warc(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the files listed in the ``path`` column into one ``RECORD_SCHEMA`` row per record.

    ``payload_bytes`` and ``payload_digest`` (in hex) describe the full payload, which for a revisit
    is stored in the referenced record. Lengths, checksums and digests are verified regardless of
    ``with_payloads``. Corruption is reported in ``error`` and affects only the damaged records.

    Null paths are skipped, duplicate paths are read once, and other columns are ignored.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for location in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            file_system, path = resolve_arrow_path(location)
            with file_system.open_input_file(path) as file:
                for record in read_records(file):
                    payload = record.payload if with_payloads else None
                    rows.append(
                        _record_to_row(record) | {"path": location, "payload": payload}
                    )
                    buffered_bytes += len(payload or b"") + _ROW_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    paths_df = checkpoint(archives.select("path").dropna().distinct())
    num_partitions = min(
        paths_df.count(), 64 * paths_df.sparkSession.sparkContext.defaultParallelism
    )
    return paths_df.repartition(max(num_partitions, 1)).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload size and digest, with the payload or an ``original`` reference."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals_df = (
        payloads_df.where(
            F.col("page_id").isNotNull() & (F.col("size") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(F.min(F.struct("page_id", "url")).alias("original"))
    )
    is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    return skew_join(payloads_df, originals_df, ["digest"], "left").withColumns(
        {
            "payload": F.when(~is_revisit, F.col("payload")),
            "original": F.when(is_revisit, F.col("original")),
        }
    )


def _serialize_records(
    rows: Iterator[dict], timestamp: str, compression_level: int
) -> Iterator[bytes]:
    previous_key = None
    for row_index, row in enumerate(rows):
        page_key = (row["page_id"], row["url"], row["digest"], timestamp)
        original = row["original"]
        # Revisits must be able to derive their response's id. Other ids only need to be unique.
        is_first_response = not original and page_key != previous_key
        id_suffix = (
            () if is_first_response else (TaskContext.get().partitionId(), row_index)
        )
        previous_key = page_key
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _make_record_id(*page_key, *id_suffix),
            "WARC-Date": timestamp,
            "WARC-Target-URI": _escape_url(row["url"]),
            "WARC-Page-ID": row["page_id"],
            "WARC-Payload-Digest": f"sha256:{row['digest']}",
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _make_record_id(
                    original["page_id"], original["url"], *page_key[2:]
                ),
                "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
                "WARC-Refers-To-Date": timestamp,
                "WARC-Refers-To-Page-ID": original["page_id"],
            }
        yield gzip_record(
            fields,
            _HTTP_HEADER_TEMPLATE % row["size"] + (row["payload"] or b""),
            compression_level,
        )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


def _write_archive(
    location: str, file_name: str, gzip_members: Iterator[bytes], target_bytes: int
) -> int:
    file_system, output_dir = resolve_arrow_path(location)
    temp_path = f"{output_dir}/.{file_name}.{uuid.uuid4().hex}"
    record_count = 0
    bytes_written = 0
    with file_system.open_output_stream(temp_path, None, buffer_size=1 << 20) as file:
        while bytes_written < target_bytes and (member := next(gzip_members, None)):
            record_count, bytes_written = record_count + 1, bytes_written + file.write(
                member
            )
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    return record_count


def _record_to_row(record: WarcRecord) -> dict:
    fields = record.fields
    algorithm, digest = parse_digest(fields.get("warc-payload-digest", "")) or (
        None,
        b"",
    )
    payload_bytes = None if record.payload is None else len(record.payload)
    if fields.get("warc-type") == "revisit":
        payload_bytes = _parse_int64(record.http_fields.get("content-length"))
    return {
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("warc-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int64(fields.get("warc-refers-to-page-id")),
        "http_status": record.http_status,
        "content_type": record.http_fields.get(
            "content-type", fields.get("content-type")
        ),
        "payload_bytes": payload_bytes,
        "digest_algorithm": algorithm,
        "payload_digest": digest.hex() or None,
        "error": record.error,
    }


def _parse_int64(text: str | None) -> int | None:
    value = int(text) if text and re.fullmatch("-?[0-9]{1,19}", text) else None
    return value if value is not None and -(2**63) <= value < 2**63 else None
