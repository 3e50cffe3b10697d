"""Split JSON files of any size into parts so that multiple tasks can read one file in parallel.

A file that starts with ``{`` is JSON Lines and is split at newlines. One that starts with ``[`` is
an array and is split at its top-level commas. A task that starts mid-file cannot distinguish those
from commas inside strings or nested values, so split offsets are found in two steps:

1. Each block is scanned for both possible initial states, outside a string and inside one,
   recording the net change in nesting depth and the offset of the least nested comma.
2. Cumulative sums over these summaries give each block's actual initial state and starting depth.

Each part of an array is returned as a standalone array. All parts are valid JSON if and only if the
file is, so a file yields the same records and errors regardless of the part size.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.shipping import register_pickle_by_value
from larder.sources.listing import flat_map_in_tasks
from larder.toolkit.filesystem import resolve_arrow_path
from larder.toolkit.scratch import materialize

register_pickle_by_value(__name__)

PART_BYTES = 1 << 21
# This many bytes without a record boundary indicates a malformed file, e.g. an unbalanced quote.
LONGEST_RECORD = 1 << 27

_TASK_BYTES, _PEEK_BYTES = 1 << 27, 1 << 12
_WHITESPACE = b" \t\r\n"
_EMPTY_ARRAY_PATTERN = re.compile(rb"[ \t\r\n]*\[[ \t\r\n]*\]")
_STRUCTURAL_BYTE_MASK = bytes(byte in b'"[]{},' for byte in range(256))
_SCAN_STATE_SCHEMA = "struct<rise: bigint, cut: bigint, depth: bigint>"
_BLOCK_SUMMARY_SCHEMA = f"source string, start bigint, quotes bigint, outside {_SCAN_STATE_SCHEMA}, inside {_SCAN_STATE_SCHEMA}"


def read_parts(files: DataFrame, part_bytes: int | None = PART_BYTES) -> DataFrame:
    """Read files, given by ``source`` and ``size``, into one row per part of about ``part_bytes``.

    ``part`` is the byte offset in the file. ``body`` is a JSON array, or complete lines when
    ``line_wise`` is true. The body is null if the file no longer exists. It is empty if read access
    is denied, or if the file is not UTF-8, does not start with an array or object, or has more than
    ``LONGEST_RECORD`` bytes without a split point. A file is read as a single part if
    ``part_bytes`` or its size is missing.
    """
    total_size, max_size = files.agg(F.sum("size"), F.max("size")).fillna(0).first()
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / _TASK_BYTES),
    )
    spans = files.withColumns({"part": F.lit(0).cast("long"), "end": F.col("size")})
    if part_bytes and max_size > part_bytes:
        split_offsets = _find_split_offsets(
            files.filter(F.col("size") > part_bytes), part_bytes, num_partitions
        )
        span_starts = spans.drop("end").unionByName(files.join(split_offsets, "source"))
        next_offset = F.lead("part").over(Window.partitionBy("source").orderBy("part"))
        spans = materialize(
            span_starts.withColumn("end", F.coalesce(next_offset, "size"))
        )

    max_span_bytes = LONGEST_RECORD + 2 * (part_bytes or 0)
    schema = f"{spans.schema.toNullable().toDDL()}, line_wise boolean, body string"
    parts = flat_map_in_tasks(
        spans,
        lambda span: [span | _read_span(span, max_span_bytes)],
        schema,
        num_partitions,
    )
    return parts.drop("end")


def _find_split_offsets(
    files: DataFrame, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Return the first record separator's offset, as ``part``, for each block after the first."""
    block_starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes))
    blocks = files.select("source", F.explode(block_starts).alias("start"))
    summaries = flat_map_in_tasks(
        blocks,
        lambda block: _scan_block(block, block_bytes),
        _BLOCK_SUMMARY_SCHEMA,
        num_partitions,
    )
    window = Window.partitionBy("source").orderBy("start")
    preceding_blocks = window.rowsBetween(Window.unboundedPreceding, -1)
    in_string = F.sum("quotes").over(preceding_blocks) % 2 == 1
    return (
        summaries.withColumn(
            "view", F.when(in_string, F.col("inside")).otherwise(F.col("outside"))
        )
        .withColumn(
            "depth", F.sum("view.rise").over(preceding_blocks) + F.col("view.depth")
        )
        .filter("depth = 1")
        .select("source", F.col("view.cut").alias("part"))
    )


def _scan_block(block: dict, length: int) -> Iterator[dict]:
    """Summarize a block for ``_find_split_offsets``. ``_read_span`` handles unsplittable files."""
    file_system, path = resolve_arrow_path(block["source"])
    start = block["start"]
    try:
        with file_system.open_input_file(path) as file:
            first_byte = _first_non_whitespace_byte(file)
            content = file.read_at(length, min(start, file.size()))
            escaped = first_byte == b"[" and _is_escaped(file, start)
    except (FileNotFoundError, PermissionError):
        return
    if first_byte == b"{":
        newline_pos = content.find(b"\n")
        yield block | {
            "outside": {
                "rise": 0,
                "cut": start + newline_pos,
                "depth": int(newline_pos >= 0),
            }
        }
    elif first_byte == b"[":
        yield block | _scan_array_block(
            b" " + content[1:] if escaped else content, start
        )


def _scan_array_block(content: bytes, start: int) -> dict:
    unescaped = content.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    positions = np.flatnonzero(
        np.frombuffer(unescaped.translate(_STRUCTURAL_BYTE_MASK), bool)
    )
    tokens = np.frombuffer(unescaped, np.uint8)[positions]
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(
        tokens, list(b"]}")
    )
    is_quote = tokens == ord('"')
    summary = {"quotes": int(is_quote.sum())}
    for parity, state in enumerate(["outside", "inside"]):
        is_unquoted = np.cumsum(is_quote) % 2 == parity
        depths = np.cumsum(depth_deltas * is_unquoted)
        commas = np.flatnonzero(is_unquoted & (tokens == ord(",")))
        summary[state] = {"rise": int(depth_deltas[is_unquoted].sum())}
        if len(commas):
            split_idx = commas[np.argmin(depths[commas])]
            summary[state] |= {
                "cut": start + int(positions[split_idx]),
                "depth": int(depths[split_idx]),
            }
    return summary


def _first_non_whitespace_byte(file: pa.NativeFile) -> bytes:
    """Return the file's first non-whitespace byte."""
    chunks = (
        file.read_at(_PEEK_BYTES, offset)
        for offset in range(0, file.size(), _PEEK_BYTES)
    )
    return next(filter(None, (chunk.lstrip(_WHITESPACE)[:1] for chunk in chunks)), b"")


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes the offset."""
    start = offset = min(offset, file.size())
    while start:
        chunk = file.read_at(min(start, _PEEK_BYTES), max(start - _PEEK_BYTES, 0))
        stripped = chunk.rstrip(b"\\")
        start -= len(chunk) - len(stripped)
        if stripped:
            break
    return (offset - start) % 2 == 1


def _read_span(span: dict, max_span_bytes: int) -> dict:
    """Read a byte range and return its ``body`` and whether it is JSON Lines (``line_wise``)."""
    unreadable = {"line_wise": False, "body": ""}
    if span["size"] == 0:
        return unreadable
    file_system, path = resolve_arrow_path(span["source"])
    try:
        with file_system.open_input_file(path) as file:
            first_byte = _first_non_whitespace_byte(file)
            start = span["part"]
            end = span["end"] or file.size()
            if (
                first_byte not in (b"[", b"{")
                or end > file.size()
                or end - start > max_span_bytes
            ):
                return unreadable
            content = file.read_at(end - start, start)
        split_before = start > 0
        split_after = span["end"] != span["size"]
        if first_byte == b"[" and (split_before or split_after):
            content = b"[" * split_before + content[split_before:] + b"]" * split_after
            # An empty array is valid on its own, but here it means the file has a dangling comma.
            if _EMPTY_ARRAY_PATTERN.match(content):
                return unreadable
        return {"line_wise": first_byte == b"{", "body": content.decode()}
    except FileNotFoundError:
        return unreadable | {"body": None}
    except (UnicodeDecodeError, PermissionError):
        return unreadable
