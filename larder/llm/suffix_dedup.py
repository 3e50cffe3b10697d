"""Exact substring deduplication of a corpus using suffix arrays.

The suffix array of a whole corpus does not fit in one task, so suffixes are partitioned such that
all those starting with the same window of bytes go to the same shard:

1. A window's anchor is its minimizer (the substring with the smallest hash), so equal windows have
   equal anchors. Anchors are counted across the corpus; a window whose anchor occurs once is unique.
2. Each remaining anchor selects one of the text chunks containing it as its shard key. The anchors
   in a duplicated passage select the same chunk, so the passage is shuffled as a single segment.
3. Each shard builds its suffix array and longest common prefix (LCP) array. Among suffixes that
   share a full window, all but the earliest are duplicates.

Hot anchors are salted across several shards. Only each shard's earliest copy of such a window is
then unresolved, and those copies go through another pass with the whole window as the anchor.
Hashes are used only for routing, so the result is exact.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common.arrays import (
    combine_hashes,
    mix,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
    ranges,
    find_runs,
    window_hashes,
    sliding_argmin,
)
from larder.llm.common.batches import (
    SLICE_BYTES,
    columns_to_numpy,
    flatten_bytes,
    to_binary_array,
)
from larder.llm.common.frames import (
    DOC_KEY,
    checkpoint,
    select_keyed_texts,
    get_shuffle_partitions,
    total_bytes,
    unwrap_rows,
    workspace,
)
from larder.llm.common.repeats import KeyArrays, find_repeated_keys
from larder.llm.common.spans import remaining_bytes, with_spans
from larder.llm.common.tokens import uint64_view
from larder.llm.suffix_array import compute_lcp_array, sort_suffixes
from larder.toolkit.relational import repartition_for_parsing

_WINDOWS_PER_CHUNK = 1 << 13
_SHARD_BYTES, _SHARDS_PER_TASK = 1 << 18, 16
# A document segment represents the windows that are fully contained in it.
_SEGMENT_SCHEMA = "id long, version long, start long, bytes binary"


def dedup_substrings(
    documents: DataFrame, min_bytes: int = 100, hot_count: int = 128
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs earlier.

    An earlier occurrence starts in an earlier document or at a lower offset in the same one.
    Substrings never cross documents, may overlap, and are matched against the original input.
    Anchors that occur more than ``hot_count`` times are salted, which does not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_bytes``. ``text``
    is replaced by the remaining text, with U+FFFD wherever a removal split a character. Null text is
    treated as empty and stays null. Duplicate rows count as one document, so they are not matched
    against each other and get the same result. Null ids sort last. Other columns pass through,
    unless their names collide with the output columns.
    """
    spans_df = with_spans(
        documents, find_repeated_spans(documents, min_bytes, hot_count)
    )
    remaining = remaining_bytes()
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    text = F.when(
        F.col("row.text").isNotNull(), F.make_valid_utf8(remaining.bytes.cast("string"))
    )
    output_columns = {
        "text": text,
        "n_bytes": n_bytes,
        "n_removed": n_bytes - F.octet_length(remaining.bytes),
        "n_spans": remaining.gaps,
        "kept_bytes": remaining.bytes,
    }
    return unwrap_rows(spans_df, output_columns)


def find_repeated_spans(
    documents: DataFrame, min_bytes: int, hot_count: int
) -> DataFrame:
    """Return the byte spans to remove as document key, ``start`` and ``end``. Spans may overlap."""
    if min_bytes < 1 or hot_count < 4:
        raise ValueError("min_bytes must be at least 1, and hot_count at least 4")
    texts_df = select_keyed_texts(documents)
    segments_df = texts_df.selectExpr(*DOC_KEY, "0L AS start", "binary(text) AS bytes")
    anchor_bytes = math.ceil(0.4 * min_bytes)
    span_dfs = []
    with workspace(documents.sparkSession) as persist_result:
        while not span_dfs or not segments_df.isEmpty():
            routed_df = checkpoint(
                _route_segments(segments_df, min_bytes, anchor_bytes, hot_count)
            )
            results_df = checkpoint(_sort_shards(routed_df, min_bytes))
            span_dfs.append(results_df.filter("bytes IS NULL").drop("bytes"))
            segments_df, anchor_bytes = (
                results_df.filter("bytes IS NOT NULL").drop("end"),
                min_bytes,
            )
        return persist_result(reduce(DataFrame.union, span_dfs))


def _route_segments(
    segments_df: DataFrame, width: int, anchor_bytes: int, hot_count: int
) -> DataFrame:
    """Return candidate duplicate segments with a shard key (``route``) and salted flag (``split``)."""

    def extract_anchors(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.RecordBatch, KeyArrays]]:
        segments = _SegmentBatch(batch, width)
        chunk_counts = -(-segments.windows // _WINDOWS_PER_CHUNK)
        row_indices = lengths_to_parent_indices(chunk_counts)
        first_window = ranges(0, chunk_counts) * _WINDOWS_PER_CHUNK
        window_counts = np.minimum(
            segments.windows[row_indices] - first_window, _WINDOWS_PER_CHUNK
        )
        for part in slice_by_size(window_counts + width, SLICE_BYTES):
            chunks = pa.record_batch(
                segments.cut(row_indices[part], first_window[part], window_counts[part])
            )
            yield chunks, _find_anchors(_SegmentBatch(chunks, width), anchor_bytes)

    def assign_routes(chunks: pa.Table, anchors: KeyArrays) -> pa.Table:
        order = np.argsort(
            anchors["owner"].astype(np.int64) * _WINDOWS_PER_CHUNK + anchors["first"]
        )
        chunk_indices, first_window, window_counts, anchor_counts, chunk_hashes = (
            anchors[name][order]
            for name in ("owner", "first", "windows", "count", "mark")
        )
        # Use a power of two so that adjacent anchors with similar counts get the same salt.
        num_salts = 1 << np.frexp((anchor_counts - 1) // hot_count)[1].astype(np.int64)
        salt_hashes = mix(
            chunk_indices.astype(np.int64) + (TaskContext.get().partitionId() << 32)
        )
        routes = combine_hashes(
            chunk_hashes.view(np.uint64), salt_hashes % num_salts.view(np.uint64)
        ).view(np.int64)
        run_starts, _ = find_runs(
            chunk_indices,
            routes,
            num_salts > 1,
            first_window - lengths_to_offsets(window_counts)[:-1],
        )
        merged_segments = _SegmentBatch(chunks, width).cut(
            chunk_indices[run_starts],
            first_window[run_starts],
            np.add.reduceat(window_counts, run_starts),
        )
        return pa.table(
            merged_segments
            | {"route": routes[run_starts], "split": num_salts[run_starts] > 1}
        )

    estimated_anchors = (
        2 * total_bytes(segments_df, "bytes") // (width - anchor_bytes + 2)
    )
    sort_columns = [*DOC_KEY, "start", "bytes"]
    schema = f"{_SEGMENT_SCHEMA}, route long, split boolean"
    return find_repeated_keys(
        repartition_for_parsing(segments_df),
        sort_columns,
        estimated_anchors,
        extract_anchors,
        assign_routes,
        schema,
    )


def _sort_shards(routed_df: DataFrame, width: int) -> DataFrame:
    """Return the duplicate spans (null ``bytes``) and the unresolved segments of every shard."""
    num_shards = math.ceil(total_bytes(routed_df, "bytes") / _SHARD_BYTES)
    num_partitions = max(
        math.ceil(num_shards / _SHARDS_PER_TASK),
        get_shuffle_partitions(routed_df.sparkSession),
    )
    sharded_df = routed_df.withColumn(
        "route", F.pmod("route", F.lit(max(num_shards, 2 * num_partitions)))
    )

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        segments = _SegmentBatch(shard, width)
        is_duplicate, is_earliest = _flag_duplicate_windows(segments)
        is_unresolved = is_earliest & np.repeat(
            np.asarray(shard["split"]), np.diff(segments.offsets)
        )
        return pa.concat_tables(
            [segments.spans(is_duplicate, False), segments.spans(is_unresolved, True)]
        )

    grouped = sharded_df.repartition(num_partitions, "route").groupBy("route")
    return grouped.applyInArrow(find_shard_duplicates, f"{_SEGMENT_SCHEMA}, end long")


class _SegmentBatch:
    """A batch of ``_SEGMENT_SCHEMA`` rows with their bytes in one contiguous buffer."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, width: int):
        self.ids, self.versions, self.starts = columns_to_numpy(rows, *DOC_KEY, "start")
        self.data, self.offsets = flatten_bytes(rows["bytes"])
        self.width = width
        self.windows = np.maximum(np.diff(self.offsets) - width + 1, 0)

    def cut(
        self,
        row_indices: np.ndarray,
        first_window: np.ndarray,
        window_counts: np.ndarray,
    ) -> dict:
        """Slice out sub-segments of ``window_counts`` windows, starting at ``first_window``."""
        byte_starts = self.offsets[row_indices] + first_window
        view = memoryview(self.data)
        spans = zip(
            byte_starts.tolist(),
            (byte_starts + window_counts + self.width - 1).tolist(),
        )
        data = np.frombuffer(
            b"".join(view[start:end] for start, end in spans), np.uint8
        )
        return self._places(row_indices, first_window) | {
            "bytes": to_binary_array(data, window_counts + self.width - 1)
        }

    def spans(self, mask: np.ndarray, with_bytes: bool) -> pa.Table:
        """Return the spans covered by consecutive windows whose first byte is set in ``mask``."""
        positions = np.flatnonzero(mask)
        row_indices = lengths_to_parent_indices(np.diff(self.offsets))[positions]
        run_starts, window_counts = find_runs(
            row_indices, positions - np.arange(len(positions))
        )
        row_indices, first_window = (
            row_indices[run_starts],
            positions[run_starts] - self.offsets[row_indices[run_starts]],
        )
        without_bytes = self._places(row_indices, first_window) | {
            "bytes": pa.nulls(len(row_indices), pa.binary())
        }
        columns = (
            self.cut(row_indices, first_window, window_counts)
            if with_bytes
            else without_bytes
        )
        return pa.table(
            columns | {"end": columns["start"] + window_counts + self.width - 1}
        )

    def _places(self, row_indices: np.ndarray, first_window: np.ndarray) -> dict:
        start = self.starts[row_indices] + first_window
        return {
            "id": self.ids[row_indices],
            "version": self.versions[row_indices],
            "start": start,
        }


def _find_anchors(chunks: _SegmentBatch, anchor_bytes: int) -> KeyArrays:
    """Return one entry per run of windows sharing an anchor.

    ``first`` is the index of the run's first window, and ``windows`` is the run's length.
    """
    if anchor_bytes < 8:
        hashes = window_hashes(chunks.data.astype(np.uint64), anchor_bytes)
    else:
        hashes = window_hashes(
            mix(uint64_view(chunks.data)[:-7].copy()), anchor_bytes, covered=8
        )
    anchor_positions = sliding_argmin(hashes, chunks.width - anchor_bytes + 1)
    chunk_starts = chunks.offsets[:-1]
    is_boundary = np.concatenate(
        [[True], anchor_positions[1:] != anchor_positions[:-1], [True]]
    )
    is_boundary[chunk_starts] = is_boundary[chunk_starts + chunks.windows] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_indices = np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1
    first_window = boundaries[:-1] - chunk_starts[chunk_indices]
    valid_runs = np.flatnonzero(first_window < chunks.windows[chunk_indices])
    chunk_hashes = combine_hashes(
        combine_hashes(mix(chunks.ids), mix(chunks.versions)), mix(chunks.starts)
    )
    return {
        "key": mix(hashes[anchor_positions[boundaries[valid_runs]]]),
        "owner": chunk_indices[valid_runs],
        "mark": chunk_hashes[chunk_indices[valid_runs]],
        "first": first_window[valid_runs].astype(np.int32),
        "windows": np.diff(boundaries)[valid_runs].astype(np.int32),
    }


def _flag_duplicate_windows(segments: _SegmentBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the duplicate windows and for one earliest copy of each distinct window."""
    suffix_array = sort_suffixes(segments.data, segments.width)
    group_ids = np.cumsum(
        compute_lcp_array(segments.data, suffix_array, segments.width) < segments.width
    )

    lengths = np.diff(segments.offsets)
    key_order = np.lexsort((segments.versions, segments.ids))
    doc_ranks = np.empty_like(key_order)
    doc_ranks[key_order] = lengths_to_parent_indices(
        find_runs(segments.ids[key_order], segments.versions[key_order])[1]
    )
    is_full_window = (ranges(0, lengths) < np.repeat(segments.windows, lengths))[
        suffix_array
    ]
    suffix_array = suffix_array[is_full_window]
    group_ids = group_ids[is_full_window]
    corpus_positions = ranges((doc_ranks << 32) + segments.starts, lengths)[
        suffix_array
    ]

    group_starts, group_sizes = find_runs(group_ids)
    is_later = corpus_positions > np.repeat(
        np.minimum.reduceat(corpus_positions, group_starts), group_sizes
    )
    is_duplicate, is_earliest = np.zeros((2, len(segments.data)), bool)
    is_duplicate[suffix_array[is_later]] = True
    is_earliest[suffix_array[~is_later][find_runs(group_ids[~is_later])[0]]] = True
    return is_duplicate, is_earliest
