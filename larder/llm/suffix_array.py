"""Depth-limited suffix array construction by two-stage sorting (Itoh and Tanaka, SPIRE 1999).

Suffixes are compared on their first ``depth`` bytes, zero-padded past the end of the text. Suffixes
that tie on this prefix are adjacent, in unspecified order.
"""

import numpy as np

from larder.llm.common.arrays import lengths_to_offsets, ranges, find_runs
from larder.llm.common.tokens import uint64_view

_POWERS_OF_256 = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``: the start positions of its suffixes in sorted order.

    Only S-type suffixes (those smaller than the next suffix) are sorted directly.
    """
    run_starts, run_lengths = find_runs(data)
    is_s_type = np.diff(data[run_starts].astype(np.int16), append=-1) > 0
    s_suffixes = np.flatnonzero(np.repeat(is_s_type, run_lengths))
    return _induced_sort(
        data,
        _sort_directly(_build_sort_keys(data, depth), s_suffixes, depth),
        ranges(1, run_lengths),
    )


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    sort_keys = _build_sort_keys(data, depth)
    lcp = np.full(len(suffix_array), depth)
    pending = np.arange(1, len(suffix_array))
    previous = suffix_array[:-1]
    current = suffix_array[1:]
    for offset in range(0, depth, 8):
        diff_bits = sort_keys[offset:][previous] ^ sort_keys[offset:][current]
        mismatches = np.flatnonzero(diff_bits)
        is_match = diff_bits == 0
        unmatched_bytes = np.searchsorted(
            _POWERS_OF_256, diff_bits[mismatches], "right"
        )
        lcp[pending[mismatches]] = np.minimum(offset + 8 - unmatched_bytes, depth)
        pending = pending[is_match]
        previous = previous[is_match]
        current = current[is_match]
    lcp[:1] = 0
    lcp[1:] = np.minimum(
        lcp[1:], len(data) - np.maximum(suffix_array[:-1], suffix_array[1:])
    )
    return lcp


def _build_sort_keys(data: np.ndarray, depth: int) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, preserving their sort order."""
    return uint64_view(data, ">", depth).astype(np.uint64)


def _sort_directly(
    sort_keys: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes eight bytes at a time, re-sorting only the tied groups that are out of order."""
    order = suffixes[np.argsort(sort_keys[suffixes])]
    keys = sort_keys[order]
    is_tied = keys[1:] == keys[:-1]
    for offset in range(8, depth, 8):
        keys = sort_keys[offset:][order]
        inversions = np.flatnonzero(is_tied & (keys[1:] < keys[:-1]))
        if len(inversions):
            boundaries = np.flatnonzero(np.concatenate([[True], ~is_tied, [True]]))
            groups = np.searchsorted(boundaries, inversions, "right") - 1
            groups = groups[find_runs(groups)[0]]
            sizes = boundaries[groups + 1] - boundaries[groups]
            indices = ranges(boundaries[groups], sizes)
            sorted_indices = indices[
                np.lexsort((keys[indices], np.repeat(groups, sizes)))
            ]
            order[indices], keys[indices] = order[sorted_indices], keys[sorted_indices]
        is_tied &= keys[1:] == keys[:-1]
    return order


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, run_prefix_lengths: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type suffixes (larger than the next suffix) in one bucket scan.

    Each bucket holds the suffixes with the same first byte, L-type first. Once a bucket is complete,
    the suffixes starting one position earlier are appended to later buckets, already in order.
    """
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_offsets = lengths_to_offsets(np.bincount(data[s_suffixes], minlength=256))
    suffix_array = np.empty(len(data), np.int64)
    write_positions = bucket_offsets[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray) -> None:
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[ranges(write_positions, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        write_positions[:] += counts

    append_to_buckets(np.arange(len(data))[-1:])
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Each suffix induced so far starts at the end of a run of this byte. The other positions
        # in those runs follow, ordered by distance from the end of the run.
        run_ends = suffix_array[bucket_offsets[byte] : write_positions[byte]]
        distances = ranges(0, run_prefix_lengths[run_ends])
        l_suffixes = (np.repeat(run_ends, run_prefix_lengths[run_ends]) - distances)[
            np.argsort(distances, kind="stable")
        ]
        bucket = np.concatenate(
            [l_suffixes, s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]]
        )
        suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]] = bucket
        predecessors = bucket[bucket > 0] - 1
        append_to_buckets(predecessors[data[predecessors] > byte])
    return suffix_array
