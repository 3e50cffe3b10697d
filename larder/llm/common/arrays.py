"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finalizer.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of consecutive rows equal in every column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate with a plain sort, which is several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[find_runs(values)[0]]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. A larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + _GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned integers."""
    combined = left * _FIRST
    combined ^= combined >> 32
    combined += right
    combined *= _SECOND
    combined ^= combined >> 29
    return combined


def window_hashes(values: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """Hash every sliding window of ``length`` positions by repeatedly doubling the window.

    Each input value is a small integer or a hash that already represents ``covered`` positions.
    """
    for multiplier in mix(np.arange(64)) | np.uint64(1):
        step = min(covered, length - covered)
        if not step:
            break
        extended = values[:-step] * multiplier
        extended += values[step:]
        values, covered = extended, covered + step
    hashes = (values ^ (values >> 31)) * _FIRST
    hashes ^= hashes >> 32
    return hashes


def shingle_hashes(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` values, and the shingle count per sequence.

    A sequence shorter than ``width`` is zero-padded to one shingle. An empty sequence has none.
    """
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if padding.any():
        values = np.insert(values, np.repeat(np.cumsum(lengths), padding), 0)
        lengths = lengths + padding
    counts = np.maximum(lengths - width + 1, 0)
    hashes = window_hashes(values, width)
    run_lengths = np.column_stack([counts, lengths - counts]).ravel()
    in_bounds = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    return hashes[in_bounds[: len(hashes)]], counts


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window.

    Only the upper 32 bits are compared. Ties go to the leftmost hash, so identical windows select
    the same relative position.
    """
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)
