"""Vectorized tokenization and 64-bit hashing of words, characters and shingles."""

from collections.abc import Collection

import numpy as np
import pyarrow as pa

from larder.llm.common.arrays import (
    combine_hashes,
    mix,
    lengths_to_offsets,
    ranges,
    shingle_hashes,
)
from larder.llm.common.batches import flatten_bytes

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate average, including the trailing space. Used to size partitions.
BYTES_PER_WORD = 6
_WORD_BYTE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def byte_table(byte_values: Collection[int]) -> bytes:
    """Build a 256-entry lookup table with 1 for each of ``byte_values`` and 0 elsewhere."""
    return bytes(byte in byte_values for byte in range(256))


def flag_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask by looking up each byte in a ``byte_table``."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def uint64_view(
    data: np.ndarray, byte_order: str = "<", extra_offsets: int = 0
) -> np.ndarray:
    """Return a sliding-window view of the eight bytes at each offset as a uint64.

    The view extends ``extra_offsets`` positions past the end of the data, which is zero-padded.
    """
    padded = np.concatenate([data, np.zeros(extra_offsets + 8, np.uint8)])
    return np.ndarray(len(data) + extra_offsets, f"{byte_order}u8", padded, strides=1)


def find_words(
    data: np.ndarray, offsets: np.ndarray, word_bytes: bytes = _WORD_BYTE_TABLE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset and byte length of every word, and the word count of each text."""
    in_word = np.concatenate([[False], flag_bytes(data, word_bytes), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return starts, ends - starts, np.diff(np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span. Spans must be non-empty."""
    block_counts = (lengths + 7) >> 3
    block_offsets = ranges(0, block_counts) << 3
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = uint64_view(data)[np.repeat(starts, block_counts) + block_offsets]
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        combine_hashes(mix(blocks), remaining.view(np.uint64)),
        lengths_to_offsets(block_counts)[:-1],
    )


def word_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of ASCII-lowercased ``width``-word shingles and the count per text."""
    data, offsets = flatten_bytes(texts)
    starts, lengths, counts = find_words(data, offsets)
    return shingle_hashes(hash_spans(lower_ascii(data), starts, lengths), counts, width)


def character_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Trim and lowercase each text, and return its ``width``-character shingle hashes and count."""
    return shingle_hashes(
        *to_code_points([text.strip().lower() for text in to_python_strings(texts)]),
        width,
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in values]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), lengths
