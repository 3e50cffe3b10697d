"""Byte-pair encoding and decoding using vectorized merge rounds.

Each task splits its texts into chunks at word boundaries and encodes only the uncached chunks.
The symbols of all their words go into one flat array. Each round finds every word's lowest-ranked
pair, by binary search over the sorted pair keys, and merges it in all words at once.

The ``tokenizers`` library is used only to normalize and pre-tokenize the distinct chunks, so that
its Unicode tables define what a letter is. The vocabulary is broadcast, and no shuffle is needed.
"""

import heapq
import json
import re
import string
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from larder.llm.common.arrays import (
    lengths_to_offsets,
    slice_by_size,
    ranges,
    find_runs,
)
from larder.llm.common.batches import (
    flatten_bytes,
    flatten_lists,
    apply_in_slices,
    to_binary_array,
    to_list_array,
)
from larder.llm.common.frames import prepare, text_or_empty
from larder.llm.common.tokens import (
    byte_table,
    to_code_points,
    flag_bytes,
    to_python_strings,
)

_NO_MERGE = np.iinfo(np.int32).max
_PORTION_BYTES, _PORTION_TOKENS = 1 << 21, 1 << 17
_CHUNKS_PER_MERGE = 1 << 14
_LONG_WORD_THRESHOLD = 1 << 12
_MAX_CACHE_BYTES = 1 << 22
# Safe split points: no word spans a visible-to-whitespace or letter-to-punctuation boundary.
_CHUNK_BOUNDARIES = [
    (byte_table(range(0x21, 0x7F)), byte_table(b" \n")),
    (byte_table(string.ascii_letters.encode()), byte_table(b".,")),
]
# Bytes that a byte-level vocabulary maps to the same code point. The rest map to U+0100 onward.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer stored as flat arrays."""

    normalizer: Normalizer | None
    splitter: PreTokenizer
    special_ids: dict[str, int]
    symbol_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: pa.Array
    separator: bytes


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE ``tokenizers`` file, with or without an end-of-word suffix.

    Its pre-tokenizer must split on whitespace and punctuation, as is standard for these files. The
    file is read only on the driver. Unsupported options raise ``ValueError``.
    """
    tokenizer = Tokenizer.from_file(str(path))
    config = json.loads(tokenizer.to_str())
    _validate_options(config)
    model = config["model"]
    token_to_id = tokenizer.get_vocab()

    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(remapped_bytes)}
    symbol_ids = np.zeros((2, 0x100 + len(remapped_bytes)), np.int32)
    for char in char_to_byte:
        symbol_ids[:, ord(char)] = (
            token_to_id[char],
            token_to_id[char + (model["end_of_word_suffix"] or "")],
        )

    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in model["merges"]
    ]
    left, right, merged = np.array(merges, np.int32).T
    ranks = np.arange(len(merges))
    rank_by_id = np.full(max(token_to_id.values()) + 1, -1)
    np.maximum.at(rank_by_id, merged, ranks)
    if (np.maximum(rank_by_id[left], rank_by_id[right]) >= ranks).any():
        raise ValueError("a merge is ranked before one that makes its parts")
    keys = _pair_keys(left, right)

    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_bytes = [None] * len(rank_by_id)
    for token, token_id in token_to_id.items():
        is_byte_level = config["decoder"] and token not in special_ids
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return Vocabulary(
        normalizer=tokenizer.normalizer,
        splitter=tokenizer.pre_tokenizer,
        special_ids=special_ids,
        symbol_ids=symbol_ids,
        pair_keys=np.sort(keys),
        pair_ranks=np.argsort(keys).astype(np.int32),
        merged_ids=merged.copy(),
        spellings=pa.array(token_bytes, pa.binary()),
        separator=b"" if config["decoder"] else b" ",
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document into a ``token_ids`` column, replacing it if it exists.

    No special tokens are added, but any that appear in the text map to their ids. Null or empty
    text yields no tokens, and long text is never truncated. Document ids are ignored, and
    duplicate rows are preserved.
    """
    vocab_broadcast = prepare(documents.sparkSession).sparkContext.broadcast(
        vars(vocabulary)
    )
    encoder = _Encoder()

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts, Vocabulary(**vocab_broadcast.value))

    # The explode stops Spark from re-evaluating the UDF when a downstream Python UDF reads the ids.
    return documents.withColumn(
        "token_ids", F.explode(F.array(encode_udf(text_or_empty())))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` string column, replacing it if it exists.

    A tokenizer with a byte-level decoder restores the original text. One without a decoder returns
    the raw token strings joined by spaces. Special tokens are kept, null and unknown ids are
    skipped, and a null list yields an empty string.
    """
    sc = prepare(df.sparkSession).sparkContext
    vocab_broadcast = sc.broadcast((vocabulary.spellings, vocabulary.separator))

    @F.arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode(token_ids, *vocab_broadcast.value)

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in a single pass, using one Python worker per task."""
    vocab_broadcast = prepare(documents.sparkSession).sparkContext.broadcast(
        vars(vocabulary)
    )
    encoder = _Encoder()

    @F.arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        worker_vocab = Vocabulary(**vocab_broadcast.value)
        token_ids = encoder.encode(texts, worker_vocab)
        decoded = _decode(token_ids, worker_vocab.spellings, worker_vocab.separator)
        return pa.StructArray.from_arrays(
            [token_ids, decoded], ["token_ids", "decoded"]
        )

    result_col = round_trip_udf(text_or_empty())
    return documents.withColumns(
        {"token_ids": result_col.token_ids, "decoded": result_col.decoded}
    )


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to non-empty words. Return the flattened tokens and the count per word."""
    offsets = lengths_to_offsets(lengths)
    tokens = np.full(len(symbols), -1, np.int32)
    for word_idx in np.flatnonzero(lengths > _LONG_WORD_THRESHOLD):
        span = slice(offsets[word_idx], offsets[word_idx + 1])
        tokens[span] = _merge_long_word(symbols[span], vocabulary)
    positions = np.flatnonzero(
        np.repeat(lengths <= _LONG_WORD_THRESHOLD, lengths)
    ).astype(np.int32)
    symbols, is_last = symbols[positions], np.isin(positions, offsets[1:] - 1)
    ranks, is_stale = np.full(len(symbols), _NO_MERGE, np.int32), ~is_last
    while len(symbols):
        idx = np.flatnonzero(is_stale & ~is_last)
        ranks[idx] = _lookup_pair_ranks(symbols[idx], symbols[idx + 1], vocabulary)
        word_ends = np.flatnonzero(is_last) + 1
        ranks[word_ends - 1] = _NO_MERGE
        word_lengths = np.diff(word_ends, prepend=0)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_ends - word_lengths), word_lengths
        )

        is_active = min_ranks != _NO_MERGE
        done_idx = np.flatnonzero(~is_active)
        tokens[positions[done_idx]] = symbols[done_idx]

        idx = np.flatnonzero((ranks == min_ranks) & is_active)
        # Pairs overlap in a run such as "aaa", so merge every other one, starting from the left.
        idx = idx[ranges(0, find_runs(idx - np.arange(len(idx)))[1]) % 2 == 0]
        symbols[idx], is_last[idx] = vocabulary.merged_ids[ranks[idx]], is_last[idx + 1]
        is_active[idx + 1] = False
        is_stale = np.zeros(len(symbols), bool)
        is_stale[idx] = is_stale[idx - 1] = True
        active_idx = np.flatnonzero(is_active)
        symbols, ranks, positions, is_last, is_stale = (
            column[active_idx]
            for column in (symbols, ranks, positions, is_last, is_stale)
        )
    token_positions = np.flatnonzero(tokens >= 0)
    return tokens[token_positions], np.diff(np.searchsorted(token_positions, offsets))


def _merge_long_word(word: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a word's tokens, each at the position of its first symbol, with -1 elsewhere.

    A long word needs thousands of rounds, so a full scan per round is too slow. Pairs are indexed
    by rank instead, and each round touches only the lowest-ranked pairs and their neighbours.
    """
    symbols = np.append(word, np.int32(-1))
    end = len(word)
    prev_pos = np.arange(-1, end)
    next_pos = np.minimum(np.arange(1, end + 2), end)
    positions_by_rank = defaultdict(list)
    rank_heap = []
    changed = np.arange(end - 1)

    def get_ranks(positions: np.ndarray) -> np.ndarray:
        return _lookup_pair_ranks(
            symbols[positions], symbols[next_pos[positions]], vocabulary
        )

    while True:
        for position, rank in zip(changed.tolist(), get_ranks(changed).tolist()):
            if rank != _NO_MERGE:
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank[rank].append(position)
        if not rank_heap:
            return symbols[:end]
        rank = heapq.heappop(rank_heap)
        idx = np.unique(positions_by_rank.pop(rank))
        changed = idx = idx[get_ranks(idx) == rank]
        if len(idx):
            run_ids = np.cumsum(idx != np.roll(next_pos[idx], 1))
            idx = idx[ranges(0, find_runs(run_ids)[1]) % 2 == 0]
            symbols[idx], symbols[next_pos[idx]] = vocabulary.merged_ids[rank], -1
            next_pos[idx] = next_pos[next_pos[idx]]
            prev_pos[next_pos[idx]] = idx
            changed = np.concatenate([prev_pos[idx], idx])


def _validate_options(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    context_flags = ("single_word", "lstrip", "rstrip")
    checks = {
        "a model other than BPE": model["type"] != "BPE",
        "dropout": model.get("dropout"),
        "a subword prefix": model.get("continuing_subword_prefix"),
        "ignore_merges": model.get("ignore_merges"),
        "symbols other than bytes": last_step.get("type") != "ByteLevel",
        "add_prefix_space": last_step.get("add_prefix_space"),
        "this decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        "added tokens that span words or depend on their context": any(
            any(map(token.get, context_flags))
            or (token["normalized"] and config["normalizer"])
            or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [name for name, present in checks.items() if present]:
        raise ValueError(f"not supported: {', '.join(unsupported)}")


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _lookup_pair_ranks(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    keys = _pair_keys(left, right)
    idx = np.searchsorted(vocabulary.pair_keys[:-1], keys)
    return np.where(
        vocabulary.pair_keys[idx] == keys, vocabulary.pair_ranks[idx], _NO_MERGE
    )


class _Encoder:
    """Encodes texts, caching the tokens of the first chunks seen in each task."""

    def __init__(self):
        self._chunks = pa.array([], pa.binary())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
        """Return a list of token ids for each text."""
        return apply_in_slices(
            lambda batch: self._encode(batch, vocabulary), texts, limit=_PORTION_BYTES
        )

    def _encode(self, texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for before, after in _CHUNK_BOUNDARIES:
            is_boundary[1:-1] |= flag_bytes(data[:-1], before) & flag_bytes(
                data[1:], after
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._chunks)

        chunks = pa.concat_arrays(
            [self._chunks, to_binary_array(data, np.diff(boundaries))]
        ).dictionary_encode()
        starts = range(num_cached, len(chunks.dictionary), _CHUNKS_PER_MERGE)
        new_batches = (
            to_python_strings(chunks.dictionary[start : start + _CHUNKS_PER_MERGE])
            for start in starts
        )
        tokens = pa.concat_arrays(
            [
                self._tokens,
                *(_encode_chunks(batch, vocabulary) for batch in new_batches),
            ]
        )
        num_to_cache = (
            np.searchsorted(flatten_bytes(chunks.dictionary)[1], _MAX_CACHE_BYTES) - 1
        )
        self._chunks, self._tokens = (
            chunks.dictionary[:num_to_cache],
            tokens[:num_to_cache],
        )

        encoded = tokens.take(chunks.indices[num_cached:])
        text_offsets = encoded.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(text_offsets, encoded.values)


def _encode_chunks(chunks: list[str], vocabulary: Vocabulary) -> pa.ListArray:
    words, word_offsets, special_words = _split_words(chunks, vocabulary)
    code_points, lengths = to_code_points(words)
    last_idx = np.cumsum(lengths) - 1
    symbols = vocabulary.symbol_ids[0, code_points]
    symbols[last_idx] = vocabulary.symbol_ids[1, code_points[last_idx]]
    symbols[last_idx[list(special_words)]] = list(special_words.values())
    tokens, counts = merge_words(symbols, lengths, vocabulary)
    return to_list_array(tokens, np.diff(lengths_to_offsets(counts)[word_offsets]))


def _split_words(
    chunks: list[str], vocabulary: Vocabulary
) -> tuple[list[str], list[int], dict[int, int]]:
    """Return all words, each chunk's offset into them, and special token ids by word index.

    Each special token appears in the word list as a one-character placeholder.
    """
    longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    normalize = (
        vocabulary.normalizer.normalize_str
        if vocabulary.normalizer is not None
        else str
    )
    pre_tokenize = vocabulary.splitter.pre_tokenize_str
    words, offsets, special_words = [], [0], {}
    for chunk in chunks:
        for i, part in enumerate(special_pattern.split(chunk)):
            if i % 2:
                special_words[len(words)] = vocabulary.special_ids[part]
                words.append("!")
            else:
                words += [word for word, _ in pre_tokenize(normalize(part)) if word]
        offsets.append(len(words))
    return words, offsets, special_words


def _decode(token_ids: pa.Array, token_bytes: pa.Array, separator: bytes) -> pa.Array:
    slices = list(slice_by_size(flatten_lists(token_ids)[1], _PORTION_TOKENS)) or [
        slice(0, 0)
    ]
    return pa.concat_arrays(
        [
            _decode_batch(token_ids[row_slice], token_bytes, separator)
            for row_slice in slices
        ]
    )


def _decode_batch(
    token_ids: pa.Array, token_bytes: pa.Array, separator: bytes
) -> pa.Array:
    ids, counts = flatten_lists(token_ids)
    in_vocab = (ids >= 0) & (ids < len(token_bytes))
    in_vocab[in_vocab] = np.asarray(token_bytes.is_valid())[
        ids[in_vocab].astype(np.int32)
    ]
    counts = counts - np.diff(
        np.searchsorted(np.flatnonzero(~in_vocab), lengths_to_offsets(counts))
    )
    tokens = to_list_array(token_bytes.take(ids[in_vocab].astype(np.int32)), counts)
    return pa.array(to_python_strings(pc.binary_join(tokens, separator)), pa.string())
