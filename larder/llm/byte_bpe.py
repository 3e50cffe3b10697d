"""Linear-time byte-level BPE encoding using longest-match search with backtracking.

A token sequence equals the output of rank-ordered merging if and only if every adjacent pair is
compatible, meaning that it re-encodes on its own to the same two tokens (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). The merges therefore never need to run on the text:

1. Bytes are read as Latin-1 characters, and an Aho-Corasick automaton over the vocabulary finds the
   longest token starting at each byte of a piece (one match of the split pattern).
2. The encoder takes the longest token that is compatible with the previous one. If there is none,
   it backtracks and shortens the previous token. Compatibility checks are memoized.

Every prefix has exactly one compatible sequence, so no position is reached twice. The vocabulary is
broadcast and no shuffle is needed. The ``tokenizers`` library is used only to apply the split
pattern, because its Unicode tables match those that rank files are used with.
"""

import base64
import math
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from larder.llm.common.batches import (
    flatten_bytes,
    flatten_lists,
    apply_in_slices,
    to_binary_array,
    to_list_array,
)
from larder.llm.common.frames import prepare, text_or_empty
from larder.llm.common.tokens import byte_table, flag_bytes

# Matches contractions, then letters, digits or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_SLICE_BYTES = 1 << 21
_REMEMBERED_PAIRS = 1 << 19
_REMEMBERED_CHUNKS = 1 << 19
_LONGEST_REMEMBERED = 48
_WHITESPACE_END_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
# Safe split points: no piece spans a visible-to-space or letter-to-punctuation boundary.
_CHUNK_BOUNDARIES = [
    (byte_table(set(range(256)) - _WHITESPACE_END_BYTES), byte_table(b" ")),
    (byte_table(string.ascii_letters.encode()), byte_table(b".,\n")),
]


@dataclass(frozen=True)
class RankedTokens:
    """Token bytes indexed by rank (None for unused ids), plus a split pattern.

    Every single byte must be a token. A pattern match must not extend from a visible character
    into a space, or from a letter into a period, comma or line feed. All patterns published with
    rank files satisfy this.
    """

    tokens: tuple[bytes | None, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        assigned_tokens = [token for token in self.tokens if token]
        if len(set(assigned_tokens)) < len(assigned_tokens):
            raise ValueError("a token has two ranks")
        if sum(len(token) == 1 for token in assigned_tokens) < 256:
            raise ValueError("every single byte must be a token")


def load_ranks(path: str | Path, pattern: str = SPLIT_PATTERN) -> RankedTokens:
    """Load a file with one Base64 token and its rank per line. Only the driver needs the file."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    return RankedTokens(
        tuple(map(tokens_by_rank.get, range(max(tokens_by_rank, default=0) + 1))),
        pattern,
    )


def encode(documents: DataFrame, vocabulary: RankedTokens) -> DataFrame:
    """Tokenize each document into a ``token_ids`` column, replacing it if it exists.

    Each pattern match is encoded independently, and special tokens are treated as ordinary text.
    Null or empty text yields no tokens, long text is never truncated, and invalid UTF-8 is treated
    as U+FFFD. Rank ties go to the leftmost merge. Document ids are ignored, duplicate rows are
    preserved, and empty input yields an empty result.
    """
    vocab_broadcast = _broadcast_vocabulary(documents, vocabulary)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return _Codec.of(vocab_broadcast).encode(texts)

    # The explode stops Spark from re-evaluating the UDF when a downstream Python UDF reads the ids.
    return documents.withColumn(
        "token_ids", F.explode(F.array(encode_udf(text_or_empty())))
    )


def decode(df: DataFrame, vocabulary: RankedTokens) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` binary column, replacing it if it exists.

    The result is binary because a slice of the ids may end inside a multi-byte character. Null and
    unknown ids are skipped, and a null list yields empty bytes.
    """
    vocab_broadcast = _broadcast_vocabulary(df, vocabulary)

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _Codec.of(vocab_broadcast).decode(token_ids)

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(documents: DataFrame, vocabulary: RankedTokens) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in a single pass, using one Python worker per task."""
    vocab_broadcast = _broadcast_vocabulary(documents, vocabulary)

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        codec = _Codec.of(vocab_broadcast)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    result_col = round_trip_udf(text_or_empty())
    return documents.withColumns(
        {"token_ids": result_col.token_ids, "decoded": result_col.decoded}
    )


class BacktrackingEncoder:
    """Encodes one piece at a time. Bytes are represented internally as Latin-1 strings."""

    def __init__(self, tokens: tuple[bytes | None, ...]):
        self._spellings = [(token or b"").decode("latin-1") for token in tokens]
        self._lengths = [len(token_str) for token_str in self._spellings]
        self._ranks = {
            token_str: rank
            for rank, token_str in enumerate(self._spellings)
            if token_str
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_str, rank in self._ranks.items():
            self._automaton.add_word(token_str, rank)
        self._automaton.make_automaton()
        self._shorter = _BoundedCache(self._longest_proper_prefix, len(tokens))
        self._history = _BoundedCache(self._replay_merges, len(tokens))
        self.compatible = _BoundedCache(self._stay_apart, _REMEMBERED_PAIRS)

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids of a non-empty piece. An exact vocabulary match yields one id."""
        text = piece.decode("latin-1")
        lengths = self._lengths
        compatible = self.compatible
        if text in self._ranks:
            return [self._ranks[text]]
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_match = [_NO_TOKEN] * len(text)
        for end_idx, token in self._automaton.iter(text):
            longest_match[end_idx + 1 - lengths[token]] = token

        stack = [_NO_TOKEN]
        position = 0
        token = longest_match[0]
        while True:
            if compatible[stack[-1] << 32 | token]:
                stack.append(token)
                position += lengths[token]
                if position == len(text):
                    return stack[1:]
                token = longest_match[position]
            else:
                while (token := self._shorter[token]) == _NO_TOKEN:
                    token = stack.pop()
                    position -= lengths[token]

    def _longest_proper_prefix(self, token: int) -> int:
        token_str = self._spellings[token]
        prefixes = (token_str[:length] for length in range(len(token_str) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
            _NO_TOKEN,
        )

    def _replay_merges(self, token: int) -> list[tuple[float, str, str]]:
        """Return (next rank, first part, last part) for each step of merging a token's bytes."""
        parts, states = list(self._spellings[token]), []
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            rank = min(ranks, default=math.inf)
            states.append((rank, parts[0], parts[-1]))
            if rank == math.inf:
                return states
            idx = ranks.index(rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _stay_apart(self, pair_key: int) -> bool:
        """Check that merges can produce the right token and never cross into the left token."""
        left, right = divmod(pair_key, 1 << 32)
        right_states = self._history[right]
        if right_states[-1][1] != self._spellings[right]:
            return False
        if left == _NO_TOKEN:
            return True
        left_states = self._history[left]
        left_step = 0
        right_step = 0
        while True:
            (left_rank, _, suffix), (right_rank, prefix, _) = (
                left_states[left_step],
                right_states[right_step],
            )
            boundary_rank = self._ranks.get(suffix + prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1


class _BoundedCache(dict):
    """Memoizes a function, evicting the newest half of the entries once ``limit`` is reached."""

    def __init__(self, func: Callable, limit: int):
        super().__init__()
        self._function, self._limit = func, limit

    def __missing__(self, key):
        if len(self) >= self._limit:
            for _ in range(len(self) // 2):
                self.popitem()
        result = self[key] = self._function(key)
        return result


class _Codec:
    """Splits texts into word-sized chunks, and pre-tokenizes and encodes each distinct one once."""

    def __init__(self, tokens: tuple[bytes | None, ...], pattern: str):
        self._backtracker = BacktrackingEncoder(tokens)
        self._words_are_pieces = pattern == SPLIT_PATTERN
        self._matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self._known = _BoundedCache(self._encode_chunk, _REMEMBERED_CHUNKS)
        # Append an empty sentinel entry that all unknown ids map to.
        self._spellings = pa.array([*tokens, None], pa.binary()).fill_null(b"")

    @classmethod
    def of(cls, vocab_broadcast: Broadcast) -> "_Codec":
        """Get or create the worker's codec, cached on the broadcast value for reuse across tasks."""
        if "codec" not in vocab_broadcast.value:
            vocab_broadcast.value["codec"] = cls(**vocab_broadcast.value)
        return vocab_broadcast.value["codec"]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        return apply_in_slices(self._encode_portion, texts, limit=_SLICE_BYTES)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Return the decoded bytes for each list of token ids."""
        (ids, counts), unknown_idx = flatten_lists(token_ids), len(self._spellings) - 1
        indices = np.where((ids >= 0) & (ids < unknown_idx), ids, unknown_idx).astype(
            np.int32
        )
        return pc.binary_join(to_list_array(self._spellings.take(indices), counts), b"")

    def _encode_portion(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for before, after in _CHUNK_BOUNDARIES:
            is_boundary[1:-1] |= flag_bytes(data[:-1], before) & flag_bytes(
                data[1:], after
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        packed_ids = [
            (
                self._known[chunk]
                if len(chunk) <= _LONGEST_REMEMBERED
                else self._encode_chunk(chunk)
            )
            for chunk in np.asarray(chunks.dictionary)
        ]
        ids, chunk_offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(chunks.indices)
        )
        text_offsets = (
            chunk_offsets[np.searchsorted(boundaries, offsets)] // np.int32().itemsize
        )
        return to_list_array(ids.view(np.int32), np.diff(text_offsets))

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if self._words_are_pieces and text.removeprefix(" ").isalpha():
            return array("i", self._backtracker.encode(chunk)).tobytes()
        pieces = (piece.encode() for piece, _ in self._matches(text))
        return b"".join(array("i", self._backtracker.encode(piece)) for piece in pieces)


def _broadcast_vocabulary(df: DataFrame, vocabulary: RankedTokens) -> Broadcast:
    return prepare(df.sparkSession).sparkContext.broadcast(vars(vocabulary))
