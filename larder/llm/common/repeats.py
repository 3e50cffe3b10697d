"""Find hashed keys that occur more than once across a corpus.

A corpus has far more n-grams, band keys or anchors than rows, and most occur once. The overhead of
one Spark row per key would exceed the cost of processing it, so keys are shuffled as packed arrays:

1. Each task groups its rows into chunks of about a million keys. It pre-aggregates each chunk's
   key counts and sends every distinct key to the bucket that covers its hash range.
2. Each bucket sums the counts and responds to every chunk that sent it a request.
3. A chunk's responses are joined with its state, which records where the keys occurred. The state
   is serialized and split evenly across the chunk's messages.

Messages store the chunk id in the ``parcel`` column and the bucket id in the ``cell`` column.

A chunk is sent to at most ``FAN_OUT`` destinations, so its messages stay large. If there are more
buckets than that, it is routed through relays that cover wider hash ranges. A relay merges its
requests into a new chunk, queries the narrower ranges, and forwards their responses back.

A key is sent once per chunk regardless of its frequency, and occurrences return to their own chunk,
so there are no hot keys. Chunks are built from sorted rows, so task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)
from larder.llm.common.batches import flatten_bytes, to_binary_array
from larder.llm.common.frames import get_shuffle_partitions
from larder.llm.common.tokens import uint64_view

# Equal-length arrays with one element per key occurrence.
KeyArrays = dict[str, np.ndarray]
CODE_BITS = 56
FAN_OUT = 2048

_PARCEL_KEYS = 1 << 20
_PARCEL_BYTES = 1 << 23
_CELL_KEYS = 1 << 19
_CELLS_PER_TASK = 16
_RANK_BITS = CODE_BITS // 2
_HASH_MULTIPLIER = 0x9E3779B97F4A7D
# In a response, ``keys`` holds the codes of the repeated keys.
_PAYLOAD_COLUMNS = ["keys", "counts", "marks", "owners", "found"]
_MESSAGE_SCHEMA = "cell long, parcel long, " + ", ".join(
    f"{column} binary" for column in _PAYLOAD_COLUMNS
)


def find_repeated_keys(
    df: DataFrame,
    sort_columns: Sequence[str],
    expected_keys: int,
    extract_keys: Callable[
        [pa.RecordBatch], Iterable[tuple[pa.RecordBatch, KeyArrays]]
    ],
    finalize: Callable[[pa.Table, KeyArrays], pa.Table],
    schema: str,
) -> DataFrame:
    """Count the keys produced by ``extract_keys`` and apply ``finalize`` to the repeated ones.

    ``extract_keys`` yields batches of owners (the source rows, such as documents or lines) with
    their key occurrences: a uniformly distributed 64-bit ``key``, the ``owner`` row index, an
    optional ``mark``, and any other integer arrays.

    ``finalize`` receives complete owner batches and, in arbitrary order, their occurrences of keys
    that appear at least twice. Each key is replaced by its corpus-wide ``count``, a unique ``code``
    of ``CODE_BITS`` bits, and the minimum ``mark`` across all its occurrences.

    Rows that tie on ``sort_columns`` must be identical. ``expected_keys`` is only used to choose
    the number of buckets and tasks.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    stages = plan_shuffle_stages(
        max(math.ceil(expected_keys / _CELL_KEYS), min(2 * num_partitions, FAN_OUT))
    )
    num_buckets = stages[-1].ranges
    num_tasks = max(num_buckets // _CELLS_PER_TASK, num_partitions)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extracted = (item for batch in batches for item in extract_keys(batch))
        for chunk_id, chunk in enumerate(
            _coalesce_batches(extracted), TaskContext.get().partitionId() << 32
        ):
            yield stages[0].ask_about_occurrences(chunk_id, *chunk)

    def shuffle_and_apply(
        messages: DataFrame,
        key: str,
        handler: Callable,
        output_schema: str = _MESSAGE_SCHEMA,
    ):
        groups = messages.repartition(num_tasks, key).groupBy(key)
        return groups.applyInArrow(lambda table: handler(table), output_schema)

    messages = df.sortWithinPartitions(*sort_columns).mapInArrow(
        build_requests, _MESSAGE_SCHEMA
    )
    for prev_stage, stage in zip(stages, stages[1:]):
        relays_per_range = num_buckets // prev_stage.ranges
        relay_id = F.col("cell") * relays_per_range + F.pmod(
            F.xxhash64("parcel"), F.lit(relays_per_range)
        )
        messages = shuffle_and_apply(
            messages.withColumn("relay", relay_id), "relay", stage.pass_on
        )
    messages = shuffle_and_apply(messages, "cell", stages[-1].answer)
    for stage in stages[1:]:
        messages = shuffle_and_apply(messages, "parcel", stage.pass_back)
    return shuffle_and_apply(
        messages,
        "parcel",
        lambda responses: finalize(*_unpack_responses(responses)),
        schema,
    )


@dataclass(frozen=True)
class ShuffleStage:
    """A shuffle into ``ranges`` equal hash ranges that sends the low ``key_bytes`` of each key."""

    ranges: int
    key_bytes: int

    def ask_about_occurrences(
        self, chunk_id: int, owners: pa.Table, occurrences: KeyArrays
    ) -> pa.RecordBatch:
        """Pre-aggregate a chunk's key occurrences and build its request messages."""
        order = np.argsort(occurrences["key"])
        occurrences = {name: occurrences.pop(name)[order] for name in list(occurrences)}
        starts, counts = find_runs(occurrences["key"])
        key_stats = {"key": occurrences.pop("key")[starts], "count": counts}
        if "mark" in occurrences:
            key_stats["mark"] = np.minimum.reduceat(
                occurrences.pop("mark").view(np.int64), starts
            )
        occurrences["opens_key"] = np.zeros(len(order), bool)
        occurrences["opens_key"][starts] = True
        return self._ask(
            chunk_id, key_stats, {"owners": owners, "found": pa.table(occurrences)}
        )

    def pass_on(self, requests: pa.Table) -> pa.Table:
        """Merge a relay's incoming requests into new ones, carrying the originals as state."""
        relay_id = requests["relay"][0].as_py()
        requests = requests.drop_columns("relay").sort_by("parcel")
        key_stats, _ = self._add_up(requests)
        return pa.Table.from_batches(
            [self._ask(relay_id, key_stats, {"found": requests})]
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Build a bucket's responses. A code packs the bucket id and rank among repeated keys."""
        key_stats, key_indices = self._add_up(requests)
        key_stats["code"] = requests["cell"][0].as_py() << _RANK_BITS | np.cumsum(
            key_stats["count"] > 1
        )
        return self._reply(requests, key_stats, key_indices)

    def pass_back(self, responses: pa.Table) -> pa.Table:
        """Convert the responses a relay received into responses to the original requests."""
        responses = responses.sort_by("cell")
        requests = _deserialize_table(responses["found"])
        return self._reply(
            requests, _parse_responses(responses), self._add_up(requests)[1]
        )

    def _ask(
        self, chunk_id: int, key_stats: KeyArrays, state: dict[str, pa.Table]
    ) -> pa.RecordBatch:
        bucket_ids = ((key_stats["key"] >> 32) * np.uint64(self.ranges) >> 32).view(
            np.int64
        )
        starts, sizes = find_runs(bucket_ids)
        bucket_ids = bucket_ids[starts]
        # A chunk with no keys still needs one message to carry its state.
        if not len(bucket_ids):
            bucket_ids, sizes = np.array([chunk_id % self.ranges]), [0]
        arrays = {
            "keys": key_stats["key"]
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : self.key_bytes],
            "counts": key_stats["count"].astype(np.uint32),
        }
        if "mark" in key_stats:
            arrays["marks"] = key_stats["mark"]
        payload = {
            name: to_binary_array(values, sizes) for name, values in arrays.items()
        }
        payload |= {
            name: _serialize_table(table, len(bucket_ids))
            for name, table in state.items()
        }
        return _build_messages(bucket_ids, chunk_id, payload)

    def _add_up(self, requests: pa.Table) -> tuple[KeyArrays, np.ndarray]:
        """Return sorted distinct keys with totals, and each requested key's index among them."""
        requested_keys = uint64_view(flatten_bytes(requests["keys"])[0])[
            :: self.key_bytes
        ]
        requested_keys = requested_keys & np.uint64((1 << 8 * self.key_bytes) - 1)
        order = np.argsort(requested_keys)
        starts, run_lengths = find_runs(requested_keys[order])
        key_indices = np.empty_like(order)
        key_indices[order] = lengths_to_parent_indices(run_lengths)
        counts = _read_payload_array(requests, "counts", np.uint32)[order]
        totals = np.minimum(np.add.reduceat(counts, starts, dtype=np.int64), 2**32 - 1)
        key_stats = {
            "key": requested_keys[order[starts]],
            "count": totals.astype(np.uint32),
        }
        if len(marks := _read_payload_array(requests, "marks", np.int64)):
            key_stats["mark"] = np.minimum.reduceat(marks[order], starts)
        return key_stats, key_indices

    def _reply(
        self, requests: pa.Table, key_stats: KeyArrays, key_indices: np.ndarray
    ) -> pa.Table:
        """Respond with each requested key's total, plus its code and minimum mark if repeated."""
        key_offsets = flatten_bytes(requests["keys"])[1] // self.key_bytes
        totals = key_stats["count"][key_indices]
        repeated = np.flatnonzero(totals > 1)
        repeats_per_request = np.diff(np.searchsorted(repeated, key_offsets))
        payload = {
            "keys": to_binary_array(
                key_stats["code"][key_indices[repeated]], repeats_per_request
            ),
            "counts": to_binary_array(totals, np.diff(key_offsets)),
            **{name: requests[name].combine_chunks() for name in ("owners", "found")},
        }
        if "mark" in key_stats:
            payload["marks"] = to_binary_array(
                key_stats["mark"][key_indices[repeated]], repeats_per_request
            )
        bucket_ids = np.asarray(requests["cell"])
        chunk_ids = np.asarray(requests["parcel"])
        return pa.Table.from_batches([_build_messages(bucket_ids, chunk_ids, payload)])


def plan_shuffle_stages(min_buckets: int) -> list[ShuffleStage]:
    """Plan the fewest stages that reach ``min_buckets``, each subdividing the previous ranges."""
    num_stages = next(n for n in count(1) if FAN_OUT**n >= min_buckets)
    fan_out = next(n for n in count(1) if n**num_stages >= min_buckets)
    # The bucket id implies a key's high bits, but a relay needs them to route to the next range.
    return [
        ShuffleStage(fan_out ** (stage + 1), 6 if num_stages == 1 else 8)
        for stage in range(num_stages)
    ]


def rank_by_frequency(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a global sort key for each repeated key: log count first, then a hash of its code."""
    log_counts = np.frexp(counts.astype(np.float64) ** 2)[1].astype(np.int64)
    return log_counts << CODE_BITS | codes * _HASH_MULTIPLIER & (1 << CODE_BITS) - 1


def _coalesce_batches(
    extracted: Iterable[tuple[pa.RecordBatch, KeyArrays]],
) -> Iterator[tuple[pa.Table, KeyArrays]]:
    buffer, num_keys, num_bytes = [], 0, 0
    for owners, occurrences in extracted:
        buffer.append((owners, occurrences))
        num_keys = num_keys + len(occurrences["key"])
        num_bytes = num_bytes + owners.nbytes
        if num_keys >= _PARCEL_KEYS or num_bytes >= _PARCEL_BYTES:
            chunk = _concatenate(buffer)
            buffer = []
            num_keys = 0
            num_bytes = 0
            yield chunk
    if buffer:
        yield _concatenate(buffer)


def _concatenate(
    extracted: list[tuple[pa.RecordBatch, KeyArrays]],
) -> tuple[pa.Table, KeyArrays]:
    batches, key_arrays = zip(*extracted)
    for arrays, row_offset in zip(
        key_arrays, lengths_to_offsets([len(batch) for batch in batches])
    ):
        arrays["owner"] = (arrays["owner"] + row_offset).astype(np.int32)
    occurrences = {
        name: np.concatenate([arrays[name] for arrays in key_arrays])
        for name in key_arrays[0]
    }
    return pa.Table.from_batches(batches), occurrences


def _parse_responses(responses: pa.Table) -> KeyArrays:
    """Return each key's total in request order. Code and mark are zero for non-repeated keys."""
    key_stats = {"count": _read_payload_array(responses, "counts", np.uint32)}
    repeated = np.flatnonzero(key_stats["count"] > 1)
    for name, column in (("code", "keys"), ("mark", "marks")):
        if len(values := _read_payload_array(responses, column, np.int64)) == len(
            repeated
        ):
            key_stats[name] = np.zeros(len(key_stats["count"]), np.int64)
            key_stats[name][repeated] = values
    return key_stats


def _unpack_responses(responses: pa.Table) -> tuple[pa.Table, KeyArrays]:
    # Sorting by bucket restores the order in which the keys and state slices were sent.
    responses = responses.sort_by("cell")
    key_stats = _parse_responses(responses)
    state = _deserialize_table(responses["found"])
    key_indices = np.cumsum(np.asarray(state["opens_key"])) - 1
    repeated = np.flatnonzero(key_stats["count"][key_indices] > 1)
    occurrences = {
        name: np.asarray(state[name])[repeated]
        for name in state.drop("opens_key").column_names
    }
    occurrences |= {
        name: values[key_indices[repeated]].astype(np.int64)
        for name, values in key_stats.items()
    }
    return _deserialize_table(responses["owners"]), occurrences


def _build_messages(
    bucket_ids: np.ndarray, chunk_ids: np.ndarray | int, payload: dict
) -> pa.RecordBatch:
    nulls = pa.nulls(len(bucket_ids), pa.binary())
    routing_columns = {
        "cell": bucket_ids,
        "parcel": np.full(len(bucket_ids), chunk_ids, np.int64),
    }
    return pa.record_batch(
        routing_columns | {name: payload.get(name, nulls) for name in _PAYLOAD_COLUMNS}
    )


def _read_payload_array(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    return flatten_bytes(messages[column])[0].view(dtype)


def _serialize_table(table: pa.Table, num_slices: int) -> pa.Array:
    sink = pa.BufferOutputStream()
    int_columns = [
        field.name for field in table.schema if pa.types.is_integer(field.type)
    ]
    write_options = {"use_dictionary": False, "write_statistics": False}
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_byte_stream_split=int_columns,
        **write_options,
    )
    data = np.frombuffer(sink.getvalue(), np.uint8)
    return to_binary_array(
        data, np.diff(np.arange(num_slices + 1) * len(data) // num_slices)
    )


def _deserialize_table(slices: pa.ChunkedArray) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(flatten_bytes(slices)[0])).read(
        use_threads=False
    )
