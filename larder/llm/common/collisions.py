"""Find connected components of similar sets from buckets of candidates.

Two sets are linked if they share a bucket and their Jaccard similarity meets a threshold. The
components are exact, but are computed without materializing every pair in a bucket:

1. Buckets are split into small blocks, and each bucket's leader (its most representative member) is
   replicated to all of them. Each member generates one candidate pair, with its nearest neighbour
   in the block. This connects a cluster of near-duplicates of any size in linear time.
2. If a bucket still spans several components, its members are compared across components in tiles
   of bounded size. The largest component is never compared with itself. If many members fall
   outside it, the caller can first reassign them to more selective buckets.

Both steps filter on sketches that give an upper bound on similarity, so the filter has no false
negatives. The caller verifies the candidate pairs exactly.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common.arrays import (
    mix,
    lengths_to_parent_indices,
    slice_by_size,
    ranges,
    find_runs,
)
from larder.llm.common.batches import (
    columns_to_numpy,
    flatten_bytes,
    to_binary_array,
    rebatch_by_key,
)
from larder.llm.common.frames import checkpoint
from larder.llm.common.union_find import union_find

_PAIR_BATCH_SIZE = 1 << 13
# A bucket is oversized if it has more than this many members outside its largest component.
_LARGE_GROUP_SIZE = 128
_WHOLE, _LEFT, _RIGHT = 0, 1, 2


def as_ratio(threshold: float) -> tuple[int, int]:
    """Convert a threshold to (numerator, denominator) so that ties are compared without rounding."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6).as_integer_ratio()


def build_parity_sketches(
    owners: np.ndarray, elements: np.ndarray, sets: int, num_bits: int
) -> pa.Array:
    """Build a ``num_bits``-bit parity sketch for each set, where every element flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
    difference.
    """
    bit_idx = owners.astype(np.int64) * num_bits + (
        mix(elements) % np.uint64(num_bits)
    ).view(np.int64)
    words = np.zeros(sets * num_bits // 64, np.int64)
    np.bitwise_xor.at(words, bit_idx >> 6, 1 << (bit_idx & 63))
    return to_binary_array(words, np.full(sets, num_bits // 64))


def find_similar_components(
    sets: DataFrame,
    postings: DataFrame,
    threshold: float,
    confirm: Callable[[DataFrame], DataFrame],
    regroup: Callable[[DataFrame], DataFrame] | None = None,
    block_size: int = 32,
    tile_size: int = 512,
) -> DataFrame:
    """Return the component ``root`` for each linked ``node``. Roots themselves are omitted.

    ``sets`` has one row per ``node``, with its ``size``, the count of elements unique to it
    (``private``), a ``sketch`` of its remaining elements, and a ``weight`` that is higher for more
    representative sets.

    ``postings`` assigns a ``node``, with its ``size`` and ``weight``, to a ``bucket``, where it is
    compared with sets of size up to ``reach``. A node's reach must not increase with the bucket id.

    ``confirm`` filters candidate pairs (``a``, ``b``) to true matches. ``regroup`` returns new
    postings for the rows of ``sets`` that are in oversized buckets.
    """
    members = checkpoint(_get_shared_postings(postings))
    nearest_pairs = _propose(
        _split_into_blocks(members, block_size), sets, threshold, nearest_only=True
    )
    roots = union_find(checkpoint(confirm(checkpoint(nearest_pairs))))

    def with_component(df: DataFrame) -> DataFrame:
        return df.join(roots, "node", "left").withColumn(
            "part", F.coalesce("root", "node")
        )

    split_buckets = _find_split_buckets(with_component(members))
    if (
        regroup
        and not (
            oversized_buckets := split_buckets.filter(
                F.col("others") > _LARGE_GROUP_SIZE
            )
        ).isEmpty()
    ):
        nodes_to_regroup = members.join(oversized_buckets, "bucket", "left_semi")
        nodes_to_regroup = checkpoint(sets.join(nodes_to_regroup, "node", "left_semi"))
        regrouped = checkpoint(
            _get_shared_postings(checkpoint(regroup(nodes_to_regroup)))
        )
        split_buckets = split_buckets.filter(
            F.col("others") <= _LARGE_GROUP_SIZE
        ).union(_find_split_buckets(with_component(regrouped)))
        members = members.union(regrouped)
    tiles = _build_tiles(with_component(members), split_buckets, tile_size)
    remaining_pairs = checkpoint(_propose(tiles, sets, threshold, nearest_only=False))
    if remaining_pairs.isEmpty():
        return roots
    return union_find(confirm(remaining_pairs).select("a", "b").union(roots))


def find_candidate_pairs(
    sets: DataFrame, postings: DataFrame, threshold: float, tile_size: int = 512
) -> DataFrame:
    """Return every pair ``a`` < ``b`` that shares a bucket and passes the sketch filter."""
    labeled_members = checkpoint(_get_shared_postings(postings)).withColumn(
        "part", F.col("node")
    )
    tiles = _build_tiles(
        labeled_members, _find_split_buckets(labeled_members), tile_size
    )
    return checkpoint(_propose(tiles, sets, threshold, nearest_only=False))


def _get_shared_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of buckets with multiple members.

    Buckets with identical members are deduplicated, keeping the lowest bucket id.
    """
    buckets = (
        postings.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("node")).alias("roll"),
            F.min("node").alias("lowest"),
            F.min("size").alias("smallest"),
            F.max_by("node", "weight").alias("leader"),
        )
        .filter("members > 1")
        .groupBy("members", "roll", "lowest", "smallest")
        .agg(F.min("bucket").alias("bucket"), F.min("leader").alias("leader"))
    )
    members = postings.join(buckets, "bucket").filter("reach >= smallest")
    return members.select("bucket", "node", "members", "leader")


def _split_into_blocks(members: DataFrame, block_size: int) -> DataFrame:
    block_members = members.withColumn(
        "block", _deal(F.ceil(F.col("members") / block_size))
    )
    leaders = block_members.filter(F.col("members") > block_size).select(
        "bucket", "block", "leader"
    )
    return (
        block_members.select("bucket", "block", "node")
        .union(leaders.distinct())
        .selectExpr(
            "xxhash64(bucket, block) AS tile",
            f"{_WHOLE} AS side",
            "node",
            "node AS part",
        )
    )


def _find_split_buckets(labeled_members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components (``part`` values).

    Each row has the largest component (``main``) and the member counts inside it (``in_main``) and
    outside it (``others``).
    """
    component_sizes = labeled_members.groupBy("bucket", "part").count()
    return checkpoint(
        component_sizes.groupBy("bucket")
        .agg(
            F.max(F.struct("count", "part")).alias("main"),
            F.sum("count").alias("total"),
        )
        .filter("total > main.count")
        .selectExpr(
            "bucket",
            "main.part main",
            "main.count in_main",
            "total - main.count others",
        )
    )


def _build_tiles(
    labeled_members: DataFrame, split_buckets: DataFrame, tile_size: int
) -> DataFrame:
    """Build a tile for each block pair in a split bucket, unless both are in its main component."""
    in_main = F.expr("part = main")
    num_main_blocks, num_other_blocks = (
        F.ceil(F.col(count_col) / tile_size) for count_col in ("in_main", "others")
    )
    block = F.when(in_main, num_other_blocks + _deal(num_main_blocks)).otherwise(
        _deal(num_other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, num_other_blocks).otherwise(num_other_blocks + num_main_blocks)
        - 1,
    )
    return (
        labeled_members.join(split_buckets, "bucket")
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            f"if(block = partner, {_WHOLE}, if(block < partner, {_LEFT}, {_RIGHT})) AS side",
            "node",
            "part",
        )
    )


def _deal(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_blocks)


def _propose(
    tiles: DataFrame, sets: DataFrame, threshold: float, nearest_only: bool
) -> DataFrame:
    ratio = as_ratio(threshold)

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            yield from _filter_pairs_by_sketch(table, ratio, nearest_only)

    joined_df = tiles.join(
        sets.select("node", "size", "private", "weight", "sketch"), "node"
    )
    # Sort the highest-weight member last so that every other member can pair with it.
    sorted_df = joined_df.repartition("tile").sortWithinPartitions(
        "tile", "side", "weight", "node"
    )
    return sorted_df.mapInArrow(generate_candidates, "a long, b long").distinct()


def _filter_pairs_by_sketch(
    table: pa.Table, ratio: tuple[int, int], nearest_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the cross-component pairs whose similarity upper bound meets the threshold.

    Each row is compared with the later rows of its tile, or with the other side of a two-sided tile.
    """
    tile, side, node, part, size, private = columns_to_numpy(
        table, "tile", "side", "node", "part", "size", "private"
    )
    sketches = flatten_bytes(table["sketch"])[0].view(np.uint64).reshape(len(table), -1)
    partner_starts = np.where(
        side == _WHOLE, np.arange(1, len(table) + 1), _run_ends(tile, side)
    )
    partner_counts = _run_ends(tile) - partner_starts
    for row_slice in slice_by_size(partner_counts, _PAIR_BATCH_SIZE):
        a = lengths_to_parent_indices(partner_counts[row_slice]) + row_slice.start
        b = ranges(partner_starts[row_slice], partner_counts[row_slice])
        is_cross_component = part[a] != part[b]
        a = a[is_cross_component]
        b = b[is_cross_component]
        hamming_distance = np.bitwise_count(sketches[a] ^ sketches[b]).sum(
            axis=1, dtype=np.int64
        )
        min_diff = np.maximum(
            hamming_distance + private[a] + private[b], np.abs(size[a] - size[b])
        )
        total_size = size[a] + size[b]
        candidate_idx = np.flatnonzero(
            (total_size - min_diff) * ratio[1] >= (total_size + min_diff) * ratio[0]
        )
        if nearest_only:
            candidate_idx = candidate_idx[
                np.lexsort((min_diff[candidate_idx], a[candidate_idx]))
            ]
            candidate_idx = candidate_idx[find_runs(a[candidate_idx])[0]]
        a = node[a[candidate_idx]]
        b = node[b[candidate_idx]]
        yield pa.record_batch([np.minimum(a, b), np.maximum(a, b)], ["a", "b"])


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    starts, lengths = find_runs(*columns)
    return np.repeat(starts + lengths, lengths)
