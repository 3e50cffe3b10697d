"""Approximate nearest neighbour search using learned partitions.

Vectors of each dimension start in one root partition. A partition is split by a router that one
task trains on a bounded sample of it, and oversized child partitions are split recursively by their
own routers. The index therefore grows with the data while its partitions stay small.

Each vector is assigned to the partition the routers score highest. A query probes its top few
partitions, and the candidates in them are ranked by exact Euclidean distance. The number of probes
is tuned by measuring recall against a brute-force search.

Partitions and the queries routed to them are split into blocks, and a task compares one block of
each, so its memory stays bounded even if a third of the vectors are identical.
"""

import logging
import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common.arrays import combine_hashes, ranges, find_runs
from larder.llm.common.batches import columns_to_numpy, flatten_lists
from larder.llm.common.frames import checkpoint, prepare
from larder.llm.routing import Router, fit_router
from larder.toolkit.relational import first_per_key, top_n_per_key

log = logging.getLogger(__name__)

_BLOCK_VALUES = 1 << 19
_VALUES_AT_ONCE = 1 << 20
_TILES_PER_TASK = 16
_GRAPH_DEGREE, _SAMPLES_PER_PARTITION = 10, 64
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_VISIT_COLUMNS = ["vec_id", "embedding", "partition", "log_chance", "turn"]


@dataclass(frozen=True)
class VectorIndex:
    """Indexed rows (``vec_id``, ``embedding``, ``partition``) and the routers that assigned them.

    ``routers`` holds one DataFrame per level. ``partitions`` holds each partition's ``size`` and
    vector ``length``. ``recall`` is a lower bound on the fraction of the trial queries' true
    neighbours found when probing ``probes`` partitions.
    """

    rows: DataFrame
    routers: list[DataFrame]
    partitions: DataFrame
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    partition_size: int | None = None,
    sample_size: int = 16_384,
    trial_queries: int = 256,
) -> VectorIndex:
    """Build an index from a DataFrame with ``vec_id`` and ``embedding`` columns.

    Partitions hold about ``partition_size`` distinct vectors, by default twice the square root of
    the row count, capped at 512. A partition with more than twice that many is split by a router
    trained on at most ``sample_size`` of its vectors, sampled by hash. The probe count is the
    smallest at which ``trial_queries`` random rows reach ``target_recall`` on their ``k`` true
    nearest neighbours.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or contains a
    null or non-finite value. Only vectors of the same dimension are compared. Duplicate ids are
    resolved by keeping the vector that sorts first. Other columns are ignored, and searching an
    empty index returns no rows.
    """
    prepare(vectors.sparkSession)
    rows = checkpoint(_assign_root_partitions(_clean_vectors(vectors)))
    routers = []
    target_size = partition_size or min(max(2 * math.isqrt(rows.count()), 1), 512)
    partitions = _compute_partition_stats(rows)
    prev_max_size = math.inf
    # Stop once the largest partition no longer shrinks. Vectors too close for a router to
    # separate would otherwise be split forever.
    while (
        2 * target_size
        < (max_size := partitions.agg(F.max("distinct")).first()[0] or 0)
        < prev_max_size
    ):
        oversized = partitions.filter(F.col("distinct") > 2 * target_size)
        prev_max_size = max_size
        routers.append(
            checkpoint(_train_routers(rows, oversized, target_size, sample_size))
        )
        rows = checkpoint(_route(rows, routers[-1], 1))
        partitions = _compute_partition_stats(rows)
    probes, recall = _tune_probes(rows, routers, k, target_recall, trial_queries)
    log.info("%d probes give a recall of %.3f", probes, recall)
    return VectorIndex(
        rows.select(_VISIT_COLUMNS[:3]), routers, partitions, probes, recall
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, probes: int | None = None
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the Euclidean distance in
    double precision. Ties are broken by the smaller id, and the row with the query's own id is
    excluded. If the probed partitions hold fewer than ``k`` other rows, the query falls back to all
    partitions of its dimension. Queries are cleaned the same way as rows in ``build_index``.
    """
    visits = get_probed_partitions(index, queries, probes)
    candidate_counts = visits.groupBy("vec_id", "embedding").agg(
        F.sum("size").alias("held")
    )
    fallback_queries = checkpoint(
        candidate_counts.filter(F.coalesce("held", F.lit(0)) <= k)
    )
    if not fallback_queries.isEmpty():
        fallback_visits = fallback_queries.join(
            index.partitions, F.size("embedding") == F.col("length")
        )
        routed_visits = visits.join(fallback_queries, "vec_id", "left_anti")
        visits = routed_visits.union(fallback_visits.select(routed_visits.columns))
    return _find_nearest_neighbours(index.rows, visits, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def get_probed_partitions(
    index: VectorIndex, queries: DataFrame, probes: int | None = None
) -> DataFrame:
    """Return one row per query and probed ``partition``, with that partition's ``size``."""
    visits = _beam_search_partitions(
        _clean_vectors(queries), index.routers, probes or index.probes
    )
    with_sizes = visits.join(index.partitions, "partition", "left")
    return with_sizes.select("vec_id", "embedding", "partition", "size")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    rows = rows.filter(is_finite & F.exists("embedding", lambda value: value != 0))
    return first_per_key(rows, ["vec_id"], ["embedding"])


def _assign_root_partitions(vectors: DataFrame) -> DataFrame:
    """Assign each vector to the root partition for its dimension."""
    routing_exprs = [
        "bigint(size(embedding)) AS partition",
        "0D AS log_chance",
        "1 AS turn",
    ]
    return vectors.selectExpr("vec_id", "embedding", *routing_exprs)


def _compute_partition_stats(rows: DataFrame) -> DataFrame:
    groups = rows.groupBy("partition", F.size("embedding").alias("length"))
    distinct_count = F.count_distinct(F.xxhash64("embedding")).alias("distinct")
    return checkpoint(groups.agg(F.count("*").alias("size"), distinct_count))


def _train_routers(
    rows: DataFrame, oversized: DataFrame, size: int, sample_size: int
) -> DataFrame:
    """Train a router for each oversized partition and return it pickled in a ``router`` column."""

    def train_router(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("vec_id")[:sample_size]
        edge_ids = columns_to_numpy(
            _compare_blocks(sample, sample, _GRAPH_DEGREE), "query_id", "vec_id"
        )
        edges = np.searchsorted(np.asarray(sample["vec_id"]), np.column_stack(edge_ids))
        n_partitions = min(
            sample["distinct"][0].as_py() // size, sample_size // _SAMPLES_PER_PARTITION
        )
        router = pickle.dumps(
            vars(fit_router(_to_matrix(sample), edges, max(n_partitions, 2)))
        )
        return pa.table({"partition": sample["partition"][:1], "router": [router]})

    hashed = rows.withColumn("vec_id", F.xxhash64("embedding")).join(
        oversized, "partition"
    )
    sample = hashed.filter(F.pmod("vec_id", "distinct") < sample_size).dropDuplicates(
        ["vec_id"]
    )
    groups = sample.repartition(oversized.count(), "partition").groupBy("partition")
    return groups.applyInArrow(train_router, "partition long, router binary")


def _route(visits: DataFrame, routers: DataFrame, choices: int | None) -> DataFrame:
    """Route each row to its top ``choices`` child partitions, if its partition has a router."""

    def route_block(block: pa.Table, router_table: pa.Table) -> pa.Table:
        if not len(block):
            return block.select(_VISIT_COLUMNS)
        router = Router(**pickle.loads(router_table["router"][0].as_py()))
        children, log_probs = router.route(_to_matrix(block), choices)
        expanded = block.take(np.arange(len(block)).repeat(children.shape[1]))
        parent_ids, parent_log_probs = columns_to_numpy(
            expanded, "partition", "log_chance"
        )
        child_ids = combine_hashes(
            parent_ids.view(np.uint64), children.ravel().view(np.uint64)
        ).view(np.int64)
        updates = {
            "partition": child_ids,
            "log_chance": parent_log_probs + log_probs.ravel(),
        }
        return pa.table(
            {name: updates.get(name, expanded[name]) for name in _VISIT_COLUMNS}
        )

    block_counts = _count_blocks(visits, F.lit(max(4096 // (choices or 256), 16)))
    block_counts = block_counts.join(
        routers.select("partition"), "partition", "left_semi"
    )
    salted = visits.join(block_counts, "partition").select(
        *_VISIT_COLUMNS, _deal("blocks").alias("block")
    )
    replicated = routers.join(block_counts, "partition").withColumn(
        "block", _explode_block_ids("blocks")
    )
    cogrouped = _group_for_cogroup(salted, "partition", "block").cogroup(
        _group_for_cogroup(replicated, "partition", "block")
    )
    unrouted = visits.join(routers, "partition", "left_anti").select(_VISIT_COLUMNS)
    return cogrouped.applyInArrow(route_block, unrouted.schema).union(unrouted)


def _beam_search_partitions(
    queries: DataFrame, routers: list[DataFrame], probes: int | None
) -> DataFrame:
    """Find each query's top partitions, keeping ``probes`` per level, or all of them if None.

    A search is guaranteed to reach a partition if its probe count is at least that row's ``turn``.
    """
    visits = _assign_root_partitions(queries)
    for level_routers in routers:
        routed = _route(visits, level_routers, probes)
        order = [F.desc("log_chance"), "partition"]
        ranked = top_n_per_key(routed, ["vec_id"], order, probes or 2**31 - 1, "place")
        visits = checkpoint(
            ranked.withColumn("turn", F.greatest("turn", "place")).drop("place")
        )
    return visits


def _tune_probes(
    rows: DataFrame,
    routers: list[DataFrame],
    k: int,
    target_recall: float,
    trial_queries: int,
) -> tuple[int, float]:
    queries = checkpoint(rows.orderBy(F.xxhash64("vec_id")).limit(trial_queries))
    ground_truth = _find_nearest_neighbours(
        _assign_root_partitions(rows), _assign_root_partitions(queries), k
    )
    probe_ranks = _beam_search_partitions(queries, routers, None).selectExpr(
        "vec_id AS query_id", "partition", "turn"
    )
    true_partitions = ground_truth.join(rows.select("vec_id", "partition"), "vec_id")
    required_probes = (
        true_partitions.join(probe_ranks, ["query_id", "partition"])
        .select("turn")
        .toArrow()["turn"]
    )
    if not len(required_probes):
        return 1, 1.0
    probes = int(np.quantile(required_probes, target_recall, method="inverted_cdf"))
    return probes, float(np.mean(np.asarray(required_probes) <= probes))


def _find_nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest rows within its probed partitions, with their ``rank``."""
    rows_per_block = F.greatest(_BLOCK_VALUES / F.max(F.size("embedding")), F.lit(1024))
    grids = _count_blocks(rows, rows_per_block).join(
        _count_blocks(queries, rows_per_block), "partition"
    )
    grids = checkpoint(grids.toDF("partition", "rows", "columns"))
    (n_tiles,) = grids.agg(F.sum(F.col("rows") * F.col("columns"))).fillna(0).first()
    n_tasks = max(
        n_tiles // _TILES_PER_TASK,
        2 * rows.sparkSession.sparkContext.defaultParallelism,
    )
    tile_key = ["partition", "row", "column"]

    def group_by_tile(df: DataFrame, hash_axis: str, replicate_axis: str):
        tile_cols = _deal(f"{hash_axis}s").alias(hash_axis), _explode_block_ids(
            f"{replicate_axis}s"
        ).alias(replicate_axis)
        tiled = df.join(grids, "partition").select(*_VISIT_COLUMNS[:3], *tile_cols)
        return _group_for_cogroup(tiled.repartition(n_tasks, *tile_key), *tile_key)

    cogrouped = group_by_tile(rows, "row", "column").cogroup(
        group_by_tile(queries, "column", "row")
    )
    matches = cogrouped.applyInArrow(
        lambda index_block, query_block: _compare_blocks(index_block, query_block, k),
        _MATCH_SCHEMA,
    )
    return top_n_per_key(matches, ["query_id"], ["score", "vec_id"], k, "rank")


def _count_blocks(rows: DataFrame, rows_per_block: Column) -> DataFrame:
    return rows.groupBy("partition").agg(
        F.ceil(F.count("*") / rows_per_block).alias("blocks")
    )


def _deal(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(block_count_col))


def _explode_block_ids(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))


def _group_for_cogroup(df: DataFrame, *key: str):
    """Re-alias all columns and group by ``key``; shared columns are ambiguous in a cogroup."""
    return df.select(*(F.col(name).alias(name) for name in df.columns)).groupBy(*key)


def _to_matrix(vectors: pa.Table) -> np.ndarray:
    return (
        flatten_lists(vectors["embedding"])[0]
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def _compare_blocks(index_block: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows in a block.

    Candidates are selected with a matrix product, allowing a tolerance for rounding error, and
    then re-ranked by exact distance.
    """
    index_block = _drop_excess_duplicates(index_block.sort_by("vec_id"), k + 1)
    ids = np.asarray(index_block["vec_id"])
    query_ids = np.asarray(query_block["vec_id"])
    points = _to_matrix(index_block)
    queries = _to_matrix(query_block)
    dim = points.shape[1]
    sq_norms = (points**2).sum(axis=1)
    batch_size = max(_VALUES_AT_ONCE // len(points), 1)
    results = []
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size]
        kth = min(k, len(points) - 1)
        approx_scores = sq_norms - 2 * query_batch @ points.T
        tolerance = 1e-12 * (sq_norms.max() + (query_batch**2).sum(axis=1))
        cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance
        query_idx, row_idx = np.nonzero(~(approx_scores > cutoffs[:, None]))
        not_self = ids[row_idx] != query_ids[query_idx + start]
        query_idx, row_idx = query_idx[not_self] + start, row_idx[not_self]
        batches = np.array_split(
            np.arange(len(row_idx)), len(row_idx) * dim // _VALUES_AT_ONCE + 1
        )
        diffs = (
            queries[query_idx[batch]] - points[row_idx[batch]] for batch in batches
        )
        scores = np.concatenate([np.sqrt((diff**2).sum(axis=1)) for diff in diffs])
        top_k = np.lexsort((row_idx, scores, query_idx))[
            ranges(0, find_runs(query_idx)[1]) < k
        ]
        results.append(
            (query_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k])
        )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )


def _drop_excess_duplicates(block: pa.Table, max_copies: int) -> pa.Table:
    """Keep the first ``max_copies`` of each vector, since later copies cannot reach the top k."""
    points = np.ascontiguousarray(_to_matrix(block))
    _, group_ids = np.unique(
        points.view(f"V{points[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    return block.take(
        np.sort(order[ranges(0, find_runs(group_ids[order])[1]) < max_copies])
    )
