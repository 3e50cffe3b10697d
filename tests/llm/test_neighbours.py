"""Tests for approximate nearest-neighbour search against brute-force k-NN."""

import math

import numpy as np
import pytest

from larder.llm import neighbours
from larder.llm.neighbours import build_index, search
from larder.llm.routing import balanced_partition
from tests.llm import corpora
from tests.llm.corpora import make_df
from tests.support.rows import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 12)) * 2
    return (
        centres[rng.integers(40, size=count)] + rng.normal(size=(count, 12))
    ).astype("f4")


def brute_force_knn(points, query_id, k):
    distances = np.sqrt(
        ((points.astype(float) - points[query_id].astype(float)) ** 2).sum(axis=1)
    )
    order = np.argsort(distances, kind="stable")
    return order[order != query_id][:k], distances


def test_search_meets_recall_target_with_few_probes_and_exact_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_VALUES", 1)
    points = make_clustered_vectors(4500)
    points[1::3] = points[1]
    vectors = make_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors, sample_size=1500)
    assert index.rows.count() == len(points)
    assert index.recall >= 0.97 and index.probes <= index.partitions.count() / 4

    results = search(index, vectors).toPandas().sort_values("rank")
    recalls = []
    for query_id, rows in results.groupby("query_id"):
        nearest, distances = brute_force_knn(points, query_id, 10)
        assert list(rows["rank"]) == list(range(1, 11))
        assert np.allclose(rows.score, distances[rows.vec_id], rtol=1e-14, atol=0)
        assert sorted(zip(rows.score, rows.vec_id)) == list(
            zip(rows.score, rows.vec_id)
        )
        if query_id % 3 == 1:
            assert list(rows.vec_id) == list(nearest)
        else:
            recalls.append(len(set(rows.vec_id) & set(nearest)) / 10)
    assert len(recalls) == 3000 and np.mean(recalls) >= 0.9


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [-2.0, 4.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    valid += [(20, [1.0, 1.0, 1.0]), (21, [2.0, 3.0, 3.0]), (22, [1.0])]
    rows = [*valid, (None, [1.0, 1.0]), *enumerate(invalid, 4)]
    vectors = corpora.with_clashing_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "partition", "score"
    )
    expected = [(1, 1, 2, 5.0), (1, 2, 3, 5.0), (2, 1, 1, 5.0), (2, 2, 3, 6.0)]
    expected += [(3, 1, 1, 5.0), (3, 2, 2, 6.0), (20, 1, 21, 3.0), (21, 1, 20, 3.0)]
    assert_same_rows(
        search(build_index(vectors, partition_size=1), vectors, probes=1), expected
    )


def test_candidates_per_query_grow_sublinearly_with_cluster_count(spark):
    mean_candidates = []
    for count in (1200, 12_000):
        rng = np.random.default_rng(0)
        centres = rng.normal(size=(count // 30, 12)).repeat(30, axis=0) * 10
        points = (centres + rng.normal(size=(count, 12))).astype("f4")
        vectors = make_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
        index = build_index(vectors, partition_size=60, sample_size=1500)
        queries = vectors.where("vec_id % 20 = 0")
        probed_partitions = neighbours.get_probed_partitions(index, queries).toPandas()
        mean_candidates.append(probed_partitions.groupby("vec_id")["size"].sum().mean())
    expected = {
        (n, neighbour)
        for n in range(0, count, 20)
        for neighbour in brute_force_knn(points, n, 10)[0]
    }
    actual = {(row.query_id, row.vec_id) for row in search(index, queries).collect()}
    assert len(actual & expected) >= 0.9 * len(expected)
    assert len(index.routers) > 1 and mean_candidates[1] < 3 * mean_candidates[0]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = make_df(spark, rows, VECTOR_SCHEMA)
    assert search(build_index(vectors), vectors).collect() == []


def test_refinement_reduces_edge_cut_and_keeps_partitions_balanced():
    points = make_clustered_vectors(800)
    edges = np.array(
        [
            (n, neighbour)
            for n in range(800)
            for neighbour in brute_force_knn(points, n, 10)[0]
        ]
    )
    unrefined, refined = (
        balanced_partition(points, edges, 7, np.random.default_rng(0), passes=n)
        for n in (0, 30)
    )
    cut_before, cut_after = (
        np.count_nonzero(np.diff(labels[edges])) for labels in (unrefined, refined)
    )
    assert cut_after < 0.6 * cut_before
    assert 102 <= np.bincount(refined).min() and np.bincount(refined).max() <= 126
