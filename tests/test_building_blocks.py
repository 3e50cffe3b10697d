"""Brute-force checks of ordered groups, medians, row numbers, components and similarity joins."""

import random
from collections import defaultdict
from itertools import combinations
from statistics import median_high, median_low

import pytest
from pyspark.sql import functions as F

from larder.toolkit import sequences
from larder.toolkit.components import connected_components
from larder.toolkit.relational import add_row_numbers
from larder.toolkit.sequences import HOT_GROUP_ROWS_KEY, OrderedGroups
from larder.toolkit.similarity import find_similar_names
from tests.support.rows import assert_same_rows, settings


@pytest.fixture(params=["whole", "sliced"])
def slicing(request, spark):
    with settings(
        spark, {HOT_GROUP_ROWS_KEY: "0"} if request.param == "sliced" else {}
    ):
        yield request.param


@pytest.fixture(scope="module")
def skewed():
    """Return (key, position, value) rows where keys 0 and null each hold about a third."""
    rng = random.Random(0)
    keys = [rng.choice([0, None, rng.randrange(300)]) for _ in range(1500)]
    return [
        (key, position, rng.randint(1, 200) / 4) for position, key in enumerate(keys)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, position, value in rows:
        groups[key].append((position, value))
    return {key: tuple(zip(*members)) for key, members in groups.items()}


def test_window_functions_over_ordered_groups(spark, skewed, slicing):
    df = spark.createDataFrame(skewed, "key int, position int, value double")
    assert (sequences.detect_hot_groups(df, ["key"]) is not None) == (
        slicing == "sliced"
    )
    annotated_df = OrderedGroups(
        df, ["key"], ["position"], F.expr("position DIV 3")
    ).annotate(
        df,
        before=sequences.lag_struct("value"),
        after=sequences.lead_struct("value"),
        total=sequences.aggregate_preceding(F.sum, F.col("value")),
        least=sequences.aggregate_following(F.min, F.col("value")),
    )

    expected = []
    for positions, values in group_by_key(skewed).values():
        for i, position in enumerate(positions):
            preceding, following = values[:i], values[i + 1 :]
            lag_and_sum = (preceding[-1], sum(preceding)) if preceding else (None, None)
            lead_and_min = (following[0], min(following)) if following else (None, None)
            expected.append((position, *lag_and_sum, *lead_and_min))
    actual_df = annotated_df.select(
        "position", "before.value", "total", "after.value", "least"
    )
    assert_same_rows(actual_df, expected)


def test_exact_median_bounds(spark, skewed, slicing):
    df = spark.createDataFrame(skewed, "key int, position int, value double")
    expected = [
        (k, len(v), median_low(v), median_high(v))
        for k, (_, v) in group_by_key(skewed).items()
    ]
    assert_same_rows(sequences.exact_median_bounds(df, ["key"], "value"), expected)


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(5000).repartition(3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(df, ["id"], "number", after=10)
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(numbered_df, [(n, n + 11) for n in range(5000)])


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(0).sample(range(1000), 1000)
    edges = list(zip(shuffled_nodes, shuffled_nodes[1:]))
    edges += [(n, n + 1) for n in range(1000, 1999)]
    edges += [(2999, n) for n in range(2000, 3000)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df, [(n, n - n % 1000) for n in range(3000) if n % 1000]
    )


@pytest.mark.parametrize("least_pct", [40, 70])
def test_similarity_join_finds_all_pairs_with_salted_buckets(spark, least_pct):
    rng = random.Random(0)
    names = {
        (rng.randrange(2), "".join(rng.choices("abc", k=rng.randint(1, 14))))
        for _ in range(500)
    }
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)} for _, name in names
    }
    expected = []
    for (block, a), (other_block, b) in combinations(sorted(names), 2):
        intersection_size = len(trigrams[a] & trigrams[b])
        union_size = len(trigrams[a] | trigrams[b])
        if (
            block == other_block
            and intersection_size
            and 100 * intersection_size >= least_pct * union_size
        ):
            expected.append((block, a, b, intersection_size / union_size))

    names_df = spark.createDataFrame(sorted(names), "block int, name string")
    assert_same_rows(
        find_similar_names(names_df, ["block"], least_pct, names_per_bucket=10),
        expected,
    )
