"""Tests for the observed price index: shuffles and consistent results across execution paths."""

import re
from datetime import date, datetime, timedelta

import pytest

from larder.defaults import standard_basket
from larder.operators import trends
from tests.support.plans import count_shuffles_with_column
from tests.support.rows import assert_same_rows, make_df, settings

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
NUM_LISTINGS = 100


def record(url, month, unit_price, minute=0, **overrides):
    scraped_at = month and datetime(2024, month, 1) + timedelta(minutes=minute)
    defaults = {"shop_id": 1, "category": "Arroz", "price": 1.0}
    return (
        defaults
        | {"url": url, "scraped_at": scraped_at, "unit_price": unit_price}
        | overrides
    )


def make_doubling_listing(url, num_scrapes):
    """Build records for a salt listing whose latest unit price is 1 in January and 2 in February."""
    return [
        record(url, month, float(month * (num_scrapes - i)), i, category="Sal")
        for month in (1, 2)
        for i in range(num_scrapes)
    ]


def make_feed(num_scrapes, num_hot_scrapes):
    """Build doubling listings with ``num_scrapes`` per month, plus one with ``num_hot_scrapes``."""
    other_rows = [
        row
        for i in range(1, NUM_LISTINGS)
        for row in make_doubling_listing(f"s{i}", num_scrapes)
    ]
    return make_doubling_listing("s0", num_hot_scrapes) + other_rows


FEEDS = {"sparse": make_feed(1, 1), "hot": make_feed(1, 500), "dense": make_feed(5, 5)}


@pytest.fixture
def index_of(spark):
    def build_index(feed):
        rows = [{"record_id": i} | row for i, row in enumerate(feed)]
        records_df = make_df(spark, "feed_records", rows)
        return trends.compute_observed_inflation(
            records_df, standard_basket(spark).hint("broadcast")
        )

    return build_index


@pytest.fixture
def plan_of(index_of, capsys):
    def explain(feed):
        index_of(feed).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_sparse_feed_shuffles_urls_once(plan_of):
    assert count_shuffles_with_column("url", [plan_of(FEEDS["sparse"])]) == 1


@pytest.mark.parametrize("kind, is_divided", [("hot", True), ("dense", False)])
def test_high_volume_listings_are_deduplicated_before_shuffle(
    plan_of, kind, is_divided
):
    plan = plan_of(FEEDS[kind])
    assert "row_number(), 1, Partial" in plan
    assert ("Union" in plan) == is_divided


def test_partition_count_depends_on_record_count_not_session_config(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(trends, "_RECORDS_PER_TASK", 2)
    num_listings = 3 * spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.shuffle.partitions": str(10 * num_listings)}):
        plan = plan_of(
            [
                row
                for i in range(num_listings)
                for row in make_doubling_listing(f"s{i}", 1)
            ]
        )
    assert re.findall(r"hashpartitioning\(shop_id.*?, (\d+)\)", plan) == [
        str(num_listings)
    ]


@pytest.mark.parametrize("kind", FEEDS)
def test_edge_cases_are_handled_consistently_across_feed_distributions(index_of, kind):
    edge_cases = [
        record("no shop", 1, 1.0, shop_id=None),
        record("no shop", 2, 2.0, shop_id=None),
        record("tied", 1, 1.0, record_id=-1),
        record("tied", 1, 1.0, record_id=-1),
        record("tied", 1, 7.0, record_id=None),
        record("tied", 2, 3.0),
        record("tied", 2, 8.0),
        record("tied", None, 5.0),
        record("tied", 2, 9.0, shop_id=2),
        *[
            record("tied", 2, invalid_price, 1)
            for invalid_price in (None, 0.0, -1.0, float("nan"), float("inf"))
        ],
        *[record("tied", 2, 9.0, 1, category=name) for name in (None, "arroz")],
        *[record(url, month, 9.0) for url in (None, "") for month in (1, 2)],
    ]
    expected = [
        ("Arroz", None, 0, None, 100.0),
        ("Arroz", JAN, 0, None, 100.0),
        ("Arroz", FEB, 2, 4.0, 400.0),
        ("Sal", JAN, 0, None, 100.0),
        ("Sal", FEB, NUM_LISTINGS, 2.0, 200.0),
    ]
    assert_same_rows(index_of(FEEDS[kind] + edge_cases), expected)


def test_hot_listing_with_null_shop_id_is_included(index_of):
    hot_rows = [row | {"shop_id": None} for row in make_doubling_listing("s0", 500)]
    expected = [
        ("Sal", JAN, 0, None, 100.0),
        ("Sal", FEB, NUM_LISTINGS + 1, 2.0, 200.0),
    ]
    assert_same_rows(index_of(FEEDS["sparse"] + hot_rows), expected)


@pytest.mark.parametrize("feed", [[], [record("", 1, 1.0)]])
def test_index_is_empty_without_valid_records(index_of, feed):
    assert index_of(feed).collect() == []
