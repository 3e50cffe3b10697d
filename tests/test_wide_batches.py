"""Test that micro-batches with thousands of shops avoid scanning history, using synthetic rows."""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq

from larder.defaults import standard_basket
from larder.plans.loads import load_feed_files
from larder.sources.dataset import Dataset
from larder.sources.table import Table
from larder.streaming.crawl import CrawlSessions
from larder.streaming.loads import ProductLoad
from larder.streaming.prices import LiveBasket
from tests.support.rows import make_arrow_table, assert_same_rows
from tests.test_loads import feed_files, make_salt_item

SHOP_IDS = range(1, 2502)


def deliver(job, table_name, rows):
    folder = Path(job.location).with_name("in") / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    job.start(Dataset(job.spark, folder.parent).stream(table_name)).awaitTermination()


def records(day, prices, shops=SHOP_IDS):
    timestamp = datetime(2025, 1, day)
    return [
        {
            "record_id": (day * 10_000 + shop_id) * 10 + i,
            "shop_id": shop_id,
            "category": "Sal",
        }
        | {"scraped_at": timestamp, "landed_at": timestamp, "name": name, "url": name}
        | {"price": float(price), "unit_price": float(price)}
        for shop_id in shops
        for i, (name, price) in enumerate(prices.items())
    ]


def forbid_table_search(table: Table):
    return mock.patch.object(table, "_near", side_effect=AssertionError(table.location))


def test_state_deduplicates_products_from_batch_and_streaming_loads(spark, tmp_path):
    job = ProductLoad(spark, tmp_path / "job", tmp_path / "store")
    with forbid_table_search(job.products):
        load_feed_files(feed_files(spark, [make_salt_item("A")]), job.store.location)
        deliver(job, "feed_records", records(1, {"A": 1, "B": 1}))
        load_feed_files(feed_files(spark, [make_salt_item("C")]), job.store.location)
        deliver(job, "feed_records", records(2, {"A": 2, "B": 2, "C": 2}))
    counts_df = job.result().groupBy("name", "price").count()
    assert_same_rows(counts_df, [("A", 1.0, 2500), ("B", 1.0, 2501), ("C", 2.0, 2500)])


def test_running_stream_preserves_products_loaded_between_batches(spark, tmp_path):
    job = ProductLoad(spark, tmp_path / "job", tmp_path / "store")

    def load_then_apply(batch_df, batch_id):
        load_feed_files(feed_files(spark, [make_salt_item("A")]), job.store.location)
        ProductLoad.apply(job, batch_df, batch_id)

    with mock.patch.object(job, "apply", load_then_apply):
        deliver(job, "feed_records", records(1, {"A": 1, "B": 1}, shops=[1]))
    deliver(job, "feed_records", records(2, {"A": 2, "B": 2, "C": 2}, shops=[1]))
    stored_df = job.store.products.read().select("product_id", "name", "price")
    assert_same_rows(stored_df, [(1, "A", 0.0), (2, "B", 1.0), (3, "C", 2.0)])


def test_listings_are_scanned_only_when_shortlist_is_exhausted(spark, tmp_path):
    def count_cheapest_listings():
        return (
            job.result()
            .filter("tier = 'cheapest'")
            .groupBy("url", "unit_price")
            .count()
        )

    job = LiveBasket(spark, tmp_path / "job", standard_basket(spark), shortlist=2)
    with forbid_table_search(job.listings.changes):
        deliver(job, "feed_records", records(1, {"A": 1, "B": 2, "C": 3, "D": 4}))
        deliver(job, "feed_records", records(2, {"A": 9}))
    assert_same_rows(count_cheapest_listings(), [("B", 2.0, 2501)])
    deliver(job, "feed_records", records(3, {"B": 0, "E": 3.5}, shops=[7]))
    assert_same_rows(count_cheapest_listings(), [("B", 2.0, 2500), ("C", 3.0, 1)])


def test_session_partitions_for_earlier_days_are_pruned(spark, tmp_path):
    def make_fetches(crawl_index, time_parts):
        defaults = {"fetched_at": datetime(2025, 3, *time_parts), "status": 200}
        return [
            defaults | {"fetch_id": crawl_index * 10_000 + shop_id, "shop_id": shop_id}
            for shop_id in SHOP_IDS
        ]

    job = CrawlSessions(spark, tmp_path / "job")
    deliver(
        job, "page_fetches", make_fetches(0, (1, 12, 0)) + make_fetches(1, (4, 23, 58))
    )
    old_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("job/*/*/*day=2025-03-01/*.parquet")
    }
    # Corrupt the earlier day's files so that the batch fails if it reads them.
    for file in old_files:
        file.write_bytes(b"unreadable")
    deliver(job, "page_fetches", make_fetches(2, (5, 0, 1)))
    for file, content in old_files.items():
        file.write_bytes(content)
    assert len(old_files) >= 3
    assert_same_rows(job.result().groupBy("fetches").count(), [(1, 2501), (2, 2501)])
