"""Queries that build and maintain stored tables. Each uses a new temporary location."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import timestamp_ntz_literal
from larder.operators import inflation, product_loading, rate_loading
from larder.plans import end_to_end, loads, refresh, reports, scraping, upkeep
from larder.queries.crawl import AS_OF
from larder.sources.dataset import Dataset
from larder.sources.schemas import OFFER_COLUMNS, OFFER_DETAILS
from larder.sources.store import create_store, create_temp_store
from larder.toolkit import scratch

SECOND_BATCH_START = datetime(2024, 12, 1)


def create_price_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create and seed the same store twice, and return its basket definition."""
    data = Dataset(spark, folder)
    location = create_temp_store(data).location
    return create_store(
        spark, location, data.table("basket_categories")
    ).categories.read()


def parse_index_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the inflation payloads into typed entries, retaining those that fail to parse."""
    parsed = rate_loading.parse_payloads(
        Dataset(spark, folder).documents("index_payloads")
    )
    entries = rate_loading.explode_entries(parsed)
    return entries.select(
        "payload_id", "entry_pos", "series_id", "ref_date", "rate_pct", "state"
    )


def index_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the rate load and return each payload's outcome and entry counts."""
    data = Dataset(spark, folder)
    parsed = scratch.materialize(
        rate_loading.parse_payloads(data.documents("index_payloads"))
    )
    new_rates = rate_loading.find_new_rates(
        rate_loading.get_valid_rates(parsed), data.table("stored_rates")
    )
    return rate_loading.load_counts(parsed, new_rates)


def collect_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inflation payloads into the rates table, and report the annual rates."""
    data = Dataset(spark, folder)
    store = create_temp_store(data, rates=data.table("stored_rates"))
    loads.load_rates(data.documents("index_payloads"), store.location)
    return inflation.build_inflation_report(store.rates.read())


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON feed files into typed, cleaned items with resolved categories."""
    data = Dataset(spark, folder)
    items = loads.read_feed_items(data.documents("feed_files"))
    items = product_loading.resolve_categories(
        items, data.table("basket_categories"), "left"
    )
    return items.select(
        "file_id", "item_pos", "shop_id", "category", "category_id", *OFFER_COLUMNS
    )


def product_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the product load and return each feed file's outcome and item counts."""
    data = Dataset(spark, folder)
    parsed = product_loading.parse_feed_files(data.documents("feed_files"))
    stored_products, categories = data.tables("stored_products", "basket_categories")
    inserted, rejected = product_loading.select_items_to_insert(
        parsed, stored_products, categories
    )
    return product_loading.compute_load_counts(parsed, inserted, rejected)


def load_product_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed files into the product table, and return the inserted rows."""
    data = Dataset(spark, folder)
    store = create_temp_store(data, products=data.table("stored_products"))
    report = loads.load_feed_files(data.documents("feed_files"), store.location)
    source_files = report.new_rows.select("product_id", "file_id")
    inserted = store.products.read().join(source_files, "product_id")
    return inserted.select("shop_id", "name", "file_id", "category_id", *OFFER_DETAILS)


def publish_basket_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write all five basket reports from the store, and return each shop's totals."""
    data = Dataset(spark, folder)
    store = create_temp_store(data, *data.tables("stored_products", "stored_rates"))
    location = scratch.new_temp_path(spark, "reports")
    return reports.publish_reports(data.table("shops"), store.location, location).totals


def refresh_basket_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending feeds and payloads, refresh the affected reports, and return the changes."""
    data = Dataset(spark, folder)
    store = create_temp_store(data, *data.tables("stored_products", "stored_rates"))
    report_args = (
        data.table("shops"),
        store.location,
        scratch.new_temp_path(spark, "reports"),
    )
    reports.publish_reports(*report_args)
    pending_inputs = data.documents("feed_files"), data.documents("index_payloads")
    return refresh.refresh_reports(*pending_inputs, *report_args).renewal.changes


def backfill_basket_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Write the basket history as of every scraped year, under both deflation conventions."""
    data = Dataset(spark, folder)
    inputs = data.tables("feed_records", "basket_categories", "shops", "stored_rates")
    return reports.backfill_histories(
        *inputs, scratch.new_temp_path(spark, "histories")
    ).history


def run_end_to_end(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the pipeline from raw responses into an empty store, and return the history report."""
    location = scratch.new_temp_path(spark, "run")
    return end_to_end.run_pipeline(
        Dataset(spark, folder), location, as_of
    ).reports.history


def export_latest_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Write each shop's most recent scrape as a JSON feed, and read the feeds back."""
    records = Dataset(spark, folder).table("feed_records")
    feed = scraping.export_latest_scrapes(records, scratch.new_temp_path(spark, "feed"))
    return feed.read().select("record_id", "shop_id", "category", *OFFER_COLUMNS)


def reload_exported_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Export each shop's latest scrape as JSON files, load them, and return the inserted rows."""
    data = Dataset(spark, folder)
    store = create_temp_store(data, products=data.table("stored_products"))
    feed_location = scratch.new_temp_path(spark, "feed")
    report = loads.reload_latest_scrapes(
        data.table("feed_records"), feed_location, store.location
    )
    return _get_inserted_with_load_order(report)


def replay_line_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Export all scrapes as JSON Lines, load them in parallel, and return the inserted rows."""
    data = Dataset(spark, folder)
    store = create_temp_store(data, products=data.table("stored_products"))
    feed_location = scratch.new_temp_path(spark, "feed")
    report = loads.replay_scrapes(
        data.table("feed_records"), feed_location, store.location
    )
    return _get_inserted_with_load_order(report)


def upsert_current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest scraped prices into a copy of the product table."""
    inputs = Dataset(spark, folder).tables(
        "stored_products", "feed_records", "basket_categories"
    )
    merged = upkeep.upsert_prices(*inputs, scratch.new_temp_path(spark, "prices"))
    return merged.select(
        "shop_id", "name", "product_id", "category_id", *OFFER_DETAILS, "action"
    )


def archive_feed_by_month(
    spark: SparkSession, folder: str, second_delivery: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Archive the feed records in two batches split by landing time, and return stored counts."""
    return _archive_in_two_batches(spark, folder, second_delivery).summary()


def compact_feed_archive(
    spark: SparkSession, folder: str, second_delivery: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Compact an archive's batches, delete the superseded folders, and return all records."""
    archive = _archive_in_two_batches(spark, folder, second_delivery)
    archive.compact(grace=timedelta(0))
    return archive.read()


def _get_inserted_with_load_order(report: loads.LoadReport) -> DataFrame:
    inserted = product_loading.with_load_order(report.new_rows)
    return inserted.select(
        "shop_id", "name", "load_order", "category_id", *OFFER_DETAILS
    )


def _archive_in_two_batches(
    spark: SparkSession, folder: str, second_delivery: datetime
) -> upkeep.RecordArchive:
    records, categories = Dataset(spark, folder).tables(
        "feed_records", "basket_categories"
    )
    archive = upkeep.RecordArchive(spark, scratch.new_temp_path(spark, "archive"))
    in_first_batch = F.col("landed_at") < timestamp_ntz_literal(second_delivery)
    archive.deliver(records.filter(in_first_batch), categories)
    archive.deliver(records.filter(~in_first_batch), categories)
    return archive
