"""Queries that run a streaming job over all available files, in a new temporary location."""

from pyspark.sql import DataFrame, SparkSession

from larder.sources.dataset import Dataset
from larder.sources.schemas import OFFER_DETAILS
from larder.sources.store import create_temp_store
from larder.streaming.wiring import build_job
from larder.toolkit import scratch


def stream_product_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new products as feed records arrive, keeping the first record for each name."""
    data = Dataset(spark, folder)
    store = create_temp_store(data, products=data.table("stored_products"))
    inserted = _run_stream_job("product_load", data, store.location)
    return inserted.select(
        "shop_id", "name", "record_id", "category_id", *OFFER_DETAILS
    )


def stream_index_load(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the stored inflation series up to date as payloads arrive."""
    data = Dataset(spark, folder)
    store = create_temp_store(data, rates=data.table("stored_rates"))
    return _run_stream_job("index_load", data, store.location)


def stream_page_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse product pages into feed records as they are fetched."""
    return _run_stream_job("page_offers", Dataset(spark, folder))


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each listing's latest price from a feed with late and duplicate records."""
    return _run_stream_job("latest_prices", Dataset(spark, folder))


def stream_live_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Update each shop's cheapest and most expensive baskets as prices arrive."""
    return _run_stream_job("live_basket", Dataset(spark, folder))


def stream_weekly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain weekly unit price statistics per province and item, counting late arrivals."""
    return _run_stream_job("weekly_prices", Dataset(spark, folder))


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert whenever a listing's price changes by 20% or more."""
    return _run_stream_job("price_alerts", Dataset(spark, folder))


def stream_crawl_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group incoming page fetches into crawl sessions per shop, with error counts."""
    return _run_stream_job("crawl_sessions", Dataset(spark, folder))


def stream_listing_fetch_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Join listed basket URLs with page fetches to find which were fetched within an hour."""
    return _run_stream_job("listing_fetch_lag", Dataset(spark, folder))


def _run_stream_job(
    name: str, data: Dataset, store_location: str | None = None
) -> DataFrame:
    job, stream = build_job(
        name, data, scratch.new_temp_path(data.spark, name), store_location
    )
    return job.catch_up(stream)
