"""Connects each streaming job to the tables of a dataset."""

from pyspark.sql import DataFrame

from larder.sources.dataset import Dataset
from larder.streaming.crawl import (
    CrawlSessions,
    FetchLag,
    PageOffers,
    build_crawl_events,
)
from larder.streaming.job import StreamJob
from larder.streaming.loads import ProductLoad, RateLoad
from larder.streaming.prices import LatestPrices, LiveBasket, PriceAlerts, WeeklyPrices

JOB_NAMES = """
    product_load index_load page_offers latest_prices live_basket weekly_prices price_alerts
    crawl_sessions listing_fetch_lag
""".split()


def build_job(
    name: str, dataset: Dataset, location: str, store_location: str | None = None
) -> tuple[StreamJob, DataFrame]:
    """Build the named job at ``location`` and return it with its input stream.

    The two load jobs require ``store_location``.
    """
    spark = dataset.spark
    match name:
        case "product_load" if store_location:
            return ProductLoad(spark, location, store_location), dataset.stream(
                "feed_records"
            )
        case "index_load" if store_location:
            return RateLoad(spark, location, store_location), dataset.stream(
                "index_payloads"
            )
        case "page_offers":
            return PageOffers(
                spark, location, dataset.table("url_rules")
            ), dataset.stream("page_fetches")
        case "latest_prices":
            return LatestPrices(spark, location), dataset.stream("feed_records")
        case "live_basket":
            categories = dataset.table("basket_categories")
            return LiveBasket(spark, location, categories), dataset.stream(
                "feed_records"
            )
        case "weekly_prices":
            categories, shops = dataset.tables("basket_categories", "shops")
            return WeeklyPrices(spark, location, categories, shops), dataset.stream(
                "feed_records"
            )
        case "price_alerts":
            return PriceAlerts(spark, location), dataset.stream("feed_records")
        case "crawl_sessions":
            return CrawlSessions(spark, location), dataset.stream("page_fetches")
        case "listing_fetch_lag":
            events = build_crawl_events(
                dataset.stream("sitemap_fetches"), dataset.stream("page_fetches")
            )
            return FetchLag(spark, location, dataset.table("url_rules")), events
    raise ValueError(
        f"{name!r} is not one of {JOB_NAMES}, or is a load without a store"
    )
