"""Jobs that write product feeds and the crawl frontier."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import is_positive
from larder.functions.text import has_text
from larder.functions.times import to_day
from larder.operators import cache, offers, sitemaps
from larder.session import run_concurrently
from larder.sources.dataset import Dataset
from larder.sources.feeds import (
    RECORDS_PER_JSONL_FILE,
    RECORDS_PER_PART,
    Feed,
    FeedFiles,
)
from larder.sources.table import publish
from larder.toolkit.relational import deduplicate_by_key
from larder.toolkit.scratch import materialize, scope

log = logging.getLogger(__name__)


def scrape_feed(
    sitemap_fetches: DataFrame,
    page_fetches: DataFrame,
    rules: DataFrame,
    as_of: datetime,
    feed_location: str,
) -> Feed:
    """Overwrite the feed with basket offers from cached pages that are fresh at ``as_of``.

    Pages whose embedded JSON cannot be parsed are listed in ``<feed_location>/unreadable_pages``.
    """
    spark = page_fetches.sparkSession
    unreadable_location = f"{feed_location}/unreadable_pages"
    feed = Feed(spark, feed_location)
    with scope(spark):
        pages = materialize(
            offers.scrape_offers(sitemap_fetches, page_fetches, rules, as_of)
        )
        _, unreadable_pages = run_concurrently(
            spark,
            lambda: feed.replace(pages.filter("priced")),
            lambda: publish(
                pages.filter("unreadable").select(*cache.CACHE_KEY, "fetch_id"),
                unreadable_location,
            ),
        )
    if count := unreadable_pages.count():
        log.warning(
            "%d pages hold JSON that cannot be read; see %s", count, unreadable_location
        )
    return feed


def scrape_dataset(dataset: Dataset, as_of: datetime, feed_location: str) -> Feed:
    """Run ``scrape_feed`` on a dataset's cached fetches and URL rules."""
    fetches = dataset.documents("sitemap_fetches"), dataset.documents("page_fetches")
    return scrape_feed(*fetches, dataset.table("url_rules"), as_of, feed_location)


def write_crawl_frontier(
    sitemap_fetches: DataFrame,
    page_fetches: DataFrame,
    rules: DataFrame,
    as_of: datetime,
    location: str,
) -> DataFrame:
    """Overwrite and return the crawl frontier: discovered basket URLs that are due for a fetch."""
    basket_urls = sitemaps.discover_basket_urls(sitemap_fetches, rules, as_of)
    return publish(
        cache.build_crawl_frontier(basket_urls, page_fetches, as_of), location
    )


def export_latest_scrapes(records: DataFrame, feed_location: str) -> Feed:
    """Overwrite the feed with each shop's latest scrape day, including invalid records."""
    feed = Feed(records.sparkSession, feed_location, with_record_id=True)
    with scope(records.sparkSession):
        feed.replace(materialize(_get_latest_scrapes(records)))
    return feed


def export_loadable_files(
    records: DataFrame, feed_location: str, records_per_file: int = RECORDS_PER_PART
) -> FeedFiles:
    """Overwrite the feed files with the named, priced records of each shop's latest scrape day.

    A shop with no such records on that day gets no file, even if it has earlier ones.
    """
    feed = FeedFiles(records.sparkSession, feed_location)
    with scope(records.sparkSession):
        feed.replace(
            materialize(_get_latest_scrapes(records).filter(_is_loadable())),
            records_per_file,
        )
    return feed


def export_line_feeds(
    records: DataFrame,
    feed_location: str,
    records_per_file: int = RECORDS_PER_JSONL_FILE,
) -> FeedFiles:
    """Overwrite the feed files with the named, priced records of all scrapes as JSON Lines."""
    feed = FeedFiles(records.sparkSession, feed_location)
    feed.replace(records.filter(_is_loadable()), records_per_file, line_wise=True)
    return feed


def _is_loadable() -> Column:
    return has_text("name") & is_positive("price")


def _get_latest_scrapes(records: DataFrame) -> DataFrame:
    with_day = records.withColumn("day", to_day("scraped_at"))
    latest_days = materialize(
        with_day.groupBy("shop_id").agg(F.max("day").alias("day"))
    )
    return deduplicate_by_key(
        with_day.join(latest_days, ["shop_id", "day"], "left_semi"), ["record_id"]
    )
