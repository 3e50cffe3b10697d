"""Queries over the cached sitemaps and product pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import (
    cache,
    crawl_activity,
    offers,
    reconciliation,
    sitemaps,
    url_rules,
)
from larder.plans import scraping
from larder.sources.dataset import Dataset
from larder.toolkit import scratch

AS_OF = datetime(2025, 3, 4)


def fresh_pages(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each product page's latest successful snapshot that is at most 24 hours old."""
    fresh_fetches = cache.filter_fresh_fetches(
        Dataset(spark, folder).table("page_fetches"), as_of
    )
    body_chars = F.length("body").cast("bigint").alias("body_chars")
    snapshots = fresh_fetches.select(
        *cache.CACHE_KEY, "fetch_id", "status", "fetched_at", body_chars
    )
    return cache.get_latest_fetches(snapshots)


def expand_sitemap_index(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the product sitemap links from each fetched sitemap index."""
    return sitemaps.extract_product_sitemap_links(
        Dataset(spark, folder).documents("sitemap_fetches")
    )


def expand_urlsets(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the page URLs from each fetched sitemap."""
    return sitemaps.extract_page_links(
        Dataset(spark, folder).documents("sitemap_fetches")
    )


def classify_sitemap_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each listed URL as a basket product or not, and report the deciding rule."""
    data = Dataset(spark, folder)
    urls = sitemaps.get_listed_urls(data.documents("sitemap_fetches"))
    return url_rules.classify_urls(urls, data.table("url_rules"))


def url_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each URL rule's coverage and how often block terms and slugs match the same URL."""
    data = Dataset(spark, folder)
    urls = sitemaps.get_listed_urls(data.documents("sitemap_fetches"))
    return url_rules.audit_rules(urls, data.table("url_rules"))


def discover_product_urls(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the classified basket product URLs reachable from each shop's root sitemap."""
    data = Dataset(spark, folder)
    fetches = data.documents("sitemap_fetches")
    return sitemaps.discover_basket_urls(fetches, data.table("url_rules"), as_of)


def walk_nested_sitemaps(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all sitemaps reachable at any depth, including those a single-level crawl misses."""
    return sitemaps.walk_sitemaps(
        Dataset(spark, folder).documents("sitemap_fetches"), as_of
    )


def sitemap_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URLs added or removed between fetches of each sitemap, for incremental crawls."""
    return sitemaps.diff_page_links(Dataset(spark, folder).documents("sitemap_fetches"))


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each redirected product URL to its final destination."""
    return cache.follow_redirects(Dataset(spark, folder).table("page_fetches"))


def extract_page_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the name, brand and price from each fetched page's JSON-LD."""
    pages = _extract_all_page_offers(spark, folder)
    return pages.select("fetch_id", "name", "brand", "price", "valid").distinct()


def fill_page_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fetched page's brand, falling back to the markup if the JSON-LD has none."""
    pages = offers.fill_brands(_extract_all_page_offers(spark, folder))
    return pages.select("fetch_id", "brand", "source").distinct()


def price_page_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pack size and price per kilogram or litre of each valid offer."""
    pages = offers.with_unit_price(_extract_all_page_offers(spark, folder)).filter(
        "priced"
    )
    pack_columns = ["pack_qty", "pack_unit", "pack_label"]
    return pages.select(
        "fetch_id", "name", "price", *pack_columns, "unit_price"
    ).distinct()


def scrape_product_feed(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Scrape the cache into a JSON feed of classified offers, and read the feed back."""
    location = scratch.new_temp_path(spark, "feed")
    feed = scraping.scrape_dataset(Dataset(spark, folder), as_of, location)
    offer_columns = ["category", "name", "brand", "price", "pack_label", "unit_price"]
    return feed.read().select(*cache.CACHE_KEY, *offer_columns)


def resume_crawl_frontier(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the crawl frontier: product URLs that miss the cache and must be fetched again."""
    data = Dataset(spark, folder)
    return scraping.write_crawl_frontier(
        data.documents("sitemap_fetches"),
        *data.tables("page_fetches", "url_rules"),
        as_of,
        scratch.new_temp_path(spark, "frontier"),
    )


def crawl_yield(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Count each shop's URLs at each stage of the scrape funnel, to detect broken sites."""
    data = Dataset(spark, folder)
    urls = discover_product_urls(spark, folder, as_of)
    return offers.build_scrape_funnel(
        data.table("shops"), urls, data.documents("page_fetches"), as_of
    )


def audit_crawl_politeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report page requests sent too quickly or that the cache could serve, per shop and day."""
    return crawl_activity.politeness(Dataset(spark, folder).table("page_fetches"))


def reconcile_store_with_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored products with their latest pages for delistings, renames and price changes."""
    data = Dataset(spark, folder)
    products = data.table("stored_products")
    fetches = data.documents("page_fetches")
    return reconciliation.reconcile_products(products, fetches)


def _extract_all_page_offers(spark: SparkSession, folder: str) -> DataFrame:
    pages = Dataset(spark, folder).documents("page_fetches")
    return offers.extract_offers(pages.filter(cache.is_successful()))
