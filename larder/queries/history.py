"""Queries for changes in scraped prices and assortments over time."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import listings, sketches, trends
from larder.plans import upkeep
from larder.sources.dataset import Dataset, read_tables
from larder.toolkit import scratch

_RECORD_TABLES = ("feed_records", "basket_categories")


def price_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Write each listing's price history as validity intervals, one per effective price."""
    records = Dataset(spark, folder).table("feed_records")
    return upkeep.write_price_history(
        records, scratch.new_temp_path(spark, "intervals")
    )


def promotion_dips(spark: SparkSession, folder: str) -> DataFrame:
    """Detect temporary price cuts, which understate a basket's usual cost."""
    return listings.promotion_dips(Dataset(spark, folder).table("feed_records"))


def shrinkflation_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect listings whose pack size fell while the price per kilogram or litre rose."""
    return listings.shrinkflation_events(Dataset(spark, folder).table("feed_records"))


def catalog_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Report listings added, relisted and removed between a shop's consecutive scrapes."""
    return trends.catalog_churn(Dataset(spark, folder).table("feed_records"))


def daily_basket_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cheapest and most expensive basket costs per shop and scrape date."""
    return trends.daily_basket_cost(*read_tables(spark, folder, *_RECORD_TABLES))


def month_end_basket_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each shop's cheapest core basket per month end, forward-filling recent prices."""
    return trends.month_end_basket_cost(*read_tables(spark, folder, *_RECORD_TABLES))


def basket_change_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each change in a shop's cheapest basket between scrapes to its cause."""
    return trends.explain_basket_changes(*read_tables(spark, folder, *_RECORD_TABLES))


def observed_category_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a monthly chained price index per basket item from the scraped listings."""
    return trends.compute_observed_inflation(
        *read_tables(spark, folder, *_RECORD_TABLES)
    )


def shop_vs_official_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each shop's monthly basket cost change with the official rate used for deflation."""
    inputs = read_tables(spark, folder, *_RECORD_TABLES, "shops", "stored_rates")
    return trends.compare_with_official_inflation(*inputs)


def approx_assortment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct listing, name and shop counts per basket item."""
    return sketches.estimate_assortment_counts(
        *read_tables(spark, folder, *_RECORD_TABLES)
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lower, median and upper unit price quantiles per basket item and month."""
    return sketches.estimate_price_quantiles(
        *read_tables(spark, folder, *_RECORD_TABLES)
    )


def frequent_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent brands in each basket item's offers, with approximate counts."""
    return sketches.frequent_brands(*read_tables(spark, folder, *_RECORD_TABLES))
