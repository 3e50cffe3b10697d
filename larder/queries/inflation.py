"""Queries for the stored inflation series and inflation-adjusted prices."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import inflation, rate_loading
from larder.sources.dataset import Dataset, read_tables


def annual_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compound each series' monthly rates per calendar year and flag its base year."""
    rates = Dataset(spark, folder).table("stored_rates")
    return inflation.with_base_year(inflation.compute_annual_rates(rates))


def index_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' index level, year-to-date and twelve-month change in date order."""
    return inflation.index_levels(Dataset(spark, folder).table("stored_rates"))


def index_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing months that would silently distort annual rates and deflation."""
    return inflation.find_missing_months(
        *read_tables(spark, folder, "stored_rates", "shops")
    )


def index_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rates that were revised upstream, since the insert-only load ignores updates."""
    data = Dataset(spark, folder)
    parsed = rate_loading.parse_payloads(data.documents("index_payloads"))
    incoming_rates = rate_loading.get_valid_rates(parsed, period=None)
    return rate_loading.find_revised_rates(incoming_rates, data.table("stored_rates"))


def deflate_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Deflate each stored product's pack price to past years under both deflation conventions."""
    inputs = read_tables(spark, folder, "stored_products", "shops", "stored_rates")
    return inflation.build_product_price_history(*inputs)


def real_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust each scraped unit price for inflation to the latest month of its series."""
    inputs = read_tables(spark, folder, "feed_records", "shops", "stored_rates")
    return inflation.real_unit_prices(*inputs)
