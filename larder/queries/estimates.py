"""Model-based queries. Those with a cutoff train on data before it and predict on data after it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.models import (
    catalog,
    categories,
    fair_prices,
    forecasts,
    imputation,
    price_changes,
    price_levels,
    price_tiers,
    rule_suggestions,
)
from larder.operators.baskets import compute_basket_totals
from larder.operators.sitemaps import get_listed_urls
from larder.sources.dataset import Dataset, read_tables

CUTOFF = datetime(2025, 1, 1)
TEST_YEAR = 2024
FORECAST_YEAR = 2025


def learn_product_category(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict basket categories from product names, to recover missing or misspelt categories."""
    inputs = read_tables(spark, folder, "feed_records", "basket_categories")
    return categories.categorize_new_records(*inputs, cutoff)


def learn_fair_unit_price(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each new offer's expected unit price, to tell whether it is under- or overpriced."""
    inputs = read_tables(spark, folder, "feed_records", "basket_categories")
    return fair_prices.predict_unit_prices(*inputs, cutoff)


def predict_price_changes(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each revisited listing's probability of a price change, to prioritize crawling."""
    return price_changes.predict_changes(
        Dataset(spark, folder).table("feed_records"), cutoff
    )


def forecast_index_rates(
    spark: SparkSession, folder: str, year: int = TEST_YEAR
) -> DataFrame:
    """Backtest one year of monthly inflation forecasts per series against the stored rates."""
    return forecasts.backtest(Dataset(spark, folder).table("stored_rates"), year)


def project_basket_costs(
    spark: SparkSession, folder: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Project each shop's basket costs for each month of the year using forecast inflation."""
    totals = compute_basket_totals(
        *read_tables(spark, folder, "stored_products", "basket_categories")
    )
    shops, rates = read_tables(spark, folder, "shops", "stored_rates")
    return forecasts.project_baskets(totals, shops, rates, year)


def shop_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each shop's overall price level, controlling for differences in assortment."""
    return price_levels.shop_price_levels(
        Dataset(spark, folder).table("stored_products")
    )


def cluster_price_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each product to the economy, standard or premium tier within its category."""
    return price_tiers.assign_price_tiers(
        Dataset(spark, folder).table("stored_products")
    )


def impute_basket_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shop's cheapest full basket, with imputed prices for missing items."""
    table_names = ("stored_products", "feed_records", "basket_categories", "shops")
    return imputation.impute_basket_prices(*read_tables(spark, folder, *table_names))


def suggest_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest slugs and block-term exceptions that would recover dropped basket product URLs."""
    data = Dataset(spark, folder)
    urls = get_listed_urls(data.documents("sitemap_fetches"))
    return rule_suggestions.suggest_rules(
        urls, *data.tables("url_rules", "feed_records")
    )


def build_master_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all shops' listings into canonical products, each with a name, brand and pack size."""
    return catalog.build_catalog(
        *read_tables(spark, folder, "stored_products", "feed_records")
    )


def map_listings_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Map each variant of a shop's listings to its product in the master catalog."""
    inputs = read_tables(spark, folder, "stored_products", "feed_records")
    return catalog.match_listings(*inputs).select(
        "shop_id", "url", "name", "brand", "catalog_id"
    )
