"""Queries that compare, match and validate products across shops."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import market, matching, quality
from larder.sources.dataset import Dataset, read_tables


def regional_price_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up unit prices per basket item by city, by province and overall, for dashboards."""
    inputs = read_tables(spark, folder, "stored_products", "basket_categories", "shops")
    return market.build_regional_rollup(*inputs)


def product_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's pack price spread across shops, allowing for spelling variants."""
    return market.compute_price_spread(Dataset(spark, folder).table("stored_products"))


def brand_price_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's premium over competitors in a shop, and how often it is cheapest."""
    return market.compute_brand_premiums(
        Dataset(spark, folder).table("stored_products")
    )


def bulk_pack_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Find packs with a higher unit price than a smaller pack of the same brand and shop."""
    return market.bulk_pack_penalties(Dataset(spark, folder).table("stored_products"))


def match_similar_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match names within a brand to find those likely to refer to the same product."""
    return matching.find_similar_product_names(
        Dataset(spark, folder).table("stored_products")
    )


def link_product_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each product to a stable ID across chains of renames and URL changes."""
    return matching.resolve_product_identities(
        Dataset(spark, folder).table("feed_records")
    )


def audit_stored_products(spark: SparkSession, folder: str) -> DataFrame:
    """Flag unknown IDs, duplicate names, and prices or pack sizes that would distort a basket."""
    inputs = read_tables(spark, folder, "stored_products", "basket_categories", "shops")
    return quality.audit_products(*inputs)


def audit_basket_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Find report lines that selected an outlier price, and the replacement product for each."""
    inputs = read_tables(spark, folder, "stored_products", "basket_categories")
    return quality.find_outlier_basket_lines(*inputs)


def feed_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find names shared by several listings in one scrape, which make a load drop products."""
    return quality.find_name_collisions(Dataset(spark, folder).table("feed_records"))


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find scraped unit price outliers per category, such as those from misparsed pack sizes."""
    inputs = read_tables(spark, folder, "feed_records", "basket_categories")
    return quality.unit_price_outliers(*inputs)
