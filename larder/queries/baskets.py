"""Queries for basket costs based on the stored products."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import baskets, inflation, shopping
from larder.sources.dataset import read_tables

_PRODUCT_TABLES = ("stored_products", "basket_categories")


def report_cheapest_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line items and cost of each shop's cheapest core basket."""
    return _build_core_report(spark, folder, "cheapest")


def report_cheapest_full(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shop's cheapest full basket with its core, extra and full totals."""
    return _build_full_report(spark, folder, "cheapest")


def report_dearest_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line items and cost of each shop's most expensive core basket."""
    return _build_core_report(spark, folder, "dearest")


def report_dearest_full(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shop's most expensive full basket with its core, extra and full totals."""
    return _build_full_report(spark, folder, "dearest")


def report_basket_history(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cost of each shop's four baskets in past years by deflating current totals."""
    totals = baskets.compute_basket_totals(
        *read_tables(spark, folder, *_PRODUCT_TABLES)
    )
    return inflation.build_basket_history(
        totals, *read_tables(spark, folder, "shops", "stored_rates")
    )


def monthly_basket_history(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each shop's core basket cost per past month by deflating with monthly rates."""
    inputs = read_tables(spark, folder, *_PRODUCT_TABLES, "shops", "stored_rates")
    return inflation.monthly_basket_history(*inputs)


def market_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cheapest and most expensive baskets across all shops."""
    return shopping.market_extremes(*read_tables(spark, folder, *_PRODUCT_TABLES))


def whole_pack_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each shop's basket cost when buying whole packs of one product per item."""
    return shopping.whole_pack_basket(*read_tables(spark, folder, *_PRODUCT_TABLES))


def cheapest_pack_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cheapest combination of whole packs that covers each basket item in each shop."""
    return shopping.find_cheapest_pack_mix(
        *read_tables(spark, folder, *_PRODUCT_TABLES)
    )


def median_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each shop's basket cost from median unit prices."""
    return shopping.median_basket(*read_tables(spark, folder, *_PRODUCT_TABLES))


def cheapest_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three cheapest brands per shop and item, as out-of-stock substitutes."""
    return shopping.cheapest_alternatives(*read_tables(spark, folder, *_PRODUCT_TABLES))


def rank_shops_in_city(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the shops in each city by their cheapest complete core basket."""
    return shopping.rank_shops_in_city(
        *read_tables(spark, folder, *_PRODUCT_TABLES, "shops")
    )


def city_split_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each city's cheapest cross-shop core basket with its cheapest single shop."""
    return shopping.city_split_basket(
        *read_tables(spark, folder, *_PRODUCT_TABLES, "shops")
    )


def _build_core_report(spark: SparkSession, folder: str, tier: str) -> DataFrame:
    products, categories = read_tables(spark, folder, *_PRODUCT_TABLES)
    lines = baskets.report_lines(products, baskets.core_items(categories), [tier])
    return baskets.build_core_report(lines)


def _build_full_report(spark: SparkSession, folder: str, tier: str) -> DataFrame:
    return baskets.build_full_report(
        baskets.report_lines(*read_tables(spark, folder, *_PRODUCT_TABLES), [tier])
    )
