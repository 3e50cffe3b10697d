"""Data quality checks for rows that would distort a basket or be dropped during a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import is_positive
from larder.functions.packs import parse_label_size, parse_label_unit
from larder.functions.text import has_text
from larder.functions.times import to_day, to_month_start
from larder.operators.baskets import (
    get_eligible_products,
    is_rankable,
    get_eligible_records,
    select_best_offers,
)
from larder.operators.product_loading import PRODUCT_KEY, resolve_categories
from larder.toolkit.relational import skew_join
from larder.toolkit.scratch import materialize
from larder.toolkit.sequences import exact_median_bounds

# Allow half a cent of rounding error, plus a small margin.
UNIT_PRICE_TOLERANCE = 0.0051


def audit_products(
    products: DataFrame, categories: DataFrame, shops: DataFrame
) -> DataFrame:
    """Run quality checks on stored products and return one row per product and ``finding``."""
    duplicate_keys = products.groupBy(*PRODUCT_KEY).count().filter("count > 1")
    enriched = (
        skew_join(products, duplicate_keys, PRODUCT_KEY, "left")
        .join(
            shops.select("shop_id", F.lit(True).alias("known_shop")), "shop_id", "left"
        )
        .join(categories, "category_id", "left")
        .withColumn("size", parse_label_size("pack_label"))
    )
    size = F.col("size")
    rankable = F.coalesce(is_rankable(), F.lit(False))
    deviation = F.abs(F.col("unit_price") - F.col("price") / size)
    checks = {
        "unknown_shop": F.col("known_shop").isNull(),
        "unknown_category": F.col("category").isNull(),
        "shared_name": F.col("count").isNotNull(),
        "no_brand": ~has_text("brand"),
        "not_rankable": ~rankable,
        "bad_label": size.isNull(),
        "wrong_unit": size.isNotNull()
        & (parse_label_unit("pack_label") != F.lower("unit")),
        "wrong_unit_price": rankable & (deviation > UNIT_PRICE_TOLERANCE),
    }
    findings = F.array(*[F.when(failed, finding) for finding, failed in checks.items()])
    exploded = enriched.select(
        "product_id", F.explode(findings).alias("finding"), "shop_id"
    )
    return exploded.filter("finding IS NOT NULL")


def find_name_collisions(records: DataFrame) -> DataFrame:
    """Find names shared by several of a shop's listings on one day; a load keeps only one."""
    group_keys = ["shop_id", "scrape_day", "name"]
    named_records = (
        records.filter(has_text("name", "url"))
        .withColumn("scrape_day", to_day("scraped_at"))
        .withColumn("digest", F.xxhash64(*group_keys))
    )
    # Most groups have one record. Filter them out by hash first to avoid shuffling their strings.
    duplicate_flags = named_records.groupBy("digest").agg(
        F.expr("min(record_id) < max(record_id) AS several")
    )
    return (
        named_records.join(
            materialize(duplicate_flags.filter("several")), "digest", "left_semi"
        )
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("url").alias("listings"),
            F.count_distinct(F.nullif("brand", F.lit(""))).alias("brands"),
            F.min(F.struct("landed_at", "record_id", "url", "unit_price")).alias(
                "kept"
            ),
            F.min(F.when(is_positive("unit_price"), F.col("unit_price"))).alias(
                "lowest"
            ),
        )
        .filter("listings >= 2")
        .selectExpr(
            *group_keys,
            "listings",
            "brands",
            "kept.url AS kept_url",
            "kept.unit_price AS kept_unit_price",
            "lowest AS lowest_unit_price",
        )
    )


def unit_price_outliers(
    records: DataFrame, categories: DataFrame, factor: float = 4.0
) -> DataFrame:
    """Find unit prices more than ``factor`` times above or below the monthly category median."""
    group_keys = ["category", "scrape_month"]
    prices = get_eligible_records(records, categories).select(
        "record_id",
        "shop_id",
        "category",
        to_month_start("scraped_at").alias(group_keys[1]),
        "unit_price",
    )
    prices = materialize(prices.distinct())
    medians = materialize(exact_median_bounds(prices, group_keys, "unit_price"))
    price = F.col("unit_price")
    median = F.col("lower")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        prices.join(medians, group_keys)
        .select(
            *prices.columns, median.alias("median_unit_price"), direction.alias("side")
        )
        .filter("side IS NOT NULL")
    )


def filter_plausible_products(products: DataFrame, factor: float = 4.0) -> DataFrame:
    """Keep rankable products priced within ``factor`` of the category median across all shops."""
    rankable = products.filter(is_rankable())
    medians = materialize(exact_median_bounds(rankable, ["category_id"], "unit_price"))
    in_range = F.col("unit_price").between(
        F.col("lower") / factor, F.col("lower") * factor
    )
    return (
        rankable.join(medians, "category_id").filter(in_range).select(products.columns)
    )


def find_outlier_basket_lines(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Find basket lines that selected a price outlier, each with the best plausible replacement.

    The ``vetted_*`` columns are null if the shop has no plausible product for the item.
    """
    join_keys = ["shop_id", "tier", "category"]
    offer_columns = ["product_id", "unit_price", "line_cost"]
    reported_lines = select_best_offers(
        get_eligible_products(products, categories)
    ).select(*join_keys, *offer_columns)
    plausible_lines = select_best_offers(
        get_eligible_products(filter_plausible_products(products), categories)
    ).select(
        *join_keys, *[F.col(name).alias(f"vetted_{name}") for name in offer_columns]
    )
    joined = reported_lines.join(plausible_lines, join_keys, "left")
    return joined.filter("product_id IS DISTINCT FROM vetted_product_id")


def with_validation_errors(
    records: DataFrame, categories: DataFrame, is_valid_price: Column
) -> DataFrame:
    """Add ``category_id`` and ``fault``, the record's first validation error (null if valid)."""
    validation_error = (
        F.when(~has_text("name"), "no_name")
        .when(F.col("category_id").isNull(), "unknown_category")
        .when(~F.coalesce(is_valid_price, F.lit(False)), "bad_price")
    )
    return resolve_categories(records, categories, "left").withColumn(
        "fault", validation_error
    )
