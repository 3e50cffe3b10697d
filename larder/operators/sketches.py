"""Approximate market-wide statistics using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import normalize_brand, has_text
from larder.functions.times import to_month_start
from larder.operators.baskets import get_eligible_records

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's rank error is at most 1 / accuracy of the group size.
_QUANTILE_ACCURACY = 2000
# A brand's count error is at most about 4 / _MAX_TRACKED_BRANDS of the category's record count.
_MAX_TRACKED_BRANDS = 10_000


def estimate_assortment_counts(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Estimate distinct listings, names, shops and cumulative listings per category and month."""

    def build_hll_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_BITS)

    cumulative_window = Window.partitionBy("category").orderBy("scrape_month")
    sketches = (
        records.filter(has_text("name", "url"))
        .join(categories, "category", "left_semi")
        .groupBy("category", to_month_start("scraped_at").alias("scrape_month"))
        .agg(
            build_hll_sketch("shop_id", "url").alias("listings"),
            build_hll_sketch("name").alias("names"),
            build_hll_sketch("shop_id").alias("shops"),
        )
        .withColumn(
            "listings_to_date", F.hll_union_agg("listings").over(cumulative_window)
        )
    )
    sketch_columns = ["listings", "names", "shops", "listings_to_date"]
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_columns}
    )


def estimate_price_quantiles(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of unit price per category and month."""
    month = to_month_start("scraped_at").alias("scrape_month")
    quantiles = F.percentile_approx("unit_price", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        get_eligible_records(records, categories)
        .select("record_id", "category", month, "unit_price")
        .distinct()
        .groupBy("category", "scrape_month")
        .agg(F.count("*").alias("records"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )


def frequent_brands(
    records: DataFrame, categories: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find brands estimated to have at least ``min_share`` of a category's branded records."""
    top_k_expr = (
        f"approx_top_k(brand_key, {int(1 / min_share) + 1}, {_MAX_TRACKED_BRANDS})"
    )
    return (
        records.join(categories, "category", "left_semi")
        .select("record_id", "category", normalize_brand("brand").alias("brand_key"))
        .filter(has_text("brand_key"))
        .distinct()
        .groupBy("category")
        .agg(
            F.expr(top_k_expr).alias("leaders"), F.count("*").alias("category_records")
        )
        .selectExpr(
            "category", "inline(leaders) AS (brand_key, records)", "category_records"
        )
        .filter(F.col("records") >= F.col("category_records") * min_share)
    )
