"""Assign economy, standard and premium tiers by k-means clustering (k=3) of log unit prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.three_means import range_starts
from larder.operators.quality import filter_plausible_products
from larder.toolkit.scratch import materialize

_NUM_BINS = 2000


def assign_price_tiers(products: DataFrame, plausible_factor: float = 4.0) -> DataFrame:
    """Return each plausibly priced product's ``tier`` (1 to 3) and the tier's geometric mean price.

    Each category is aggregated into a fine-grained, fixed-size histogram, whose two optimal split
    points are computed exactly. Categories with fewer than three distinct prices are skipped.
    """
    plausible_products = filter_plausible_products(products, plausible_factor)
    prices = materialize(
        plausible_products.select("product_id", "category_id", "unit_price")
    )
    binned = _with_bins(prices)
    histograms = (
        binned.groupBy("category_id", "bin")
        .agg(F.count("*").alias("count"), F.sum(F.log("unit_price")).alias("total"))
        .groupBy("category_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("bin", "count", "total"))).alias(
                "bins"
            )
        )
        .filter("size(bins) >= 3")
    )
    tier_window = Window.partitionBy("category_id", "tier")
    tiers = (
        histograms.withColumn("starts", range_starts("bins"))
        .select("category_id", "starts", F.inline("bins"))
        .withColumn("tier", F.expr("1 + int(bin >= starts[0]) + int(bin >= starts[1])"))
        .withColumn(
            "tier_price",
            F.exp(F.sum("total").over(tier_window) / F.sum("count").over(tier_window)),
        )
        .select("category_id", "bin", "tier", "tier_price")
    )
    with_tiers = binned.join(materialize(tiers), ["category_id", "bin"])
    return with_tiers.select(*prices.columns, "tier", "tier_price")


def _with_bins(prices: DataFrame) -> DataFrame:
    """Add each price's log-scale histogram ``bin``.

    The minimum and maximum get dedicated bins, so three distinct prices always occupy three bins.
    """
    price_bounds = prices.groupBy("category_id").agg(
        F.min("unit_price").alias("low"), F.max("unit_price").alias("high")
    )
    bin_sql = f"""CASE unit_price
        WHEN low THEN -1
        WHEN high THEN {_NUM_BINS} + 1
        ELSE floor({_NUM_BINS} * ln(unit_price / low) / ln(high / low))
    END"""
    return prices.join(materialize(price_bounds), "category_id").withColumn(
        "bin", F.expr(bin_sql)
    )
