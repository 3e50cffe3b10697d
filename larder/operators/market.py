"""Compare stored products across regions, shops, brands and pack sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.packs import parse_label_size, parse_label_unit
from larder.functions.text import normalize_brand, has_text, normalize_name
from larder.operators.baskets import get_eligible_products, is_rankable
from larder.toolkit.relational import with_column_evaluated_once, skew_join
from larder.toolkit.scratch import materialize
from larder.toolkit.sequences import (
    OrderedGroups,
    aggregate_preceding,
    exact_median_bounds,
    price_band,
)

_SHOP_CATEGORY_KEY = ["shop_id", "category_id"]


def build_regional_rollup(
    products: DataFrame, categories: DataFrame, shops: DataFrame
) -> DataFrame:
    """Roll up unit prices per category by city, province and overall. Null locations become ''."""
    shop_category_stats = (
        get_eligible_products(products, categories)
        .groupBy("shop_id", "category")
        .agg(
            F.count("*").alias("products"),
            F.min("unit_price").alias("low"),
            F.sum("unit_price").alias("total"),
            F.max("unit_price").alias("high"),
        )
        .join(shops, "shop_id", "left")
        .fillna("", ["province", "city"])
    )
    grouping_sets = [
        ["province", "city", "category"],
        ["province", "category"],
        ["category"],
    ]
    level_sql = (
        "elt(1 + grouping(city) + grouping(province), 'city', 'province', 'all')"
    )
    metrics = {
        "products": F.sum("products"),
        # Each shop has one location and one row per category, so this counts distinct shops.
        "shops": F.count("*"),
        "min_unit_price": F.min("low"),
        "mean_unit_price": F.sum("total") / F.sum("products"),
        "max_unit_price": F.max("high"),
    }
    return (
        shop_category_stats.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr(level_sql).alias("level"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .fillna("", ["province", "city"])
        .select("level", *grouping_sets[0], *metrics)
    )


def compute_price_spread(products: DataFrame) -> DataFrame:
    """Compute the pack price range of products sold by multiple shops, by normalized name."""
    match_keys = ["category_id", "name_key"]
    shop_prices = materialize(
        with_column_evaluated_once(
            products.filter(is_rankable()), "name_key", normalize_name("name")
        )
        .filter(has_text("name_key"))
        .groupBy(*match_keys, "shop_id")
        .agg(F.min("price").alias("price"))
    )
    price_ranges = shop_prices.groupBy(*match_keys).agg(
        F.min(F.struct("price", "shop_id")).alias("cheapest"),
        F.max("price").alias("max_price"),
    )
    return (
        exact_median_bounds(shop_prices, match_keys, "price")
        .filter("count >= 2")
        .join(price_ranges, match_keys)
        .selectExpr(
            *match_keys,
            "count AS shops",
            "cheapest.price AS min_price",
            "lower / 2 + upper / 2 AS median_price",
            "max_price",
            "cheapest.shop_id AS cheapest_shop_id",
        )
    )


def compute_brand_premiums(products: DataFrame) -> DataFrame:
    """Compute each brand's price premium per category and count how often it is cheapest.

    The premium is relative to the geometric mean unit price in the same shop and category (the
    ``shelf_*`` columns). Groups with fewer than two products are excluded.
    """
    brand_stats = materialize(
        products.filter(is_rankable())
        .groupBy(*_SHOP_CATEGORY_KEY, normalize_brand("brand").alias("brand_key"))
        .agg(
            F.count("*").alias("products"),
            F.sum(F.log("unit_price")).alias("log_sum"),
            F.min(F.struct("unit_price", "product_id")).alias("best"),
        )
    )
    shop_category_stats = brand_stats.groupBy(*_SHOP_CATEGORY_KEY).agg(
        F.expr("sum(products) AS shelf_size"),
        F.expr("sum(log_sum) / sum(products) AS shelf_log_mean"),
        F.expr("min(best) AS shelf_best"),
    )
    return (
        skew_join(
            brand_stats.filter(has_text("brand_key")),
            shop_category_stats.filter("shelf_size >= 2"),
            _SHOP_CATEGORY_KEY,
        )
        .groupBy("category_id", "brand_key")
        .agg(
            F.expr("sum(products) AS products"),
            F.expr("count(*) AS shops"),
            F.expr(
                "exp(sum(log_sum - products * shelf_log_mean) / sum(products)) AS premium"
            ),
            F.expr("count_if(best = shelf_best) AS cheapest_wins"),
        )
    )


def bulk_pack_penalties(products: DataFrame) -> DataFrame:
    """Find packs that cost more per unit than a smaller pack of the same shop, category and brand.

    The cheapest smaller pack comes from a running minimum over ascending sizes, which avoids a
    pairwise self-join of products.
    """
    group_keys = [*_SHOP_CATEGORY_KEY, "brand_key", "unit"]
    packs = (
        products.filter(is_rankable())
        .withColumns(
            {
                "brand_key": normalize_brand("brand"),
                "pack_qty": parse_label_size("pack_label"),
                "unit": parse_label_unit("pack_label"),
            }
        )
        .filter("brand_key != '' AND pack_qty IS NOT NULL")
        .select(*group_keys, "product_id", "pack_qty", "unit_price")
    )
    pack_groups = OrderedGroups(packs, group_keys, ["pack_qty"], price_band("pack_qty"))
    cheapest_pack = F.min(F.struct("unit_price", "product_id", "pack_qty")).alias(
        "best"
    )
    cheapest_by_size = (
        pack_groups.gather(packs).groupBy(*group_keys, "pack_qty").agg(cheapest_pack)
    )
    alternatives = pack_groups.annotate(
        cheapest_by_size, rival=aggregate_preceding(F.min, F.col("best"))
    ).filter("rival IS NOT NULL")
    return (
        skew_join(packs, alternatives, [*group_keys, "pack_qty"])
        .filter("rival.unit_price < unit_price")
        .selectExpr(
            "product_id",
            "shop_id",
            "pack_qty",
            "unit_price",
            "rival.product_id AS rival_product_id",
            "rival.pack_qty AS rival_pack_qty",
            "rival.unit_price AS rival_unit_price",
        )
    )
