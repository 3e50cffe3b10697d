"""Alternative basket strategies: whole packs, median prices, substitutes and multiple shops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import to_cents, round_half_up
from larder.functions.pack_mix import cheapest_mix
from larder.functions.packs import extract_leading_number
from larder.functions.text import normalize_brand
from larder.operators import baskets
from larder.operators.baskets import get_eligible_products
from larder.toolkit.relational import first_per_key, skew_join, top_n_per_key
from larder.toolkit.scratch import materialize
from larder.toolkit.sequences import (
    OrderedGroups,
    aggregate_preceding,
    aggregate_following,
    exact_median_bounds,
    price_band,
)

_SHOP_CATEGORY_KEY = ["shop_id", "category"]


def market_extremes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the cheapest and most expensive baskets, allowing any item to come from any shop."""
    lines = baskets.select_best_offers(
        get_eligible_products(products, categories), by=()
    )
    group_total = F.sum("line_cost").over(Window.partitionBy("tier", "is_extra"))
    product_columns = ["product_id", "shop_id", "name", "price", "unit_price"]
    return lines.select(
        "tier",
        "category",
        "is_extra",
        *product_columns,
        "line_cost",
        group_total.alias("group_total"),
    )


def whole_pack_basket(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Select the cheapest product per shop and category to cover the quantity in whole packs."""
    options = (
        _get_pack_options(products, categories)
        .withColumn("packs", F.expr("(need - 1) DIV size + 1"))
        .withColumn("cost_cents", F.try_multiply("packs", "cents"))
    )
    return first_per_key(
        options, _SHOP_CATEGORY_KEY, [F.asc_nulls_last("cost_cents"), "product_id"]
    ).select(
        *_SHOP_CATEGORY_KEY,
        "product_id",
        "packs",
        "cost_cents",
        F.expr("packs * size - need").alias("surplus"),
        F.try_sum("cost_cents")
        .over(Window.partitionBy("shop_id"))
        .alias("basket_cents"),
    )


def find_cheapest_pack_mix(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Find the cheapest combination of whole packs of any products, per shop and category.

    Candidates are pruned to the cheapest pack of each size, treating all packs that cover the
    required quantity alone as one size. This bounds the search to ``need`` packs, however many the
    shop sells.
    """
    options = _get_pack_options(products, categories).withColumn(
        "covers", F.least("size", "need")
    )
    return (
        first_per_key(
            options, [*_SHOP_CATEGORY_KEY, "covers"], ["cents", "size", "product_id"]
        )
        .groupBy(*_SHOP_CATEGORY_KEY, "need")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "cents", "product_id"))).alias(
                "packs"
            )
        )
        .withColumn("best", cheapest_mix("need", "packs"))
        .select(*_SHOP_CATEGORY_KEY, "best.*")
    )


def median_basket(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build each shop's basket from its median unit prices, which are robust to outliers."""
    median_bounds = exact_median_bounds(
        products.filter(baskets.is_rankable()), ["shop_id", "category_id"], "unit_price"
    )
    shop_window = Window.partitionBy("shop_id")
    return (
        median_bounds.join(categories, "category_id")
        .withColumn("median_unit_price", F.expr("lower / 2 + upper / 2"))
        .withColumn("line_cost", F.expr("median_unit_price * required_qty"))
        .select(
            *_SHOP_CATEGORY_KEY,
            F.col("count").alias("products"),
            "median_unit_price",
            "line_cost",
            F.expr("sum(if(is_extra, 0D, line_cost))")
            .over(shop_window)
            .alias("core_total"),
            F.sum("line_cost").over(shop_window).alias("full_total"),
        )
    )


def cheapest_alternatives(
    products: DataFrame, categories: DataFrame, max_brands: int = 3
) -> DataFrame:
    """Return each brand's cheapest product, keeping up to ``max_brands`` per shop and category."""
    order_by = ["unit_price", "product_id"]
    offers = get_eligible_products(products, categories).withColumn(
        "brand_key", normalize_brand("brand")
    )
    cheapest_per_brand = first_per_key(
        offers, [*_SHOP_CATEGORY_KEY, "brand_key"], order_by
    )
    return top_n_per_key(
        cheapest_per_brand, _SHOP_CATEGORY_KEY, order_by, max_brands, "place"
    ).select(
        *_SHOP_CATEGORY_KEY,
        "place",
        "product_id",
        "name",
        "brand_key",
        "unit_price",
        baskets.line_cost().alias("line_cost"),
    )


def rank_shops_in_city(
    products: DataFrame, categories: DataFrame, shops: DataFrame
) -> DataFrame:
    """Rank the shops that sell every core item by their cheapest core basket, within each city."""
    core_categories = baskets.core_items(categories)
    lines = baskets.compute_cost_ranges(
        get_eligible_products(products, core_categories)
    )
    complete_baskets = materialize(
        baskets.with_totals(
            lines.withColumnRenamed("cheapest", "line_cost"), ["shop_id"]
        )
        .filter(F.col("core_items") == core_categories.select(F.count("*")).scalar())
        .select("shop_id", "core_total")
        .distinct()
        .join(_get_shop_cities(shops), "shop_id")
    )
    city_groups = OrderedGroups(
        complete_baskets, ["city"], ["core_total"], price_band("core_total")
    )
    rank_stats = city_groups.annotate(
        city_groups.gather(complete_baskets).groupBy("city", "core_total").count(),
        cheaper=aggregate_preceding(F.sum, F.col("count")),
        dearer=aggregate_following(F.sum, F.col("count")),
        best=aggregate_preceding(F.min, F.col("core_total")),
    ).fillna(0, ["cheaper", "dearer"])
    return skew_join(complete_baskets, rank_stats, ["city", "core_total"]).selectExpr(
        "shop_id",
        "city",
        "core_total",
        "cheaper + 1 AS city_rank",
        "cheaper + count + dearer AS city_shops",
        "least(best, core_total) AS city_best",
    )


def city_split_basket(
    products: DataFrame, categories: DataFrame, shops: DataFrame
) -> DataFrame:
    """Build each city's cheapest core basket across shops, with the best single-shop total."""
    offers = get_eligible_products(products, baskets.core_items(categories))
    shop_lines = materialize(
        baskets.select_best_offers(offers, tiers=["cheapest"])
        .join(_get_shop_cities(shops), "shop_id")
        .select("city", "category", "product_id", "shop_id", "unit_price", "line_cost")
    )
    single_shop_totals = (
        shop_lines.groupBy("city", "shop_id")
        .agg(F.count("*").alias("items"), F.sum("line_cost").alias("total"))
        .groupBy("city", "items")
        .agg(F.min("total").alias("single_shop_total"))
    )
    city_window = Window.partitionBy("city")
    totals = {
        "split_total": F.sum("line_cost").over(city_window),
        "items": F.count("*").over(city_window),
    }
    return (
        first_per_key(shop_lines, ["city", "category"], ["unit_price", "product_id"])
        .withColumns(totals)
        .join(single_shop_totals, ["city", "items"], "left")
        .drop("items")
    )


def _get_shop_cities(shops: DataFrame) -> DataFrame:
    return shops.filter("city IS NOT NULL").select("shop_id", "city")


def _get_pack_options(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return eligible products with integer ``size`` and ``need`` (in g or ml) and ``cents``."""
    return (
        get_eligible_products(products, categories)
        .select(
            *_SHOP_CATEGORY_KEY,
            "product_id",
            round_half_up(extract_leading_number("pack_label") * 1000).alias("size"),
            round_half_up(F.col("required_qty") * 1000).alias("need"),
            to_cents("price").alias("cents"),
        )
        .filter("size >= 1 AND need >= 1")
    )
