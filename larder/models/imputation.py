"""Impute prices for the items missing from each shop's cheapest basket."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import clip
from larder.functions.times import to_day, to_month_start
from larder.operators import baskets
from larder.toolkit.relational import skew_join
from larder.toolkit.scratch import materialize

_LINE_KEY = ["shop_id", "category"]

# Pseudo-counts that shrink a shop's price level towards its city's, and a city's towards 0.
_SHOP_PRIOR_LINES = 4
_CITY_PRIOR_LINES = 30
# Log deviations from the market price are clipped so outliers do not skew a shop's price level.
_MAX_DEVIATION = 0.5


def impute_basket_prices(
    products: DataFrame, records: DataFrame, categories: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return the lowest unit price for every shop and basket item, with its ``source``.

    'stored' prices come from the shop's own products. A missing price falls back to the shop's
    latest scrape of the item ('scraped'), adjusted by the median stored-to-scraped price ratio in
    other shops. The final fallback is the market median times the shop's price level ('modelled').
    Items that no shop sells are omitted. ``imputed_share`` is the imputed fraction of
    ``full_total``.
    """
    observed_prices = materialize(
        _get_observed_prices(products, records, categories, shops)
    )
    drifts = observed_prices.groupBy("category", "month").agg(
        F.expr("percentile_approx(ln(stored) - ln(scraped), 0.5) AS drift")
    )
    known_prices = observed_prices.join(
        materialize(drifts), ["category", "month"], "left"
    ).withColumn("known", F.expr("coalesce(stored, scraped * exp(coalesce(drift, 0)))"))
    market_prices = known_prices.groupBy("category").agg(
        F.expr("percentile_approx(known, 0.5) AS market")
    )
    deviation = clip(F.log("known") - F.log("market"), _MAX_DEVIATION)
    lines = known_prices.join(
        materialize(market_prices.filter("market IS NOT NULL")), "category"
    )

    shop_window = Window.partitionBy("shop_id")
    source_sql = """CASE
        WHEN stored IS NOT NULL THEN 'stored'
        WHEN scraped IS NOT NULL THEN 'scraped'
        ELSE 'modelled'
    END"""
    full_total = F.sum("line_cost").over(shop_window)
    imputed_total = F.expr("sum(if(stored IS NULL, line_cost, 0D))").over(shop_window)
    return (
        _with_price_level(lines.withColumn("deviation", deviation))
        .withColumn("unit_price", F.expr("coalesce(known, market * exp(level))"))
        .withColumn("line_cost", F.expr("unit_price * required_qty"))
        .select(
            *_LINE_KEY,
            "is_extra",
            F.expr(source_sql).alias("source"),
            "unit_price",
            "line_cost",
            F.expr("sum(if(is_extra, 0D, line_cost))")
            .over(shop_window)
            .alias("core_total"),
            full_total.alias("full_total"),
            F.try_divide(imputed_total, full_total).alias("imputed_share"),
        )
    )


def _get_observed_prices(
    products: DataFrame, records: DataFrame, categories: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return the lowest ``stored`` and latest ``scraped`` unit price per shop and basket item."""
    stored_prices = (
        baskets.get_eligible_products(products, categories)
        .groupBy(*_LINE_KEY)
        .agg(F.min("unit_price").alias("stored"))
    )
    latest_min_price = F.max(
        F.struct(to_day("scraped_at").alias("day"), F.expr("-unit_price AS minus"))
    )
    scraped_prices = (
        baskets.get_eligible_records(records, categories)
        .groupBy(*_LINE_KEY)
        .agg(latest_min_price.alias("last"))
        .select(
            *_LINE_KEY,
            to_month_start("last.day").alias("month"),
            F.expr("-last.minus AS scraped"),
        )
    )
    basket = categories.agg(
        F.collect_list(F.struct(*baskets.BASKET_ITEM_COLUMNS))
    ).scalar()
    return (
        shops.withColumn("basket", basket)
        .select("shop_id", "city", F.inline("basket"))
        .join(stored_prices, _LINE_KEY, "left")
        .join(scraped_prices, _LINE_KEY, "left")
    )


def _with_price_level(lines: DataFrame) -> DataFrame:
    """Add the shop's log price ``level``, shrunk towards its city's when few prices are known."""
    city_level = F.sum("deviation") / (F.count("deviation") + _CITY_PRIOR_LINES)
    city_levels = lines.groupBy("city").agg(city_level.alias("city_level"))
    shop_window = Window.partitionBy("shop_id")
    prior = F.zeroifnull("city_level") * _SHOP_PRIOR_LINES
    total = F.zeroifnull(F.sum("deviation").over(shop_window)) + prior
    level = total / (F.count("deviation").over(shop_window) + _SHOP_PRIOR_LINES)
    return skew_join(lines, city_levels, ["city"], "left").withColumn("level", level)
