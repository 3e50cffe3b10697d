"""Basket cost and assortment trends computed from historical scraped records.

Records are first aggregated to one row per day or month, so every window partition is bounded by
the number of calendar periods.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import growth_factor
from larder.functions.text import has_text
from larder.functions.times import to_day, to_month_start
from larder.operators import baskets
from larder.operators.baskets import get_eligible_records
from larder.operators.rate_loading import deduplicate_rates
from larder.toolkit.relational import first_per_key, last_per_key, skew_join

_RECENCY_ORDER = ["scraped_at", "record_id"]
_RECORDS_PER_TASK = 150_000


def daily_basket_cost(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute unrounded cheapest and dearest basket costs per shop and day with a core item."""
    day = to_day("scraped_at").alias("scrape_day")
    agg_exprs = [
        "count_if(NOT is_extra) AS core_items",
        "count_if(is_extra) AS extra_items",
    ]
    for tier in baskets.TIERS:
        agg_exprs += [
            f"sum(if(is_extra, 0D, {tier})) AS {tier}_core",
            f"sum({tier}) AS {tier}_full",
        ]
    return (
        baskets.compute_cost_ranges(
            get_eligible_records(records, categories), ["shop_id", day]
        )
        .groupBy("shop_id", "scrape_day")
        .agg(*map(F.expr, agg_exprs))
        .filter("core_items > 0")
    )


def month_end_basket_cost(
    records: DataFrame, categories: DataFrame, carry_days: int = 45
) -> DataFrame:
    """Compute each shop's cheapest core basket cost at every month end.

    Prices are forward-filled for up to ``carry_days``. To avoid a range join, each listing's latest
    record per month is exploded to the month ends within that limit.
    """
    listing_key = ["shop_id", "url"]
    eligible = get_eligible_records(records, baskets.core_items(categories))
    monthly = _get_latest_per_month(
        eligible, listing_key, "category_id", baskets.line_cost().alias("cost")
    )
    months = [
        month
        for (month,) in records.select(to_month_start("scraped_at"))
        .distinct()
        .collect()
    ]
    forward_filled = (
        monthly.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(carry_days // 28)))
        )
        .withColumn("month_start", F.add_months("scrape_month", "age"))
        .filter(
            F.datediff(F.add_months("month_start", 1), to_day("scraped_at"))
            <= carry_days
        )
        .filter(F.col("month_start").isin(months))
    )
    return (
        first_per_key(forward_filled, [*listing_key, "month_start"], ["age"])
        .groupBy("shop_id", "month_start", "category_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("age") > 0).alias("old"),
            F.min("cost").alias("line"),
        )
        .groupBy("shop_id", "month_start")
        .agg(
            F.sum("n").alias("listings"),
            F.sum("old").alias("carried"),
            F.count("*").alias("core_items"),
            F.sum("line").alias("cheapest_core"),
        )
    )


def explain_basket_changes(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Classify each line change in a shop's cheapest basket between consecutive scrape days."""
    offers = get_eligible_records(records, categories).filter(has_text("url"))
    cheapest_offers = baskets.select_best_offers(
        offers.withColumn("scrape_day", to_day("scraped_at")),
        by=["shop_id", "scrape_day"],
        tiers=["cheapest"],
        tie_break="url",
    )
    basket_expr = "map_from_entries(collect_list(struct(category, struct(url, unit_price, line_cost))))"
    shop_window = Window.partitionBy("shop_id").orderBy("scrape_day")
    cause_expr = """CASE
        WHEN old IS NULL THEN 'entered'
        WHEN new IS NULL THEN 'left'
        WHEN old.url = new.url THEN 'repriced'
        ELSE 'switched'
    END"""
    return (
        cheapest_offers.groupBy("shop_id", "scrape_day")
        .agg(F.expr(basket_expr).alias("now"))
        .withColumn("previous_day", F.lag("scrape_day").over(shop_window))
        .withColumn("was", F.lag("now").over(shop_window))
        .withColumn(
            "category", F.expr("explode(array_union(map_keys(was), map_keys(now)))")
        )
        .selectExpr("*", "was[category] AS old", "now[category] AS new")
        .filter("old.unit_price IS DISTINCT FROM new.unit_price")
        .selectExpr(
            "shop_id",
            "scrape_day",
            "category",
            "previous_day",
            "old.line_cost AS previous_cost",
            "new.line_cost AS cost",
            f"{cause_expr} AS cause",
        )
    )


def compute_observed_inflation(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per category from listings priced in consecutive months."""
    listing_key = ["shop_id", "url", "category"]
    eligible = _partition_by_listing(
        get_eligible_records(records, categories), listing_key, "unit_price"
    )
    monthly = _get_latest_per_month(
        eligible, listing_key, F.log("unit_price").alias("log")
    )
    cumulative_window = Window.partitionBy("category").orderBy("scrape_month")
    return (
        _with_previous_month(monthly, listing_key, "log")
        .groupBy("category", "scrape_month")
        .agg(
            F.expr("count(last_month) AS matched"),
            F.expr("exp(avg(log - last_month)) AS link"),
        )
        .withColumn(
            "level",
            F.product(F.coalesce("link", F.lit(1.0))).over(cumulative_window) * 100,
        )
    )


def compare_with_official_inflation(
    records: DataFrame, categories: DataFrame, shops: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare each shop's monthly like-for-like cheapest core cost change to the official rate."""
    cost_ranges = baskets.compute_cost_ranges(
        get_eligible_records(records, baskets.core_items(categories)),
        ["shop_id", to_month_start("scraped_at").alias("scrape_month")],
    )
    changes = (
        _with_previous_month(cost_ranges, ["shop_id", "category"], "cheapest")
        .filter("last_month IS NOT NULL")
        .groupBy("shop_id", "scrape_month")
        .agg(
            F.count("*").alias("items"),
            F.expr("try_divide(sum(cheapest), sum(last_month))").alias("basket_factor"),
        )
    )
    official_rates = deduplicate_rates(rates).select(
        "series_id",
        F.col("ref_date").alias("scrape_month"),
        growth_factor("rate_pct").alias("official_factor"),
    )
    changes_with_series = changes.join(
        shops.select("shop_id", "series_id"), "shop_id", "left"
    )
    return (
        skew_join(
            changes_with_series, official_rates, ["series_id", "scrape_month"], "left"
        )
        .select(*changes.columns, "official_factor")
        .withColumn("real_factor", F.try_divide("basket_factor", "official_factor"))
    )


def catalog_churn(records: DataFrame) -> DataFrame:
    """Count the total, added, returned and removed listings per shop and scrape day."""
    daily_counts = (
        records.filter(has_text("url"))
        .groupBy("shop_id", "url")
        .agg(F.sort_array(F.collect_set(to_day("scraped_at"))).alias("days"))
        .selectExpr("shop_id", "days", "posexplode(days) AS (place, scrape_day)")
        .withColumn("last_seen", F.expr("get(days, place - 1)"))
        .groupBy("shop_id", "scrape_day", "last_seen")
        .count()
        .groupBy("shop_id", "scrape_day")
        .agg(
            F.expr("sum(count) AS listed"),
            F.expr("sum(if(last_seen IS NULL, count, 0)) AS added"),
            F.expr("max(struct(last_seen, count)) AS freshest"),
        )
    )
    shop_window = Window.partitionBy("shop_id").orderBy("scrape_day")
    return (
        daily_counts.withColumn(
            "before", F.lag(F.struct("scrape_day", "listed")).over(shop_window)
        )
        .withColumn(
            "kept",
            F.expr("if(freshest.last_seen = before.scrape_day, freshest.count, 0)"),
        )
        .selectExpr(
            "shop_id",
            "scrape_day",
            "listed",
            "added",
            "listed - added - kept AS returned",
            "coalesce(before.listed, 0) - kept AS removed",
        )
    )


def _partition_by_listing(
    records: DataFrame, listing: list[str], value_column: str
) -> DataFrame:
    """Repartition by listing so that monthly deduplication and the lag window share one shuffle.

    This shuffles every record once, whereas deduplicating first shuffles every listing-month twice.
    An initial scan counts both per hash bucket of listings. Dense buckets, with over two records
    per listing-month (e.g. from a hot key), are still deduplicated first. If at least half the
    buckets are dense, repartitioning is skipped. The counts affect only the plan, never the result.
    """
    spark = records.sparkSession
    projected = records.filter(has_text("url")).select(
        *listing, *_RECENCY_ORDER, value_column
    )
    listing_hash = F.xxhash64(*listing)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_stats = (
        projected.select(
            listing_hash.alias("digest"), to_month_start("scraped_at").alias("month")
        )
        .groupBy(F.pmod("digest", num_buckets))
        .agg(F.count("*"), F.approx_count_distinct(F.xxhash64("digest", "month")))
        .collect()
    )
    dense_buckets = {
        bucket for bucket, rows, months in bucket_stats if rows > 2 * months
    }
    if 2 * len(dense_buckets) >= len(bucket_stats):
        return projected

    shuffle_row_count = sum(
        months if bucket in dense_buckets else rows
        for bucket, rows, months in bucket_stats
    )
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        math.ceil(shuffle_row_count / _RECORDS_PER_TASK),
    )
    is_dense = F.pmod(listing_hash, num_buckets).isin(dense_buckets)
    shuffle_input = projected.filter(~is_dense)
    # Sorting makes a listing's repeated URL compress very well. Above the bypass merge threshold,
    # however, the shuffle buffers rows, so sorting first would hold them in memory twice.
    if num_partitions <= int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    ):
        shuffle_input = shuffle_input.sortWithinPartitions(*listing)
    if dense_buckets:
        deduplicated = _get_latest_per_month(
            projected.filter(is_dense), listing, value_column
        )
        shuffle_input = shuffle_input.unionByName(deduplicated.drop("scrape_month"))
    return shuffle_input.repartition(num_partitions, *listing)


def _get_latest_per_month(
    records: DataFrame, listing: list[str], *value_columns: Column | str
) -> DataFrame:
    """Return the given columns of the latest record per listing and ``scrape_month``."""
    month = to_month_start("scraped_at").alias("scrape_month")
    projected = records.filter(has_text("url")).select(
        *listing, *_RECENCY_ORDER, month, *value_columns
    )
    return last_per_key(projected, [*listing, "scrape_month"], _RECENCY_ORDER)


def _with_previous_month(
    monthly: DataFrame, key: list[str], value_column: str
) -> DataFrame:
    """Add ``last_month``, the key's value in the previous calendar month, or null after a gap."""
    window = Window.partitionBy(*key).orderBy("scrape_month")
    is_consecutive = F.lag("scrape_month").over(window) == F.add_months(
        "scrape_month", -1
    )
    return monthly.withColumn(
        "last_month", F.when(is_consecutive, F.lag(value_column).over(window))
    )
