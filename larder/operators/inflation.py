"""Compound monthly inflation rates and adjust prices for inflation.

The store holds one rate per series and date, so each series is small enough for a single window
partition or array. The number of shops and products per series is unbounded, so they are only
combined with a series in joins whose skewed partitions adaptive query execution (AQE) can split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import growth_factor, is_positive, round_exact
from larder.functions.times import to_day, month_index
from larder.operators import baskets
from larder.operators.rate_loading import DEFAULT_PERIOD, DateRange
from larder.toolkit.relational import last_per_key, skew_join
from larder.toolkit.scratch import materialize

FIRST_REPORT_YEAR = 2016
CONVENTIONS = ("own_year", "following_year")
BASKET_AMOUNT_COLUMNS = [
    f"{tier}_{scope}" for tier in baskets.TIERS for scope in ("core", "full")
]

_DATE_ORDER = ["ref_date", "rate_id"]


def compute_annual_rates(rates: DataFrame) -> DataFrame:
    """Compound the available months into ``annual_pct`` per series and year, to 4 decimals."""
    factors = _collect_in_date_order(
        "rate_id", growth_factor("rate_pct").alias("factor")
    )
    return (
        rates.groupBy("series_id", F.year("ref_date").alias("year"))
        .agg(
            F.count("*").alias("months"),
            ((_compound_factors(factors) - 1) * 100).alias("annual_pct"),
        )
        .withColumn("annual_pct", round_exact("annual_pct", 4))
    )


def with_base_year(annual_rates: DataFrame) -> DataFrame:
    """Add ``is_base_year``, which flags the latest year of each series."""
    latest_year = F.max("year").over(Window.partitionBy("series_id"))
    return annual_rates.withColumn("is_base_year", F.col("year") == latest_year)


def build_inflation_report(rates: DataFrame) -> DataFrame:
    """Return the annual rates rounded to 2 decimals for display."""
    return compute_annual_rates(rates).withColumn(
        "annual_pct", round_exact("annual_pct", 2)
    )


def index_levels(rates: DataFrame) -> DataFrame:
    """Compute the index level (base 100), year-to-date and twelve-month factors for each rate."""
    series_window = Window.partitionBy("series_id")
    year_window = Window.partitionBy("series_id", "year").orderBy(*_DATE_ORDER)
    month_window = Window.partitionBy("series_id", "month").orderBy(*_DATE_ORDER)
    prior_months_window = series_window.orderBy("month").rangeBetween(-11, -1)
    compound_factor = F.product(growth_factor("rate_pct"))
    twelve_month_factor = F.when(
        F.size(F.collect_set("month").over(prior_months_window)) == 11,
        compound_factor.over(prior_months_window) * compound_factor.over(month_window),
    )
    dated_rates = rates.withColumns(
        {"year": F.year("ref_date"), "month": month_index("ref_date")}
    )
    return dated_rates.select(
        "series_id",
        "ref_date",
        "year",
        F.row_number()
        .over(series_window.orderBy(*_DATE_ORDER))
        .cast("bigint")
        .alias("seq"),
        "rate_pct",
        (compound_factor.over(series_window.orderBy(*_DATE_ORDER)) * 100).alias(
            "level"
        ),
        compound_factor.over(year_window).alias("ytd_factor"),
        twelve_month_factor.alias("twelve_month_factor"),
    )


def compute_deflators(
    annual_rates: DataFrame,
    first_year: int = FIRST_REPORT_YEAR,
    base_year: int | None = None,
) -> DataFrame:
    """Collect the factors that deflate from the base year to each year of a series, newest first.

    ``own_year`` includes the target year's factor and excludes the base year's.
    ``following_year`` includes the base year's factor and excludes the target year's. The base year
    is the latest in the series, up to ``base_year`` if given. It always gets a row, even if it
    precedes ``first_year``.
    """
    if base_year is not None:
        annual_rates = annual_rates.filter(F.col("year") <= base_year)
    year_desc_window = Window.partitionBy("series_id").orderBy(F.desc("year"))
    return (
        annual_rates.withColumn(
            "walk", F.collect_list(growth_factor("annual_pct")).over(year_desc_window)
        )
        .filter((F.col("year") >= first_year) | (F.size("walk") == 1))
        .selectExpr(
            "series_id",
            "year",
            "annual_pct",
            "slice(walk, 2, size(walk) - 1) AS own_year",
            "slice(walk, 1, size(walk) - 1) AS following_year",
        )
    )


def deflate(amount_col: str, convention: str = "own_year") -> Column:
    """Divide an amount by each factor in a ``compute_deflators`` row; null if any factor is 0."""
    if convention not in CONVENTIONS:
        raise ValueError(
            f"unknown convention {convention!r}; choose from {CONVENTIONS}"
        )
    return F.aggregate(convention, amount_col, F.try_divide)


def join_by_series(
    df: DataFrame, shops: DataFrame, series_data: DataFrame
) -> DataFrame:
    """Join rows keyed by ``shop_id`` to per-series data through each shop's ``series_id``."""
    with_series_id = df.join(shops.select("shop_id", "series_id"), "shop_id")
    return skew_join(with_series_id, series_data, ["series_id"])


def build_basket_history(
    totals: DataFrame,
    shops: DataFrame,
    rates: DataFrame,
    first_year: int = FIRST_REPORT_YEAR,
    convention: str = "own_year",
    base_year: int | None = None,
) -> DataFrame:
    """Estimate the cost of each shop's four baskets in each year by deflating its tier totals.

    Totals are treated as ``base_year`` prices, by default the latest year of the shop's series.
    """
    amount_exprs = {}
    for tier in baskets.TIERS:
        amount_exprs[f"{tier}_core"] = f"max(core_total) FILTER (WHERE tier = '{tier}')"
        amount_exprs[f"{tier}_full"] = (
            f"max(core_total + extra_total) FILTER (WHERE tier = '{tier}')"
        )
    base_totals = totals.groupBy("shop_id").agg(
        *[F.expr(sql).alias(n) for n, sql in amount_exprs.items()]
    )
    return (
        join_by_series(
            base_totals,
            shops,
            compute_deflators(compute_annual_rates(rates), first_year, base_year),
        )
        .withColumns({name: deflate(name, convention) for name in amount_exprs})
        .select(
            "shop_id",
            "year",
            "annual_pct",
            *[round_exact(n, 2).alias(n) for n in amount_exprs],
        )
    )


def diff_basket_histories(old_history: DataFrame, new_history: DataFrame) -> DataFrame:
    """Return the shops and years that differ between two basket histories (null-safe comparison).

    ``change`` is 'added', 'removed' or 'restated'. The rate and amounts come from the new history;
    ``previous_cheapest_core`` and ``previous_dearest_core`` come from the old one.
    """
    join_keys = ["shop_id", "year"]
    values = F.struct("annual_pct", *BASKET_AMOUNT_COLUMNS)
    change_sql = "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'restated'))"
    previous_exprs = [
        f"old.{tier}_core AS previous_{tier}_core" for tier in baskets.TIERS
    ]
    return (
        old_history.select(*join_keys, values.alias("old"))
        .join(new_history.select(*join_keys, values.alias("new")), join_keys, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(*join_keys, f"{change_sql} AS change", "new.*", *previous_exprs)
    )


def get_year_end_totals(daily_totals: DataFrame) -> DataFrame:
    """Return the latest daily basket costs per shop and ``base_year``, dated by ``priced_on``."""
    dated_totals = daily_totals.selectExpr(
        "shop_id",
        "year(scrape_day) AS base_year",
        "scrape_day AS priced_on",
        *BASKET_AMOUNT_COLUMNS,
    )
    return last_per_key(dated_totals, ["shop_id", "base_year"], ["priced_on"])


def build_rebased_histories(
    totals: DataFrame,
    shops: DataFrame,
    rates: DataFrame,
    first_year: int = FIRST_REPORT_YEAR,
    conventions: Sequence[str] = CONVENTIONS,
) -> DataFrame:
    """Deflate ``get_year_end_totals`` output from each base year under each convention, unrounded.

    The result includes the base year and each earlier year from ``first_year`` that has rates.
    Years without rates contribute no factor, and shops without any rates produce no rows.
    """
    year_factor = F.struct("year", growth_factor("annual_pct").alias("factor"))
    factors_desc = F.sort_array(F.collect_list(year_factor), asc=False).alias("walk")
    series_factors = compute_annual_rates(rates).groupBy("series_id").agg(factors_desc)
    base_year = F.col("base_year")
    earlier_years = F.filter(
        "walk.year", lambda year: (year >= first_year) & (year < base_year)
    )
    factors_by_convention = {
        "own_year": F.expr(
            "filter(walk, a -> a.year >= year AND a.year < base_year).factor"
        ),
        "following_year": F.expr(
            "filter(walk, a -> a.year > year AND a.year <= base_year).factor"
        ),
    }

    def build_deflated_struct(convention: str) -> Column:
        amounts = [
            deflate(name, convention).alias(name) for name in BASKET_AMOUNT_COLUMNS
        ]
        return F.struct(
            F.lit(convention).alias("convention"), "year", "priced_on", *amounts
        )

    return (
        join_by_series(totals, shops, series_factors)
        .withColumn("year", F.explode(F.array_append(earlier_years, base_year)))
        .withColumns(factors_by_convention)
        .select(
            "shop_id",
            "base_year",
            F.inline(F.array(*map(build_deflated_struct, conventions))),
        )
    )


def build_product_price_history(
    products: DataFrame, shops: DataFrame, rates: DataFrame
) -> DataFrame:
    """Deflate each product's pack price to each earlier year under both conventions, unrounded."""
    deflators = compute_deflators(compute_annual_rates(rates)).withColumn(
        "unit", F.lit(1.0)
    )
    multipliers = F.struct(
        "year", *[deflate("unit", name).alias(name) for name in CONVENTIONS]
    )
    series_multipliers = deflators.groupBy("series_id").agg(
        F.collect_list(multipliers).alias("years")
    )
    shop_multipliers = materialize(
        skew_join(shops, series_multipliers, ["series_id"]).select("shop_id", "years")
    )
    return (
        products.filter(is_positive("price"))
        .join(shop_multipliers, "shop_id")
        .select("product_id", "price", F.inline("years"))
        .selectExpr(
            "product_id", "year", *[f"price * {c} AS {c}_price" for c in CONVENTIONS]
        )
    )


def monthly_basket_history(
    products: DataFrame,
    categories: DataFrame,
    shops: DataFrame,
    rates: DataFrame,
    first_year: int = FIRST_REPORT_YEAR,
) -> DataFrame:
    """Deflate each shop's cheapest and most expensive core basket to every month of its series."""
    cost_ranges = baskets.compute_cost_ranges(
        baskets.get_eligible_products(products, baskets.core_items(categories))
    )
    base_totals = cost_ranges.groupBy("shop_id").agg(
        *[F.sum(tier).alias(tier) for tier in baskets.TIERS]
    )
    date_desc_window = Window.partitionBy("series_id").orderBy(F.desc("ref_date"))
    cumulative_factor = F.product("factor").over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    monthly_deflators = _aggregate_factors_by_date(
        rates.filter(F.year("ref_date") >= first_year)
    ).select(
        "series_id",
        "ref_date",
        F.coalesce(cumulative_factor, F.lit(1.0)).alias("since"),
    )
    return join_by_series(base_totals, shops, monthly_deflators).selectExpr(
        "shop_id",
        "ref_date",
        *[f"try_divide({t}, since) AS {t}_core" for t in baskets.TIERS],
    )


def real_unit_prices(
    records: DataFrame, shops: DataFrame, rates: DataFrame
) -> DataFrame:
    """Adjust each scraped unit price for inflation up to the latest month of its series.

    The adjustment factor is computed once per shop and day. Joining records on that composite key
    avoids partition skew from large shops or widely used series.
    """
    prices = records.filter(is_positive("unit_price")).select(
        "record_id", "shop_id", "unit_price", to_day("scraped_at").alias("day")
    )
    factors = _collect_in_date_order("factor", "rates").alias("factors")
    series_factors = _aggregate_factors_by_date(rates).groupBy("series_id").agg(factors)
    adjustments = (
        join_by_series(
            prices.select("shop_id", "day").distinct(), shops, series_factors
        )
        .withColumn("later", F.expr("filter(factors, rate -> rate.ref_date > day)"))
        .select(
            "shop_id",
            "day",
            F.expr(
                "aggregate(later.rates, 0L, (total, n) -> total + n) AS rates_applied"
            ),
            _compound_factors(F.col("later")).alias("uplift"),
        )
    )
    return (
        skew_join(prices, adjustments, ["shop_id", "day"], "left")
        .distinct()
        .withColumn("real_unit_price", F.expr("unit_price * uplift"))
        .select(
            "record_id", "shop_id", "unit_price", "rates_applied", "real_unit_price"
        )
    )


def find_missing_months(
    rates: DataFrame, shops: DataFrame, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Find gaps in monthly rates within ``period`` for each series in ``rates`` or ``shops``."""
    start_month = period.first.replace(day=1)
    num_months = (
        (period.last.year - start_month.year) * 12
        + period.last.month
        - start_month.month
        + 1
    )
    offset = month_index("ref_date") - month_index(F.lit(start_month))
    stored_months = rates.select(
        "series_id", F.when(offset.between(0, num_months - 1), offset).alias("month")
    )
    shop_series = shops.filter("series_id IS NOT NULL").select("series_id", "shop_id")

    # Add a sentinel month on each side of the period so every gap lies between adjacent elements.
    padded_months_sql = (
        f"concat(array(-1), sort_array(collect_set(month)), array({num_months}))"
    )
    gap_kind_sql = f"""CASE
        WHEN months = {num_months} THEN 'all'
        WHEN before = -1 THEN 'leading'
        WHEN before + months = {num_months - 1} THEN 'trailing'
        ELSE 'inner'
    END"""
    return (
        stored_months.unionByName(shop_series, allowMissingColumns=True)
        .groupBy("series_id")
        .agg(
            F.expr(padded_months_sql).alias("stored"), F.count("shop_id").alias("shops")
        )
        .selectExpr("*", "posexplode(stored) AS (place, before)")
        .withColumn("months", F.expr("get(stored, place + 1) - before - 1"))
        .filter("months > 0")
        .select(
            "series_id",
            F.add_months(F.lit(start_month), F.expr("before + 1")).alias("first_month"),
            F.add_months(F.lit(start_month), F.expr("before + months")).alias(
                "last_month"
            ),
            "months",
            F.expr(gap_kind_sql).alias("kind"),
            "shops",
        )
    )


def _aggregate_factors_by_date(rates: DataFrame) -> DataFrame:
    return rates.groupBy("series_id", "ref_date").agg(
        F.product(growth_factor("rate_pct")).alias("factor"),
        F.count("*").alias("rates"),
    )


def _collect_in_date_order(*cols: Column | str) -> Column:
    """Collect a group's values in date order, since floating-point products are order-dependent."""
    return F.sort_array(F.collect_list(F.struct("ref_date", *cols)))


def _compound_factors(dated_factors: Column) -> Column:
    return F.aggregate(
        dated_factors["factor"], F.lit(1.0), lambda acc, factor: acc * factor
    )
