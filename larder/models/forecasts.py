"""Seasonal forecasts of monthly inflation, computed for all series at once."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import clip, growth_factor, is_finite
from larder.functions.times import month_index
from larder.operators.inflation import join_by_series
from larder.operators.rate_loading import RATE_KEY, deduplicate_rates

# AR(1) coefficient: the fraction of a residual that carries over to the next month.
_PERSISTENCE = 0.6
# Pseudo-count, in years, that shrinks each calendar month's mean towards the series level.
_PRIOR_YEARS = 0.5
# Residuals are clipped to this multiple of the median absolute residual to limit outliers.
_SPIKE_THRESHOLD = 3


def forecast_year(rates: DataFrame, year: int, least_history: int = 36) -> DataFrame:
    """Compute ``forecast_pct`` for each month of the year, using only rates from earlier years.

    A forecast is the sum of the series level, the month's seasonal offset and the exponentially
    decayed last residual. Series with fewer than ``least_history`` rates are skipped.
    """
    series_window = Window.partitionBy("series_id")
    season_window = Window.partitionBy("series_id", "month")
    history = (
        rates.filter(is_finite("rate_pct") & (F.col("ref_date") < date(year, 1, 1)))
        .withColumns(
            {"month": F.month("ref_date"), "length": F.count("*").over(series_window)}
        )
        .filter(F.col("length") >= least_history)
        .withColumn("usual", F.median("rate_pct").over(season_window))
        .withColumn("surprise", F.expr("rate_pct - usual"))
        .withColumn(
            "reach", F.median(F.abs("surprise")).over(series_window) * _SPIKE_THRESHOLD
        )
        .withColumn("surprise", clip(F.col("surprise"), F.col("reach")))
    )
    models = (
        history.groupBy("series_id", "month")
        .agg(
            F.expr(
                "struct(avg(usual + surprise) AS mean, count(*) AS years) AS pattern"
            ),
            F.expr("max(struct(ref_date, surprise)) AS last"),
        )
        .groupBy("series_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(month, pattern))) AS seasons"),
            F.expr("avg(pattern.mean) AS level"),
            F.expr("max(last) AS last"),
        )
    )
    seasonal_offset = F.expr(
        f"coalesce((it.mean - level) * it.years / (it.years + {_PRIOR_YEARS}D), 0)"
    )
    horizon = month_index("ref_date") - month_index("last.ref_date")
    decayed_residual = F.col("last.surprise") * F.pow(F.lit(_PERSISTENCE), horizon)
    return (
        models.withColumn("month", F.expr("explode(sequence(1, 12))"))
        .selectExpr(
            "*", f"make_date({year}, month, 1) AS ref_date", "seasons[month] AS it"
        )
        .select(
            "series_id",
            "ref_date",
            (F.col("level") + seasonal_offset + decayed_residual).alias("forecast_pct"),
        )
    )


def backtest(rates: DataFrame, year: int) -> DataFrame:
    """Return the year's forecasts with the observed ``actual_pct``, where available."""
    actuals = deduplicate_rates(rates).selectExpr(*RATE_KEY, "rate_pct AS actual_pct")
    return forecast_year(rates, year).join(actuals, RATE_KEY, "left")


def project_baskets(
    totals: DataFrame, shops: DataFrame, rates: DataFrame, year: int
) -> DataFrame:
    """Project basket totals per shop and tier by compounding the monthly inflation forecasts.

    The input totals are treated as start-of-year values. A single earlier rate is enough history
    to forecast a series.
    """
    cumulative_window = Window.partitionBy("series_id").orderBy("ref_date")
    growth = F.product(growth_factor("forecast_pct")).over(cumulative_window)
    forecasts = forecast_year(rates, year, least_history=1).withColumn("growth", growth)
    return join_by_series(totals, shops, forecasts).selectExpr(
        "shop_id",
        "tier",
        "ref_date",
        "forecast_pct",
        "core_total * growth AS core_total",
        "full_total * growth AS full_total",
    )
