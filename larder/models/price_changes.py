"""Predict the probability that a listing's price has changed by the next visit.

The model is a logistic regression on the historical price change rates of the shop and listing,
whether the last change looked like the start of a promotion, and the time since the last visit.
To avoid data leakage, all features are computed from records scraped before the visit.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.times import to_day, timestamp_ntz_literal
from larder.operators.listings import (
    OBSERVATION_KEY,
    get_observations,
    filter_priced_records,
    build_timelines,
)
from larder.toolkit.relational import skew_join
from larder.toolkit.scratch import materialize
from larder.toolkit.sequences import aggregate_preceding, lag_struct

_FEATURE_EXPRESSIONS = {
    "shop_odds": "ln(shop_rate / (1 - shop_rate))",
    "listing_odds": "ln(listing_rate / (1 - listing_rate))",
    "was_cut": "if(last_move < -0.08, 1, 0)",
    "was_raised": "if(last_move > 0.08, 1, 0)",
    "was_absurd": "if(abs(last_move) > 1, 1, 0)",
    "months_away": "least(days_away / 30, 6)",
}


def predict_changes(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on revisits before the cutoff, and predict a change ``probability`` for later ones."""
    revisits = _with_features(materialize(_build_revisit_history(records)))
    is_before_cutoff = F.col("scraped_at") < timestamp_ntz_literal(cutoff)
    probability = 1 / (1 + F.exp(-_fit_log_odds(revisits.filter(is_before_cutoff))))
    return revisits.filter(~is_before_cutoff).select(
        "record_id", "shop_id", "changed", probability.alias("probability")
    )


def _build_revisit_history(records: DataFrame) -> DataFrame:
    """Return each observation after a listing's first, with the listing's prior change history."""
    priced_records = filter_priced_records(records)
    timelines = build_timelines(priced_records)
    observations = get_observations(timelines, priced_records, "price")
    price_deltas = (
        timelines.annotate(observations, before=lag_struct("scraped_at", "price"))
        .filter("before IS NOT NULL")
        .selectExpr(
            *OBSERVATION_KEY,
            "record_id",
            "price != before.price AS changed",
            "ln(price) - ln(before.price) AS move",
            "datediff(scraped_at, before.scraped_at) AS days_away",
        )
    )
    histories = timelines.annotate(
        price_deltas,
        last=lag_struct("move"),
        visits=aggregate_preceding(F.sum, F.lit(1)),
        changes=aggregate_preceding(F.sum, F.col("changed").cast("int")),
    )
    return (
        histories.withColumns(
            {"day": to_day("scraped_at"), "last_move": F.col("last.move")}
        )
        .fillna(0, ["visits", "changes", "last_move"])
        .drop("url", "move", "last")
    )


def _with_features(revisits: DataFrame) -> DataFrame:
    """Add the feature columns. Rates are smoothed with a prior of 1/3, so they are never 0 or 1."""
    preceding_days = (
        Window.partitionBy("shop_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shop_rates = (
        revisits.groupBy("shop_id", "day")
        .agg(F.count("*").alias("visits"), F.count_if("changed").alias("changes"))
        .withColumns(
            {name: F.sum(name).over(preceding_days) for name in ("visits", "changes")}
        )
        .fillna(0, ["visits", "changes"])
        .selectExpr("shop_id", "day", "(changes + 2) / (visits + 6) AS shop_rate")
    )
    return (
        skew_join(revisits, shop_rates, ["shop_id", "day"])
        .withColumn("listing_rate", F.expr("(changes + 5 * shop_rate) / (visits + 5)"))
        .withColumns(
            {
                name: F.expr(f"double({expr})")
                for name, expr in _FEATURE_EXPRESSIONS.items()
            }
        )
    )


def _fit_log_odds(revisits: DataFrame) -> Column:
    """Fit the logistic regression and return its log-odds as a column expression.

    Features are binned so that similar revisits are aggregated into one weighted training row.
    """
    binned_features = [
        (F.rint(F.col(name) * 5) / 5).alias(name) for name in _FEATURE_EXPRESSIONS
    ]
    bin_counts = materialize(
        revisits.groupBy(*binned_features, F.expr("double(changed) AS label")).count()
    )
    if bin_counts.select("label").distinct().count() < 2:
        return F.col("listing_odds")
    training_data = VectorAssembler(
        inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"
    ).transform(bin_counts)
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        training_data
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURE_EXPRESSIONS, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
