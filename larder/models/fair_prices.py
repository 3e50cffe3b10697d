"""Predict the expected unit price of an offer from its product attributes and shop.

Log price is modelled as a sum of effects, fitted sequentially from coarse to fine. Each effect is
the mean residual of the previous ones, shrunk towards 0, so a value unseen in training contributes
nothing and the prediction falls back to the coarser effects. Effects are stored in tables rather
than in a broadcast model.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import clip
from larder.functions.text import normalize_brand, normalize_name
from larder.functions.times import timestamp_ntz_literal
from larder.operators.baskets import get_eligible_records
from larder.toolkit.relational import deduplicate_by_key
from larder.toolkit.scratch import materialize

_OFFER_COLUMNS = ["shop_id", "category", "name", "brand", "pack_label"]
# Prevents exp() from overflowing or underflowing, so predictions stay finite and positive.
_MAX_LOG_PRICE = 700


class Effect(NamedTuple):
    """One additive term of the model, grouped by the columns in ``traits``.

    ``prior_offers`` is the pseudo-count that shrinks the effect towards 0. Residuals are clipped to
    ``limit``, because larger ones are probably caused by a misparsed size or decimal point.
    """

    traits: list[str]
    prior_offers: float
    limit: float


_EFFECTS = {
    "item": Effect(["category"], prior_offers=0, limit=5),
    "pack": Effect(["category", "pack_label"], prior_offers=1, limit=10),
    "brand": Effect(["brand_key"], prior_offers=2, limit=1),
    "shop": Effect(["shop_id"], prior_offers=2, limit=0.5),
    "product": Effect(["category", "name_key"], prior_offers=0.5, limit=1),
    "listing": Effect(
        ["shop_id", "category", "name_key"], prior_offers=0.25, limit=0.5
    ),
}


def predict_unit_prices(
    records: DataFrame, categories: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on eligible records scraped before the cutoff, and predict prices for later ones.

    Records with the same shop and product attributes form one ``offer``. String columns are hashed
    early, so fitting shuffles only numeric columns.
    """
    eligible = get_eligible_records(records, categories).withColumn(
        "offer", F.xxhash64(*_OFFER_COLUMNS)
    )
    is_before_cutoff = F.col("scraped_at") < timestamp_ntz_literal(cutoff)
    targets = _compute_trimmed_mean_log_prices(eligible.filter(is_before_cutoff))
    offers = materialize(_build_effect_keys(eligible).join(targets, "offer", "left"))

    (global_mean,) = offers.agg(F.avg("target")).first()
    offers = offers.withColumn("fitted", F.lit(global_mean).cast("double")).filter(
        "fitted IS NOT NULL"
    )
    for key, effect in _EFFECTS.items():
        offers = _fit_effect(offers, key, effect)

    new_records = (
        eligible.filter(~is_before_cutoff)
        .select("offer", "record_id", "category", "unit_price")
        .distinct()
    )
    expected_price = F.exp(clip(F.col("fitted"), _MAX_LOG_PRICE)).alias(
        "expected_unit_price"
    )
    return new_records.join(offers.select("offer", expected_price), "offer").drop(
        "offer"
    )


def _build_effect_keys(records: DataFrame) -> DataFrame:
    keys = [F.xxhash64(*effect.traits).alias(key) for key, effect in _EFFECTS.items()]
    return (
        deduplicate_by_key(records, ["offer"])
        .withColumns(
            {"brand_key": normalize_brand("brand"), "name_key": normalize_name("name")}
        )
        .select("offer", *keys)
    )


def _compute_trimmed_mean_log_prices(records: DataFrame) -> DataFrame:
    """Compute each offer's mean log price as ``target``.

    The minimum and maximum are excluded when the offer has more than two prices.
    """
    trimmed_mean = (
        "if(count(x) > 2, (sum(x) - min(x) - max(x)) / (count(x) - 2), avg(x))"
    )
    log_prices = records.selectExpr(
        "record_id", "offer", "ln(unit_price) AS x"
    ).distinct()
    return log_prices.groupBy("offer").agg(F.expr(trimmed_mean).alias("target"))


def _fit_effect(offers: DataFrame, key: str, effect: Effect) -> DataFrame:
    """Fit one effect to the current residuals and add it to ``fitted``.

    Only the effect table is materialized, so Spark knows its size and can broadcast it if small.
    """
    residual = clip(F.expr("target - fitted"), effect.limit)
    effects = (
        offers.filter("target IS NOT NULL")
        .groupBy(key)
        .agg((F.sum(residual) / (F.count("*") + effect.prior_offers)).alias("effect"))
    )
    fitted = F.expr("fitted + coalesce(effect, 0)")
    joined = offers.join(materialize(effects), key, "left")
    return joined.withColumn("fitted", fitted).drop(key, "effect")
