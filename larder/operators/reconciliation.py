"""Reconcile stored products against the latest fetches of their pages.

Loads are insert-only, so stored products go stale when a shop withdraws, renames or reprices
them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import has_text
from larder.operators import cache
from larder.operators.offers import extract_offers
from larder.toolkit.scratch import materialize

# HTTP 404 Not Found and 410 Gone.
GONE_STATUSES = [404, 410]


def reconcile_products(
    products: DataFrame, fetches: DataFrame, max_hops: int = cache.MAX_HOPS
) -> DataFrame:
    """Assign each product a ``verdict`` from the latest fetch of its resolved ``final_url``.

    The verdict is the first match among 'no_url', 'too_many' (redirects), 'unchecked' (never
    fetched), 'gone', 'failed', 'no_offer', 'renamed', 'repriced' and 'confirmed'. Fetches are used
    regardless of age, and names and prices must match exactly. ``page_name`` and ``page_price``
    come from the page's offer, if it has a valid one.
    """
    pages = materialize(get_latest_responses(fetches))
    redirects = cache.resolve_redirect_chains(pages, max_hops).withColumn(
        "moved", F.lit(True)
    )
    verdict = (
        F.when(F.col("final_url").isNull(), "too_many")
        .when(F.col("fetch_id").isNull(), "unchecked")
        .when(F.col("status").isin(GONE_STATUSES), "gone")
        .when(F.col("status").isNull() | ~cache.is_successful(), "failed")
        .when(F.col("page_name").isNull(), "no_offer")
        .when(~F.col("page_name").eqNullSafe(F.col("name")), "renamed")
        .when(~F.col("page_price").eqNullSafe(F.col("price")), "repriced")
        .otherwise("confirmed")
    )
    product_columns = ["product_id", "shop_id", "price"]
    with_url = (
        products.filter(has_text("url"))
        .join(redirects, cache.CACHE_KEY, "left")
        .withColumn("final_url", F.expr("if(moved, final_url, url)"))
        .join(
            pages.withColumnRenamed("url", "final_url"),
            ["shop_id", "final_url"],
            "left",
        )
        .select(
            *product_columns,
            "final_url",
            verdict.alias("verdict"),
            "page_name",
            "page_price",
        )
    )
    without_url = products.filter(~has_text("url")).select(
        *product_columns, F.lit("no_url").alias("verdict")
    )
    return with_url.unionByName(without_url, allowMissingColumns=True)


def get_latest_responses(fetches: DataFrame) -> DataFrame:
    """Return each URL's latest fetch, replacing the body with its valid offer before shuffling."""
    offers = extract_offers(
        fetches.withColumn("body", F.when(cache.is_successful(), F.col("body")))
    )
    responses = offers.selectExpr(
        *cache.CACHE_KEY,
        *cache.FETCH_ORDER,
        "status",
        "redirect_to",
        "if(valid, name, NULL) AS page_name",
        "if(valid, price, NULL) AS page_price",
    )
    return cache.get_latest_fetches(responses).drop("fetched_at")
