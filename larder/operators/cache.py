"""Freshness checks and redirect resolution for the HTTP cache of sitemaps and pages."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import has_text
from larder.functions.times import timestamp_ntz_literal
from larder.toolkit.relational import last_per_key
from larder.toolkit.scratch import IterationCheckpointer, materialize

CACHE_KEY = ["shop_id", "url"]
FETCH_ORDER = ["fetched_at", "fetch_id"]

# Cache policy: the response TTL and the status codes that are never cached.
CACHE_TTL = timedelta(hours=24)
UNCACHED_STATUSES = [404, 500, 502, 503]

REDIRECT_STATUSES = [301, 302, 303, 307, 308]
MAX_HOPS = 20


def is_successful() -> Column:
    """Return true for a 2xx status, or null for a timeout."""
    return F.col("status").between(200, 299)


def is_cacheable() -> Column:
    """Return true for cacheable responses, including redirects and rejected requests."""
    return ~F.col("status").isin(UNCACHED_STATUSES)


def filter_fresh_fetches(
    fetches: DataFrame, as_of: datetime, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Return the successful fetches between ``as_of - ttl`` and ``as_of``, inclusive."""
    is_fresh = F.col("fetched_at").between(
        timestamp_ntz_literal(as_of - ttl), timestamp_ntz_literal(as_of)
    )
    return fetches.filter(is_successful() & is_fresh)


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per shop and URL. This shuffles, so shrink or drop ``body`` first."""
    return last_per_key(fetches, CACHE_KEY, FETCH_ORDER)


def build_crawl_frontier(
    urls: DataFrame, fetches: DataFrame, as_of: datetime, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Return the URLs that miss the cache, with a ``reason`` of 'never', 'expired' or 'failed'.

    Recent redirects and rejected requests count as cache hits, so those URLs are excluded.
    """
    fetch_history = (
        fetches.filter(F.col("fetched_at") <= timestamp_ntz_literal(as_of))
        .groupBy(*CACHE_KEY)
        .agg(
            F.count_distinct("fetch_id").alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(F.when(is_cacheable(), F.col("fetched_at"))).alias("cached_at"),
        )
    )
    cached_at = F.col("cached_at")
    reason = (
        F.when(F.col("attempts").isNull(), "never")
        .when(cached_at.isNotNull(), "expired")
        .otherwise("failed")
    )
    return (
        urls.join(fetch_history, CACHE_KEY, "left")
        .filter(cached_at.isNull() | (cached_at < timestamp_ntz_literal(as_of - ttl)))
        .select(*urls.columns, reason.alias("reason"), "attempts", "last_fetched_at")
        .fillna(0, ["attempts"])
    )


def resolve_redirect_chains(
    latest_fetches: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Resolve ``final_url`` and ``hops`` for each redirect in ``get_latest_fetches`` output.

    Uses pointer jumping: each self-join doubles the hops covered, so twenty hops take five
    iterations over just the redirect rows. Both columns are null for cycles and for chains longer
    than ``max_hops``.
    """
    redirects = latest_fetches.filter(
        F.col("status").isin(REDIRECT_STATUSES) & has_text("redirect_to")
    )
    chains = redirects.selectExpr(*CACHE_KEY, "redirect_to AS final_url", "1 AS hops")
    checkpointer = IterationCheckpointer()
    hops_covered = 1
    while hops_covered <= max_hops:
        next_hops = chains.toDF("shop_id", "final_url", "end", "more")
        extended_chains = chains.join(
            next_hops, ["shop_id", "final_url"], "left"
        ).selectExpr(
            *CACHE_KEY,
            "coalesce(end, final_url) AS final_url",
            "hops + coalesce(more, 0) AS hops"
        )
        chains = checkpointer.advance(extended_chains)
        hops_covered = hops_covered * 2
    within_limit = F.col("hops") <= max_hops
    return chains.withColumns(
        {name: F.when(within_limit, F.col(name)) for name in ("final_url", "hops")}
    )


def follow_redirects(fetches: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return the final URL and its fetch outcome for each URL whose latest response is a redirect.

    Cycles and chains longer than ``max_hops`` get the outcome 'too_many'.
    """
    latest_fetches = materialize(
        get_latest_fetches(fetches).select(*CACHE_KEY, "status", "redirect_to")
    )
    responses = latest_fetches.select(
        "shop_id",
        F.col("url").alias("final_url"),
        F.when(is_successful(), "resolved").otherwise("failed").alias("answer"),
    )
    chains = resolve_redirect_chains(latest_fetches, max_hops).join(
        responses, ["shop_id", "final_url"], "left"
    )
    outcome_sql = (
        "if(hops IS NULL, 'too_many', coalesce(answer, 'unfetched')) AS outcome"
    )
    return chains.selectExpr(*CACHE_KEY, "final_url", "hops", outcome_sql)
