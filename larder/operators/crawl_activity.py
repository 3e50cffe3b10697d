"""Crawler metrics: sessions, sitemap-to-fetch latency and politeness violations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.times import to_day, seconds_between, time_bucket
from larder.operators.cache import (
    CACHE_KEY,
    CACHE_TTL,
    FETCH_ORDER,
    is_cacheable,
    is_successful,
)
from larder.toolkit.relational import deduplicate_by_key
from larder.toolkit.scratch import materialize
from larder.toolkit.sequences import (
    OrderedGroups,
    aggregate_preceding,
    aggregate_following,
    lag_struct,
)

_COUNT_COLUMNS = ["fetches", "succeeded", "redirected"]


def aggregate_fetch_bursts(fetches: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate deduplicated fetches by shop into time buckets too short to span a session gap."""
    return fetches.groupBy(
        "shop_id", time_bucket("fetched_at", gap_seconds).alias("slot")
    ).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count("*").alias("fetches"),
        F.count_if(is_successful()).alias("succeeded"),
        F.count_if(F.col("status").between(300, 399)).alias("redirected"),
    )


def crawl_sessions(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge bursts into sessions. Even a busy shop has at most one burst per time bucket."""
    shop_window = Window.partitionBy("shop_id").orderBy("slot")
    is_new_session = seconds_between("quiet_since", "started_at") > gap_seconds
    return (
        bursts.withColumn("quiet_since", F.lag("ended_at").over(shop_window))
        .withColumn("session", F.count_if(is_new_session).over(shop_window))
        .groupBy("shop_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        )
        .withColumn("failed", F.expr("fetches - succeeded - redirected"))
        .drop("session")
    )


def find_first_fetch_after_listing(events: DataFrame, within_seconds: int) -> DataFrame:
    """Match each sitemap entry to the next fetch of its URL within ``within_seconds``.

    ``events`` is the union of sitemap entries and page fetches, distinguished by ``is_page``. The
    as-of join sorts both together per URL, which avoids generating candidate pairs.
    """
    order_by = ["fetched_at", "is_page", "fetch_id"]
    url_groups = OrderedGroups(
        events, CACHE_KEY, order_by, time_bucket("fetched_at", 60)
    )
    page_fetch = F.when(F.col("is_page"), F.struct("fetched_at", "fetch_id"))
    lag_seconds = seconds_between("fetched_at", "page.fetched_at")
    return (
        url_groups.annotate(events, page=aggregate_following(F.min, page_fetch))
        .filter("NOT is_page")
        .select(
            F.col("fetch_id").alias("sitemap_fetch_id"),
            "url",
            "shop_id",
            F.when(lag_seconds <= within_seconds, F.col("page.fetch_id")).alias(
                "page_fetch_id"
            ),
            F.when(
                lag_seconds <= within_seconds, (lag_seconds * 1000).cast("bigint")
            ).alias("lag_ms"),
        )
    )


def politeness(fetches: DataFrame, min_delay_seconds: float = 1.0) -> DataFrame:
    """Count violations of the crawler's politeness policy per shop and ``fetch_day``.

    A request is ``too_fast`` if it came less than ``min_delay_seconds`` after the previous request
    to the same shop. The default is the lower bound of a randomized two-second delay. A request is
    ``needless`` if its URL still had a cached response. ``refused`` counts 403 and 429 responses,
    which shops return in reaction to both violations.
    """
    requests = materialize(
        deduplicate_by_key(
            fetches.select(*CACHE_KEY, *FETCH_ORDER, "status"), ["fetch_id"]
        )
    )
    minute_bucket = time_bucket("fetched_at", 60)
    shop_groups = OrderedGroups(requests, ["shop_id"], FETCH_ORDER, minute_bucket)
    url_groups = OrderedGroups(requests, CACHE_KEY, FETCH_ORDER, minute_bucket)
    cached_at = aggregate_preceding(F.max, F.when(is_cacheable(), F.col("fetched_at")))
    with_cached_at = url_groups.annotate(requests, cached_at=cached_at).drop("url")

    delay_seconds = seconds_between("before.fetched_at", "fetched_at")
    cache_age_seconds = seconds_between("cached_at", "fetched_at")
    return (
        shop_groups.annotate(with_cached_at, before=lag_struct("fetched_at"))
        .groupBy("shop_id", to_day("fetched_at").alias("fetch_day"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(delay_seconds < min_delay_seconds).alias("too_fast"),
            F.count_if(cache_age_seconds <= CACHE_TTL.total_seconds()).alias(
                "needless"
            ),
            F.count_if(F.col("status").isin(403, 429)).alias("refused"),
        )
    )
