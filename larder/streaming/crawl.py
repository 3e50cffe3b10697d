"""Streaming jobs that incrementally maintain tables from page and sitemap fetches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import to_day, seconds_between, time_bucket
from larder.operators import crawl_activity
from larder.operators.cache import CACHE_KEY, is_successful
from larder.operators.offers import read_basket_pages
from larder.operators.sitemaps import parse_sitemaps
from larder.operators.url_rules import filter_basket_urls
from larder.sources.table import KeyedTable, Table
from larder.streaming.job import StreamJob
from larder.toolkit.relational import repartition_for_parsing

_FETCH_SCHEMA = "fetch_id bigint, shop_id bigint, url string, fetched_at timestamp_ntz"


class PageOffers(StreamJob):
    """Appends offers from basket pages to ``feed`` and unparseable pages to ``unreadable``."""

    def __init__(self, spark: SparkSession, location: str, rules_df: DataFrame):
        super().__init__(spark, location)
        self.rules = rules_df
        offer_schema = f"""{_FETCH_SCHEMA}, category string, name string, brand string, price double,
            pack_label string, unit_price double"""
        self.feed = _daily_table(spark, f"{location}/feed", offer_schema)
        self.unreadable = _daily_table(
            spark, f"{location}/unreadable_pages", _FETCH_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        offers_df = read_basket_pages(repartition_for_parsing(batch_df), self.rules)
        pages_df = self.keep(offers_df.withColumn("day", to_day("fetched_at")))
        self.feed.append_missing(pages_df.filter("priced"), ["fetch_id"])
        self.unreadable.append_missing(pages_df.filter("unreadable"), ["fetch_id"])

    def result(self) -> DataFrame:
        return self.feed.read().drop("day")


class CrawlSessions(StreamJob):
    """Sessionizes each shop's fetches, splitting on gaps over ``gap_seconds``, and counts errors.

    Each micro-batch re-aggregates the bursts that it adds fetches to. It then re-sessionizes each
    affected shop's bursts, starting from the first session that the new fetches could extend.
    Sessions are partitioned by end day, so partitions before the batch's oldest fetch are pruned.
    """

    def __init__(self, spark: SparkSession, location: str, gap_seconds: int = 300):
        super().__init__(spark, location)
        if timedelta(days=1).total_seconds() % gap_seconds:
            raise ValueError(
                "gap_seconds must divide a day, so that no burst spans two"
            )
        self.gap_seconds = gap_seconds
        fetch_schema = "fetch_id long, shop_id long, fetched_at timestamp_ntz, status int, slot long"
        interval_schema = """shop_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, fetches bigint,
            succeeded bigint, redirected bigint"""
        burst_schema = f"{interval_schema}, slot bigint, day date"
        self.fetches = _daily_table(spark, f"{location}/fetches", fetch_schema)
        self.bursts = KeyedTable(
            spark,
            f"{location}/bursts",
            burst_schema,
            ["shop_id", "slot"],
            partition_by="day",
        )
        session_schema = f"{interval_schema}, failed bigint, end_day date"
        self.sessions = KeyedTable(
            spark,
            f"{location}/sessions",
            session_schema,
            ["shop_id", "started_at"],
            "end_day",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        time_cols = {
            "day": to_day("fetched_at"),
            "slot": time_bucket("fetched_at", self.gap_seconds),
        }
        return stream_df.withColumns(time_cols).select(self.fetches.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.keep(batch_df)
        self.fetches.append_missing(batch_df, ["fetch_id"])
        fetches_df = self.fetches.read(among=batch_df.select("day", "shop_id", "slot"))
        bursts_df = crawl_activity.aggregate_fetch_bursts(fetches_df, self.gap_seconds)
        self.bursts.upsert(bursts_df.withColumn("day", to_day("started_at")))

        cutoffs_df = self.keep(self._reopened_since(batch_df))
        (first_day,) = cutoffs_df.agg(F.min(to_day("since"))).first()

        def filter_since_cutoff(intervals_df: DataFrame) -> DataFrame:
            return intervals_df.join(cutoffs_df, "shop_id").filter("ended_at >= since")

        shop_ids_df = cutoffs_df.select("shop_id")
        recent_bursts_df = self.bursts.read(
            shop_ids_df, where=F.col("day") >= F.lit(first_day)
        )
        stale_df = self.sessions.read(
            shop_ids_df, where=F.col("end_day") >= F.lit(first_day)
        )
        sessions_df = crawl_activity.crawl_sessions(
            filter_since_cutoff(recent_bursts_df), self.gap_seconds
        )
        sessions_df = sessions_df.withColumn("end_day", to_day("ended_at"))
        self.sessions.upsert(sessions_df, replacing=filter_since_cutoff(stale_df))

    def result(self) -> DataFrame:
        return self.sessions.read().drop("end_day")

    def _reopened_since(self, batch_df: DataFrame) -> DataFrame:
        """Return the time from which each shop's sessions must be recomputed.

        This is the shop's first new fetch, or the start of the existing session that it extends.
        """
        first_fetches_df = batch_df.groupBy("shop_id").agg(
            F.min("fetched_at").alias("first_new")
        )
        is_within_gap = seconds_between("ended_at", "first_new") <= self.gap_seconds
        cutoff = F.least("first_new", F.when(is_within_gap, F.col("started_at")))
        (min_day,) = first_fetches_df.agg(
            F.date_sub(F.min(to_day("first_new")), 1)
        ).first()
        sessions_df = self.sessions.read(
            first_fetches_df.select("shop_id"), where=F.col("end_day") >= F.lit(min_day)
        )
        joined_df = first_fetches_df.join(sessions_df, "shop_id", "left")
        return joined_df.groupBy("shop_id").agg(F.min(cutoff).alias("since"))


class FetchLag(StreamJob):
    """Matches each basket URL listed in a sitemap to its first fetch within an hour, if any.

    The input stream comes from ``build_crawl_events``. Either side of the join may arrive late, so
    each micro-batch recomputes the matches for its URLs on the same and adjacent days.
    """

    WITHIN_SECONDS = 3600

    def __init__(self, spark: SparkSession, location: str, rules_df: DataFrame):
        super().__init__(spark, location)
        self.rules = rules_df
        match_schema = """sitemap_fetch_id bigint, url string, shop_id bigint, page_fetch_id bigint,
            lag_ms bigint"""
        self.events = _daily_table(
            spark, f"{location}/events", f"{_FETCH_SCHEMA}, is_page boolean"
        )
        self.matches = KeyedTable(
            spark, f"{location}/matches", match_schema, ["sitemap_fetch_id", "url"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.keep(
            filter_basket_urls(batch_df, self.rules).withColumn(
                "day", to_day("fetched_at")
            )
        )
        self.events.append_missing(batch_df, ["is_page", "fetch_id", "url"])

        # A new page fetch can match a listing from the previous day, and a listing from the same
        # day can match a page fetch on the next.
        day_offsets = "array((false, -1), (false, 0), (true, -1), (true, 0), (true, 1))"
        keys_df = batch_df.selectExpr(
            *CACHE_KEY, "day", f"inline({day_offsets}) AS (is_page, shift)"
        )
        keys_df = keys_df.select(
            *CACHE_KEY, "is_page", F.date_add("day", "shift").alias("day")
        )
        events_df = self.keep(self.events.read(among=keys_df))
        self.matches.upsert(
            crawl_activity.find_first_fetch_after_listing(
                events_df, self.WITHIN_SECONDS
            )
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def build_crawl_events(
    sitemap_fetches_df: DataFrame, page_fetches_df: DataFrame
) -> DataFrame:
    """Union sitemap listings and successful page fetches (``is_page``) into one event stream."""
    fetch_cols = ["fetch_id", "shop_id", "fetched_at"]
    # Repartition because a micro-batch is often a single file, which would be parsed by one task.
    num_partitions = sitemap_fetches_df.sparkSession.sparkContext.defaultParallelism
    sitemaps_df = parse_sitemaps(sitemap_fetches_df.repartition(num_partitions))
    listed_df = sitemaps_df.selectExpr(
        *fetch_cols, "explode(pages) AS url", "false AS is_page"
    )
    fetched_df = page_fetches_df.filter(is_successful()).selectExpr(
        *fetch_cols, "url", "true AS is_page"
    )
    return listed_df.unionByName(fetched_df)


def _daily_table(spark: SparkSession, location: str, schema: str) -> Table:
    return Table(
        spark, location, f"{schema}, day date", partition_by="day", sort_by=["shop_id"]
    )
