"""Price tables maintained incrementally from the stream of feed records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numbers import to_cents
from larder.functions.text import has_text
from larder.functions.times import timestamp_ntz_literal, to_month_start, to_week_start
from larder.operators import baskets
from larder.operators.listings import (
    LISTING_KEY,
    OBSERVATION_KEY,
    get_observations,
    filter_priced_records,
    build_timelines,
)
from larder.sources.table import KeyedTable, Table
from larder.streaming.job import StreamJob
from larder.toolkit.relational import skew_join, top_n_per_key
from larder.toolkit.sequences import lag_struct

_BASKET_LINE_KEY = ["shop_id", "category", "tier"]
# A candidate listing for a basket line. The candidate that sorts lowest is selected.
_CANDIDATE_TYPE = "struct<merit: double, record_id: bigint, url: string>"


class LatestPrices(StreamJob):
    """Track each listing's latest price, first-seen time and lowest price.

    The streaming state holds one row per listing.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = """shop_id bigint, url string, record_id bigint, scraped_at timestamp_ntz,
            name string, price double, unit_price double, first_seen_at timestamp_ntz,
            lowest_price double"""
        self.prices = KeyedTable(spark, f"{location}/prices", schema, LISTING_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_priced_records(stream)
            .groupBy(*LISTING_KEY)
            .agg(
                _latest_record("name", "price", "unit_price").alias("latest"),
                F.min("scraped_at").alias("first_seen_at"),
                F.min("price").alias("lowest_price"),
            )
            .select(*LISTING_KEY, "latest.*", "first_seen_at", "lowest_price")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.prices.upsert(batch)

    def result(self) -> DataFrame:
        return self.prices.read()


class LiveBasket(StreamJob):
    """Maintain each shop's cheapest and most expensive basket from its latest listing records.

    A selected listing that is repriced or withdrawn needs a replacement, so each basket line
    stores up to ``shortlist`` top candidates in ``leaders`` and the best evicted candidate in
    ``cutoff``. Every candidate better than the cutoff is in ``leaders``, so a batch only has to be
    ranked against those. Stored listings are rescanned only for lines that have no remaining
    candidate better than their cutoff.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        categories: DataFrame,
        shortlist: int = 8,
    ):
        super().__init__(spark, location)
        self.categories = categories
        self.shortlist = shortlist
        listing_schema = """shop_id bigint, url string, record_id bigint, category string, price double,
            unit_price double"""
        line_schema = f"""shop_id bigint, category string, tier string, record_id bigint, url string,
            unit_price double, line_cost double, full_total double, leaders array<{_CANDIDATE_TYPE}>,
            cutoff {_CANDIDATE_TYPE}"""
        self.listings = KeyedTable(
            spark, f"{location}/listings", listing_schema, LISTING_KEY
        )
        self.lines = KeyedTable(
            spark, f"{location}/baskets", line_schema, _BASKET_LINE_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest = _latest_record("category", "price", "unit_price").alias("latest")
        listings = stream.filter(has_text("url")).groupBy(*LISTING_KEY)
        return listings.agg(latest).select(*LISTING_KEY, "latest.*")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.keep(batch)
        self.listings.upsert(batch)
        shop_ids = self.keep(batch.select("shop_id").distinct())
        existing_lines = self.keep(self.lines.read(among=shop_ids))
        shortlisted = existing_lines.select(
            *_BASKET_LINE_KEY, F.explode("leaders").alias("bid")
        )
        unchanged = shortlisted.withColumn("url", F.col("bid.url")).join(
            batch, LISTING_KEY, "left_anti"
        )
        candidates = self._bids(batch).unionByName(unchanged.drop("url"))
        candidates = candidates.join(
            existing_lines.select(*_BASKET_LINE_KEY, "cutoff"), _BASKET_LINE_KEY, "left"
        )
        lines = self.keep(
            self._shortlists(candidates.filter("cutoff IS NULL OR bid < cutoff"))
        )

        exhausted = existing_lines.filter("cutoff IS NOT NULL").join(
            lines, _BASKET_LINE_KEY, "left_anti"
        )
        if not exhausted.isEmpty():
            exhausted = self.keep(exhausted.select(_BASKET_LINE_KEY))
            candidates = self._bids(
                self.listings.read(among=exhausted.select("shop_id"))
            )
            candidates = candidates.join(exhausted, _BASKET_LINE_KEY).withColumn(
                "cutoff", F.lit(None).cast(_CANDIDATE_TYPE)
            )
            lines = lines.union(self._shortlists(candidates))

        selected = lines.selectExpr("*", "inline(slice(leaders, 1, 1))")
        priced = selected.withColumn("unit_price", F.abs("merit")).join(
            self.categories, "category"
        )
        with_costs = priced.withColumn("line_cost", F.expr("unit_price * required_qty"))
        total = F.sum("line_cost").over(Window.partitionBy("shop_id", "tier"))
        self.lines.upsert(
            with_costs.withColumn("full_total", total), replacing=existing_lines
        )

    def result(self) -> DataFrame:
        return self.lines.read().drop("leaders", "cutoff")

    def _bids(self, listings: DataFrame) -> DataFrame:
        scored = baskets.with_tier_scores(
            baskets.get_eligible_records(listings, self.categories)
        )
        return scored.select(
            *_BASKET_LINE_KEY, F.struct("merit", "record_id", "url").alias("bid")
        )

    def _shortlists(self, candidates: DataFrame) -> DataFrame:
        ranked = top_n_per_key(
            candidates, _BASKET_LINE_KEY, ["bid"], self.shortlist + 1, "place"
        )
        is_shortlisted = F.col("place") <= self.shortlist
        return ranked.groupBy(*_BASKET_LINE_KEY).agg(
            F.sort_array(F.collect_list(F.when(is_shortlisted, F.col("bid")))).alias(
                "leaders"
            ),
            F.min(
                F.when(is_shortlisted, F.col("cutoff")).otherwise(F.col("bid"))
            ).alias("cutoff"),
        )


class WeeklyPrices(StreamJob):
    """Aggregate unit price statistics per scrape week, province and category.

    Each batch merges the records not yet in ``counted`` into the stored aggregates. The aggregates
    store the ID of the batch that last updated them, so replaying a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        categories: DataFrame,
        shops: DataFrame,
    ):
        super().__init__(spark, location)
        self.categories = categories
        self.provinces = shops.select("shop_id", "province")
        record_schema = "week_start date, shop_id bigint, record_id bigint"
        stats_schema = """week_start date, province string, category string, records bigint,
            late_records bigint, min_unit_price double, total double, max_unit_price double,
            batch_id bigint"""
        self.counted = Table(
            spark,
            f"{location}/counted",
            record_schema,
            partition_by="week_start",
            sort_by=["shop_id"],
        )
        self.weeks = KeyedTable(
            spark,
            f"{location}/weeks",
            stats_schema,
            ["week_start", "province", "category"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return baskets.get_eligible_records(stream, self.categories).select(
            "record_id",
            "shop_id",
            "category",
            "unit_price",
            to_week_start("scraped_at").alias("week_start"),
            F.expr("landed_at > scraped_at + INTERVAL 24 HOURS").alias("late"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_records = self.keep(self.counted.missing(self.keep(batch), ["record_id"]))
        with_province = new_records.join(self.provinces, "shop_id", "left").fillna(
            "", ["province"]
        )
        price_cols = dict.fromkeys(
            ["min_unit_price", "total", "max_unit_price"], F.col("unit_price")
        )
        count_cols = {"records": F.lit(1), "late_records": F.expr("if(late, 1, 0)")}
        batch_stats = self.keep(
            self._sum_up(with_province.withColumns(price_cols | count_cols))
        )
        existing_stats = self.weeks.read(among=batch_stats.select(self.weeks.key))
        if existing_stats.filter(F.col("batch_id") == batch_id).isEmpty():
            merged_stats = self._sum_up(
                batch_stats.unionByName(existing_stats.drop("batch_id"))
            )
            self.weeks.upsert(merged_stats.withColumn("batch_id", F.lit(batch_id)))
        self.counted.append(new_records)

    def result(self) -> DataFrame:
        weeks = self.weeks.read().withColumn("total", F.expr("total / records"))
        return weeks.withColumnRenamed("total", "mean_unit_price").drop("batch_id")

    def _sum_up(self, stats: DataFrame) -> DataFrame:
        return stats.groupBy(*self.weeks.key).agg(
            *[F.sum(name).alias(name) for name in ("records", "late_records", "total")],
            F.min("min_unit_price").alias("min_unit_price"),
            F.max("max_unit_price").alias("max_unit_price"),
        )


class PriceAlerts(StreamJob):
    """Alert on prices that changed by at least ``min_change_pct`` since the previous observation.

    ``steps`` stores every observation with its predecessor, plus one sentinel row per listing at
    the maximum timestamp, whose predecessor is the latest observation. The first step after a new
    record therefore identifies that record's predecessor, and month partitions older than the
    batch's oldest record are never read.

    Each batch writes its steps and derives its alerts from the written files. Steps store the ID
    of the batch that wrote them, so a replayed batch can tell which alerts may still be stale.
    """

    def __init__(self, spark: SparkSession, location: str, min_change_pct: int = 20):
        super().__init__(spark, location)
        self.least_pct = min_change_pct
        change_schema = """shop_id bigint, url string, scraped_at timestamp_ntz, previous_at timestamp_ntz,
            previous_cents bigint, cents bigint"""
        step_schema = f"{change_schema}, record_id bigint, batch_id bigint, month date"
        self.steps = KeyedTable(
            spark,
            f"{location}/steps",
            step_schema,
            OBSERVATION_KEY,
            partition_by="month",
        )
        alert_schema = f"{change_schema}, direction string"
        self.alerts = KeyedTable(
            spark, f"{location}/alerts", alert_schema, OBSERVATION_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        price = to_cents("price").alias("cents")
        return filter_priced_records(stream).select(
            *OBSERVATION_KEY, "record_id", price
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        since = F.min("scraped_at").alias("since")
        batch_listings = self.keep(
            batch.groupBy(*LISTING_KEY).agg(since, F.count("*").alias("records"))
        )
        first_month = batch_listings.agg(F.min(to_month_start("since"))).scalar()
        recent_steps = self.steps.read(
            batch_listings.select(LISTING_KEY), where=F.col("month") >= first_month
        )
        affected_steps = skew_join(recent_steps, batch_listings, LISTING_KEY).filter(
            "scraped_at >= since"
        )
        if self.steps.changes.folders():
            affected_steps = self.keep(affected_steps)

        steps = _recompute_steps(batch, affected_steps, batch_listings).withColumn(
            "batch_id", F.lit(batch_id)
        )
        written_steps = self.steps.changes.read_folders([self.steps.upsert(steps)])
        # An attempt that failed here has already overwritten the steps that identify stale alerts.
        rewritten_steps = affected_steps.filter(F.col("batch_id") == batch_id)
        stale_alerts = self._alerts(affected_steps).unionByName(
            rewritten_steps, allowMissingColumns=True
        )
        self.alerts.upsert(self._alerts(written_steps), replacing=stale_alerts)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _alerts(self, steps: DataFrame) -> DataFrame:
        previous_cents = F.col("previous_cents").cast("decimal(19, 0)")
        change = F.col("cents") - previous_cents
        return steps.filter(
            (change != 0) & (F.abs(change) * 100 >= previous_cents * self.least_pct)
        ).withColumn("direction", F.when(change > 0, "up").otherwise("down"))


def _recompute_steps(
    batch: DataFrame, affected_steps: DataFrame, batch_listings: DataFrame
) -> DataFrame:
    """Recompute the steps of each listing in the batch, starting at its earliest new record."""
    anchors = affected_steps.filter("previous_at < since").selectExpr(
        *LISTING_KEY,
        "previous_at AS scraped_at",
        "previous_cents AS cents",
        "true AS is_anchor",
    )
    sentinels = batch_listings.select(
        *LISTING_KEY, timestamp_ntz_literal(datetime.max).alias("scraped_at")
    )
    records = batch.unionByName(affected_steps.select(batch.columns))
    for boundary_rows in (anchors, sentinels):
        records = records.unionByName(boundary_rows, allowMissingColumns=True)
    record_counts = batch_listings.select(*LISTING_KEY, "records").union(
        affected_steps.select(*LISTING_KEY, F.lit(1))
    )
    timelines = build_timelines(record_counts, weight="records")
    observations = get_observations(timelines, records, "cents", "is_anchor")
    return (
        timelines.annotate(observations, before=lag_struct("scraped_at", "cents"))
        .filter("is_anchor IS NULL")
        .selectExpr(
            *batch.columns,
            "before.scraped_at AS previous_at",
            "before.cents AS previous_cents",
        )
        .withColumn("month", to_month_start("scraped_at"))
    )


def _latest_record(*columns: str) -> Column:
    return F.max(F.struct("scraped_at", "record_id", *columns))
