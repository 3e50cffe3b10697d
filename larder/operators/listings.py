"""Price history for individual listings. A listing is identified by shop and URL."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import to_cents, is_positive
from larder.functions.packs import parse_label_size, parse_label_unit
from larder.functions.text import has_text
from larder.functions.times import seconds_between, time_bucket
from larder.toolkit.relational import with_column_evaluated_once, last_per_key
from larder.toolkit.sequences import (
    OrderedGroups,
    lead_struct,
    aggregate_following,
    lag_struct,
)

LISTING_KEY = ["shop_id", "url"]
OBSERVATION_KEY = [*LISTING_KEY, "scraped_at"]


def filter_priced_records(records: DataFrame) -> DataFrame:
    """Return the records that have a URL and a valid, positive pack price."""
    return records.filter(has_text("url") & is_positive("price"))


def build_timelines(records: DataFrame, weight: str | None = None) -> OrderedGroups:
    """Group records by listing, ordered by scrape time.

    For input that is pre-aggregated by listing, ``weight`` names the record count column.
    """
    return OrderedGroups(
        records, LISTING_KEY, ["scraped_at"], time_bucket("scraped_at", 3600), weight
    )


def get_observations(
    timelines: OrderedGroups, records: DataFrame, *cols: Column | str
) -> DataFrame:
    """Select ``cols`` and deduplicate to one observation per listing and scrape time.

    Corrections reuse the original scrape time, so the record with the highest ID is kept.
    """
    projected = timelines.gather(records.select(*OBSERVATION_KEY, "record_id", *cols))
    return last_per_key(projected, OBSERVATION_KEY, ["record_id"])


def build_price_intervals(records: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 price intervals. The current one has a null ``valid_to``."""
    priced_records = filter_priced_records(records)
    timelines = build_timelines(priced_records)
    observations = get_observations(timelines, priced_records, "price")
    interval_starts = (
        timelines.annotate(
            observations,
            before=lag_struct("price"),
            after=aggregate_following(F.sum, F.lit(1)),
        )
        .filter("before.price IS DISTINCT FROM price")
        .selectExpr(*OBSERVATION_KEY, "price", "coalesce(after, 0) + 1 AS remaining")
    )
    return timelines.annotate(
        interval_starts, next=lead_struct("scraped_at", "remaining")
    ).selectExpr(
        *LISTING_KEY,
        "scraped_at AS valid_from",
        "next.scraped_at AS valid_to",
        "price",
        "remaining - coalesce(next.remaining, 0) AS observations",
    )


def promotion_dips(
    records: DataFrame,
    min_discount_pct: int = 10,
    max_duration: timedelta = timedelta(days=60),
) -> DataFrame:
    """Find short intervals priced at least ``min_discount_pct`` below both adjacent intervals."""
    priced_records = filter_priced_records(records)
    timelines = build_timelines(priced_records)
    observations = get_observations(
        timelines, priced_records, to_cents("price").alias("cents")
    )
    price_changes = (
        timelines.annotate(observations, before=lag_struct("cents"))
        .filter("before.cents != cents")
        .selectExpr(*OBSERVATION_KEY, "before.cents AS before_cents", "cents")
    )
    intervals = timelines.annotate(
        price_changes, next=lead_struct("scraped_at", "cents")
    ).selectExpr(
        *LISTING_KEY,
        "scraped_at AS started_at",
        "next.scraped_at AS ended_at",
        "before_cents",
        "cents AS dip_cents",
        "next.cents AS after_cents",
    )
    baseline_cents = F.least("before_cents", "after_cents").cast("decimal(19, 0)")
    is_discounted = F.col("dip_cents").cast(
        "decimal(19, 0)"
    ) * 100 <= baseline_cents * (100 - min_discount_pct)
    within_max_duration = seconds_between("started_at", "ended_at") <= int(
        max_duration.total_seconds()
    )
    return intervals.filter(is_discounted & within_max_duration)


def shrinkflation_events(records: DataFrame) -> DataFrame:
    """Find observations with a smaller pack and a higher unit price than the previous one."""
    priced_records = records.filter(
        has_text("url", "pack_label") & is_positive("unit_price")
    )
    timelines = build_timelines(priced_records)
    with_size = with_column_evaluated_once(
        priced_records, "size", parse_label_size("pack_label")
    ).filter("size IS NOT NULL")
    unit = parse_label_unit("pack_label").alias("unit")
    observations = get_observations(timelines, with_size, "size", unit, "unit_price")
    return (
        timelines.annotate(observations, old=lag_struct("size", "unit", "unit_price"))
        .filter("unit = old.unit AND size < old.size AND unit_price > old.unit_price")
        .selectExpr(
            *OBSERVATION_KEY,
            "old.size AS old_size",
            "size AS new_size",
            "old.unit_price AS old_unit_price",
            "unit_price AS new_unit_price",
        )
    )
