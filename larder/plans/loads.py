"""Jobs that load inflation rates and products into the store.

Loads are insert-only. Each writes its rows in one atomic append, so a rerun or a restart after an
interruption produces the same table as a single uninterrupted run.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import has_text
from larder.operators import product_loading, rate_loading
from larder.operators.rate_loading import DEFAULT_PERIOD, DateRange
from larder.plans.scraping import export_line_feeds, export_loadable_files
from larder.sources.feeds import RECORDS_PER_JSONL_FILE, RECORDS_PER_PART
from larder.sources.landed import read_feed_folder
from larder.sources.store import PriceStore, create_store
from larder.sources.table import NumberedTable, publish
from larder.toolkit.relational import add_row_numbers
from larder.toolkit.scratch import materialize, scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Load metrics. ``outcomes`` has one row per input; ``failed`` counts inputs not loaded."""

    received: int
    inserted: int
    failed: int
    outcomes: DataFrame
    new_rows: DataFrame

    @property
    def skipped(self) -> int:
        """Number of rows from accepted inputs that were not inserted, for any reason."""
        return self.received - self.inserted


def load_rates(
    payloads: DataFrame, store_location: str, period: DateRange = DEFAULT_PERIOD
) -> LoadReport:
    """Insert new monthly rates within ``period``, using only fully valid payloads."""
    store = create_store(payloads.sparkSession, store_location)
    with scope(store.spark):
        parsed = materialize(rate_loading.parse_payloads(payloads))
        valid_rates = rate_loading.get_valid_rates(parsed, period)
        new_rates = rate_loading.find_new_rates(valid_rates, store.rates.read())
        new_rates = _insert(
            new_rates, store.rates.widened("payload_id bigint"), rate_loading.ARRIVAL
        )
        return _build_load_report(
            store,
            "rates",
            rate_loading.load_counts(parsed, new_rates, period),
            new_rates,
        )


def read_feed_items(files: DataFrame) -> DataFrame:
    """Return named items from readable feed files, logging missing and unreadable file counts."""
    parsed = product_loading.parse_feed_files(files)
    failures = parsed.filter("outcome IN ('missing', 'unreadable')").groupBy("outcome")
    for outcome, count, sample_file_id in failures.agg(
        F.count("*"), F.min("file_id")
    ).collect():
        log.warning(
            "%d feed files are %s, among them file %d", count, outcome, sample_file_id
        )
    return product_loading.get_named_items(parsed)


def load_feed_files(files: DataFrame, store_location: str) -> LoadReport:
    """Insert new products from JSON feed files, loading each file atomically.

    A file rejected for a null price could pass on a rerun once a later file has inserted that
    product name. Rejections are therefore written before any products, and they remain in effect
    until the file's content changes.
    """
    store = create_store(files.sparkSession, store_location)
    existing_products = store.products.read()
    categories = store.categories.read()
    version_key = store.rejected_files.schema.names
    with scope(store.spark):
        parsed = product_loading.parse_feed_files(files)
        file_versions = parsed.filter("item_pos = 0").select(version_key)
        candidates = parsed.join(store.rejected_files.read(), version_key, "left_anti")
        new_products, rejected_files = product_loading.select_items_to_insert(
            candidates, existing_products, categories
        )
        store.rejected_files.append(file_versions.join(rejected_files, "file_id"))
        new_products = _insert(
            new_products,
            store.products.widened("file_id bigint"),
            product_loading.ARRIVAL_ORDER,
        )
        rejected_files = file_versions.join(
            store.rejected_files.read(), version_key
        ).select("file_id")
        outcomes = product_loading.compute_load_counts(
            parsed, new_products, rejected_files
        )
        return _build_load_report(store, "feed_files", outcomes, new_products)


def reload_latest_scrapes(
    records: DataFrame,
    feed_location: str,
    store_location: str,
    records_per_file: int = RECORDS_PER_PART,
) -> LoadReport:
    """Export each shop's latest scrape as JSON array files and load them into the store.

    Within a shop, new product ids are assigned in ``record_id`` order. A rerun inserts nothing.
    """
    export_loadable_files(records, feed_location, records_per_file)
    return load_feed_files(
        read_feed_folder(records.sparkSession, feed_location), store_location
    )


def replay_scrapes(
    records: DataFrame,
    feed_location: str,
    store_location: str,
    records_per_file: int = RECORDS_PER_JSONL_FILE,
) -> LoadReport:
    """Export all scrapes as JSON Lines files and load them into the store.

    This rebuilds a store from its history, keeping the first record per name by ``record_id``.
    """
    export_line_feeds(records, feed_location, records_per_file)
    return load_feed_files(
        read_feed_folder(records.sparkSession, feed_location), store_location
    )


def load_scraped_feed(feed: DataFrame, store_location: str) -> LoadReport:
    """Insert new products from a persisted feed. The feed is scanned twice.

    Deduplicates by name, keeping the first record by ``record_id`` (if present) and then URL.
    """
    store = create_store(feed.sparkSession, store_location)
    order_by = [column for column in ("record_id", "url") if column in feed.columns]
    with scope(store.spark):
        valid_records = feed.filter(has_text("name") & F.col("price").isNotNull())
        offers = product_loading.resolve_categories(
            valid_records, store.categories.read()
        )
        new_products = product_loading.find_new_products(
            offers, store.products.read(), order_by
        )
        new_products = _insert(
            new_products, store.products, ["shop_id", *order_by, "name"]
        )
    shop_counts = (
        feed.selectExpr("shop_id", "1 AS received", "0 AS inserted")
        .unionByName(
            new_products.selectExpr("shop_id", "0 AS received", "1 AS inserted")
        )
        .groupBy("shop_id", F.lit("loaded").alias("outcome"))
        .agg(F.sum("received").alias("received"), F.sum("inserted").alias("inserted"))
        .withColumn("skipped", F.expr("received - inserted"))
    )
    return _build_load_report(store, "scraped_feed", shop_counts, new_products)


def _insert(df: DataFrame, table: NumberedTable, order_by: list[str]) -> DataFrame:
    """Append the rows with new ids assigned in ``order_by`` order, and read them back."""
    with_ids = add_row_numbers(df, order_by, table.id_column, after=table.highest_id())
    return table.read_folders([table.append(with_ids)])


def _build_load_report(
    store: PriceStore, load_name: str, outcomes: DataFrame, new_rows: DataFrame
) -> LoadReport:
    location = f"{store.location}/last_load/{load_name}"
    outcomes = publish(outcomes, location)
    totals = outcomes.selectExpr(
        "sum(received)", "sum(inserted)", "count_if(outcome != 'loaded')"
    )
    report = LoadReport(*(total or 0 for total in totals.first()), outcomes, new_rows)
    counts = (report.received, report.inserted, report.skipped)
    log.info("%s: %d received, %d inserted, %d skipped", load_name, *counts)
    if report.failed:
        log.warning(
            "%s: %d inputs were not loaded; see %s", load_name, report.failed, location
        )
    return report
