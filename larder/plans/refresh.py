"""Job that loads pending inputs into a store and incrementally updates its published reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.operators.rate_loading import DEFAULT_PERIOD, DateRange
from larder.plans.loads import LoadReport, load_feed_files, load_rates
from larder.plans.reports import (
    ReportUpdateResult,
    open_store,
    read_report_snapshot,
    update_reports,
)
from larder.session import run_concurrently
from larder.sources.store import create_store


@dataclass(frozen=True)
class RefreshResult:
    """Results of the product load, the rate load and the report update."""

    products: LoadReport
    rates: LoadReport
    renewal: ReportUpdateResult


def refresh_reports(
    feed_files: DataFrame,
    payloads: DataFrame,
    shops: DataFrame,
    store_location: str,
    report_location: str,
    period: DateRange = DEFAULT_PERIOD,
) -> RefreshResult:
    """Load the feed files and payloads, then update the reports of the affected shops.

    Invalid inputs are reported and not loaded. An interrupted run can be resumed by rerunning it:
    the loads are idempotent, and the reports track their own high-water marks.
    """
    spark = shops.sparkSession
    # Fail fast on an invalid location, before anything is loaded.
    open_store(spark, store_location)
    read_report_snapshot(spark, report_location)
    # Create any missing tables up front so that the concurrent loads do not race to create them.
    store = create_store(spark, store_location)
    product_load, rate_load = run_concurrently(
        spark,
        lambda: load_feed_files(feed_files, store.location),
        lambda: load_rates(payloads, store.location, period),
    )
    return RefreshResult(
        product_load, rate_load, update_reports(shops, store.location, report_location)
    )
