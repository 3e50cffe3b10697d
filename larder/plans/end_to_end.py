"""End-to-end pipeline from raw responses to the five reports."""

from dataclasses import dataclass
from datetime import datetime

from larder.operators.rate_loading import DEFAULT_PERIOD, DateRange
from larder.plans.loads import LoadReport, load_rates, load_scraped_feed
from larder.plans.reports import Reports, publish_reports
from larder.plans.scraping import scrape_dataset
from larder.sources.dataset import Dataset
from larder.sources.store import create_store


@dataclass(frozen=True)
class RunSummary:
    """Results of the rate and product loads, and the published reports."""

    rates: LoadReport
    products: LoadReport
    reports: Reports


def run_pipeline(
    dataset: Dataset, location: str, as_of: datetime, period: DateRange = DEFAULT_PERIOD
) -> RunSummary:
    """Create the store, load rates, scrape, load products and publish reports under ``location``.

    Every stage is idempotent and commits atomically, so an interrupted run can be resumed by
    rerunning it.
    """
    store = create_store(
        dataset.spark, f"{location}/store", dataset.table("basket_categories")
    )
    rate_load = load_rates(dataset.documents("index_payloads"), store.location, period)
    feed = scrape_dataset(dataset, as_of, f"{location}/feed")
    product_load = load_scraped_feed(feed.read(), store.location)
    reports = publish_reports(
        dataset.table("shops"), store.location, f"{location}/reports"
    )
    return RunSummary(rate_load, product_load, reports)
