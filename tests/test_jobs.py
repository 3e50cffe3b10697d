"""Tests for batch job output, idempotency and failure recovery."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from larder.plans import reports, scraping, upkeep
from larder.plans.end_to_end import run_pipeline
from larder.queries.crawl import AS_OF
from larder.queries.store import run_end_to_end
from larder.sources.dataset import Dataset
from larder.sources.store import PriceStore
from tests.support import plain_crawl, plain_loads
from tests.support.expected import expected_rows
from tests.support.rows import assert_same_rows, read_dataset, write_dataset
from tests.support.stops import InjectedFailure, stop_at_write


@pytest.fixture
def data(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


def read_feed_lines(feed):
    files = Path(feed.table.folders()[0]).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_feed_has_expected_keys_and_is_overwritten_on_rerun(data, tmp_path, caplog):
    feed = scraping.scrape_dataset(data, AS_OF, tmp_path)
    keys = {
        tuple(record) for line in read_feed_lines(feed) for record in line["records"]
    }
    assert keys == {tuple(plain_loads.FEED_DEFAULTS)}
    assert "JSON that cannot be read" in caplog.text
    assert (
        scraping.scrape_dataset(data, AS_OF + timedelta(days=9), tmp_path)
        .read()
        .isEmpty()
    )


def test_export_preserves_all_keys_and_record_order(data, tmp_path):
    lines = read_feed_lines(
        scraping.export_latest_scrapes(data.table("feed_records"), tmp_path)
    )
    records = [record for line in lines for record in line["records"]]
    assert {tuple(record) for record in records} == {
        ("record_id", *plain_loads.FEED_DEFAULTS)
    }
    assert any(record["marca"] is None for record in records)
    for line in lines:
        assert line["records"] == sorted(
            line["records"], key=lambda record: record["record_id"]
        )


def test_publish_reports_raises_on_missing_store(data, tmp_path):
    with pytest.raises(FileNotFoundError):
        reports.publish_reports(data.table("shops"), tmp_path / "absent", tmp_path)


def test_end_to_end_matches_reference_implementation(spark, folder, tmp_path):
    tables = read_dataset(folder)
    category_ids = {
        item.category: item.category_id for item in tables.basket_categories
    }
    products = {}
    feed = sorted(plain_crawl.scrape_product_feed(tables))
    for shop_id, _, category, name, _, price, _, unit_price in feed:
        if category in category_ids:
            product = {
                "shop_id": shop_id,
                "category_id": category_ids[category],
                "price": price,
            }
            products.setdefault((shop_id, name), {**product, "unit_price": unit_price})
    rates = [
        {"series_id": series_id, "ref_date": ref_date, "rate_pct": rate}
        for (series_id, ref_date), (rate, _) in plain_loads.load_rates(
            tables, stored=[]
        )[0].items()
    ]
    store = {
        "basket_categories": list(map(vars, tables.basket_categories)),
        "shops": list(map(vars, tables.shops)),
        "stored_products": list(products.values()),
        "stored_rates": rates,
    }
    expected = expected_rows("report_basket_history", write_dataset(tmp_path, store))
    assert expected.num_rows > 0
    assert_same_rows(run_end_to_end(spark, folder), expected, tolerance=0)


def test_end_to_end_recovers_from_failure_in_every_stage(spark, data, tmp_path):
    baseline = run_pipeline(data, tmp_path / "unbroken", AS_OF)
    assert baseline.rates.inserted > 0 and baseline.products.inserted > 0

    for write_index in (1, 2, 2, 4, 5, 8):
        with stop_at_write(write_index), pytest.raises(InjectedFailure):
            run_pipeline(data, tmp_path / "stopped", AS_OF)
    resumed = run_pipeline(data, tmp_path / "stopped", AS_OF)

    assert (resumed.rates.inserted, resumed.products.inserted) == (0, 0)
    stores = [
        PriceStore(spark, tmp_path / name / "store") for name in ("stopped", "unbroken")
    ]
    for table in ("categories", "products", "rates"):
        assert_same_rows(*[getattr(store, table).read() for store in stores])
    for name, report_df in vars(resumed.reports).items():
        assert_same_rows(report_df, getattr(baseline.reports, name))


def test_upsert_prices_is_idempotent(data, tmp_path):
    inputs = data.tables("stored_products", "feed_records", "basket_categories")
    first = upkeep.upsert_prices(*inputs, tmp_path)
    with stop_at_write(0), pytest.raises(InjectedFailure):
        upkeep.upsert_prices(*inputs, tmp_path)
    second = upkeep.upsert_prices(*inputs, tmp_path)
    assert_same_rows(second.drop("action"), first.drop("action"))
    assert {row.action for row in second.collect()} == {"unchanged"}


def test_overlapping_and_retried_batches_archive_records_exactly_once(
    spark, data, tmp_path
):
    records, categories = data.tables("feed_records", "basket_categories")
    archive = upkeep.RecordArchive(spark, tmp_path)
    archive.deliver(records.filter("record_id % 3 = 0"), categories)
    with stop_at_write(1), pytest.raises(InjectedFailure):
        archive.deliver(records, categories)
    archive.deliver(records, categories)

    tables = (archive.archive, archive.quarantine)
    output_dfs = [table.read().select(records.columns) for table in tables]
    assert_same_rows(output_dfs[0].union(output_dfs[1]), records.distinct())
    assert all("/scrape_month=" in file for file in output_dfs[0].inputFiles())
