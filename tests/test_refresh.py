"""Tests for incremental refresh of published reports, using synthetic shops, feeds and rates."""

import json
from datetime import date, datetime
from unittest import mock

import pytest

from larder.cli import main
from larder.plans import reports
from larder.plans.refresh import refresh_reports
from larder.sources.dataset import Dataset
from larder.sources.store import create_store
from larder.sources.table import read_published
from tests.support.expected import expected_rows
from tests.support.rows import assert_same_rows, write_dataset
from tests.support.stops import InjectedFailure
from tests.test_loads import write_landed_file


def publish(dataset, folder, **options):
    inputs = dataset.tables("basket_categories", "stored_products", "stored_rates")
    store = create_store(dataset.spark, folder / "store", *inputs)
    reports.publish_reports(
        dataset.table("shops"), store.location, folder / "reports", **options
    )
    return store


def run_refresh(dataset, folder):
    inputs = dataset.tables("feed_files", "index_payloads", "shops")
    return refresh_reports(*inputs, folder / "store", folder / "reports")


def fail_before_publish(report_name):
    original_publish = reports.publish

    def publish_or_fail(df, location):
        if location.endswith(f"/{report_name}"):
            raise InjectedFailure(location)
        return original_publish(df, location)

    return mock.patch.object(reports, "publish", publish_or_fail)


def test_refresh_recomputes_only_affected_shops_with_published_options(spark, tmp_path):
    rice = {
        "category_id": 1,
        "category": "Arroz",
        "required_qty": 2.0,
        "is_extra": False,
    }
    product = {"category_id": 1, "name": "Arroz", "price": 5.0, "unit_price": 5.0}
    series_years = [(1, 2023), (2, 2019), (3, 2023)]
    rate_payload = '[{"data": "01/01/2024", "valor": "25"}]'
    tables = {
        "basket_categories": [rice],
        "shops": [{"shop_id": n, "series_id": min(n, 3)} for n in (1, 2, 3, 4)],
        "stored_products": [
            product | {"product_id": n, "shop_id": n} for n in (1, 2, 3, 4)
        ],
        "stored_rates": [
            {
                "rate_id": n,
                "series_id": n,
                "ref_date": date(year, 1, 1),
                "rate_pct": 100.0,
            }
            for n, year in series_years
        ],
        "index_payloads": [
            dict(
                payload_id=n,
                series_id=n,
                status=200,
                fetched_at=datetime(2025, 3, 1),
                body=body,
            )
            for n, body in [(1, rate_payload), (2, rate_payload), (3, "[")]
        ],
    }
    publish(
        Dataset(spark, write_dataset(tmp_path / "data", tables)),
        tmp_path,
        first_year=2020,
    )
    cheaper_item = {
        "categoria": "Arroz",
        "nome": "Arroz Novo",
        "preco": 4,
        "preco_por_kg": 4,
    }
    write_landed_file(
        tmp_path / "feeds/shop_id=3/feed.jsonl", json.dumps(cheaper_item).encode()
    )

    recomputed_shop_ids = set()
    original_report_lines = reports.baskets.report_lines

    def spy_report_lines(products, categories):
        recomputed_shop_ids.update(row.shop_id for row in products.collect())
        return original_report_lines(products, categories)

    with mock.patch.object(reports.baskets, "report_lines", spy_report_lines):
        command = "refresh {0}/store {0}/reports --data {0}/data --feeds {0}/feeds"
        main(command.format(tmp_path).split())
    assert recomputed_shop_ids == {1, 2, 3}
    assert_same_rows(
        read_published(spark, tmp_path / "reports/changes"),
        [
            (1, 2023, "restated", 100.0, 5.0, 5.0, 5.0, 5.0, 10.0, 10.0, 0, 1),
            (1, 2024, "added", 25.0, 10.0, 10.0, 10.0, 10.0, None, None, 0, 1),
            (2, 2019, "removed", None, None, None, None, None, 10.0, 10.0, 0, 1),
            (2, 2024, "added", 25.0, 10.0, 10.0, 10.0, 10.0, None, None, 0, 1),
            (3, 2023, "restated", 100.0, 8.0, 8.0, 10.0, 10.0, 10.0, 10.0, 1, 0),
        ],
    )
    assert (
        read_published(spark, tmp_path / "reports/history")
        .filter("shop_id = 4")
        .count()
        == 1
    )


def test_resumed_and_repeated_refreshes_match_full_rebuild(
    spark, awkward_folder, tmp_path
):
    dataset = Dataset(spark, awkward_folder)
    store = publish(dataset, tmp_path)
    for name in ("dearest_full", "history"):
        with fail_before_publish(name), pytest.raises(InjectedFailure):
            run_refresh(dataset, tmp_path)
    resumed = run_refresh(dataset, tmp_path)
    repeated = run_refresh(dataset, tmp_path)

    assert resumed.renewal.renewed_shops > 0 == repeated.renewal.renewed_shops
    assert resumed.products.failed and resumed.rates.failed
    assert (repeated.products.inserted, repeated.rates.inserted) == (0, 0)
    rebuilt = reports.publish_reports(
        dataset.table("shops"), store.location, tmp_path / "afresh"
    )
    for run in (resumed, repeated):
        expected = expected_rows("refresh_basket_reports", awkward_folder)
        assert_same_rows(run.renewal.changes, expected, tolerance=0)
        for name, report_df in vars(rebuilt).items():
            assert_same_rows(getattr(run.renewal.reports, name), report_df, tolerance=0)


def test_refresh_fails_before_loading_if_reports_are_unpublished(
    spark, awkward_folder, tmp_path
):
    store = create_store(spark, tmp_path / "store")
    with pytest.raises(FileNotFoundError, match="publish them first"):
        run_refresh(Dataset(spark, awkward_folder), tmp_path)
    assert store.products.read().isEmpty()
