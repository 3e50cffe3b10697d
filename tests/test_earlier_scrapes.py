"""Tests for jobs that reprocess historical scrapes: feed reloads and yearly report backfills."""

import json
import math
from datetime import date, datetime

import pytest

from larder.cli import main
from larder.defaults import standard_basket
from larder.plans.loads import reload_latest_scrapes
from larder.plans.reports import backfill_histories
from larder.plans.scraping import export_loadable_files
from larder.sources.landed import read_feed_folder
from larder.sources.store import PriceStore, create_store
from larder.sources.table import read_published
from tests.support.plain_loads import FEED_DEFAULTS
from tests.support.rows import assert_same_rows, make_df, write_dataset
from tests.support.stops import InjectedFailure, stop_at_write

SHOPS = [{"shop_id": 1, "series_id": 9}, {"shop_id": 2, "series_id": None}]


def make_scraped_records(rows):
    """Build duplicated records in reverse ID order, defaulting to rice (5 kg per basket)."""
    defaults = {
        "shop_id": 1,
        "scraped_at": datetime(2024, 7, 2),
        "category": "Arroz",
        "name": "A",
    }
    defaults |= {"price": 4.0, "unit_price": 4.0}
    return [
        {"record_id": record_id, **defaults, **row}
        for record_id, row in enumerate(rows)
    ][::-1] * 2


def records(spark, rows):
    return make_df(spark, "feed_records", make_scraped_records(rows))


def make_yearly_rates(changes):
    return [
        {
            "rate_id": year,
            "series_id": 9,
            "ref_date": date(year, 1, 1),
            "rate_pct": float(rate_pct),
        }
        for year, rate_pct in changes.items()
    ]


def run_backfill(spark, location, rows, changes, **choices):
    tables = make_df(spark, "shops", SHOPS), make_df(
        spark, "stored_rates", make_yearly_rates(changes)
    )
    inputs = records(spark, rows), standard_basket(spark), *tables
    return backfill_histories(*inputs, location, **choices)


def test_multi_file_reload_preserves_record_order_and_is_idempotent(spark, tmp_path):
    names = ["z", ' "Pão" \\ ', "held", "z", "m", "b", "a"]
    rows = [
        *(
            {"name": name, "price": n + 1.0, "unit_price": math.inf}
            for n, name in enumerate(names)
        ),
        {"name": "misspelt", "category": "arroz"},
        {"name": ""},
        {"name": "free", "price": 0.0},
        {"name": "old", "scraped_at": datetime(2024, 7, 1)},
        {"shop_id": 2, "scraped_at": datetime(2024, 7, 1)},
        {"shop_id": 2, "price": math.nan},
    ]
    existing_df = make_df(
        spark, "stored_products", [{"product_id": 50, "shop_id": 1, "name": "held"}]
    )
    store = create_store(spark, tmp_path / "store", products=existing_df)
    reload_args = records(spark, rows), tmp_path / "the feed", store.location
    report = reload_latest_scrapes(*reload_args, records_per_file=3)

    files = sorted(tmp_path.glob("the feed/export-*/shop_id=*/*"))
    items = [item for file in files for item in json.loads(file.read_text("utf-8"))]
    assert [item["nome"] for item in items] == [*names, "misspelt"]
    assert {tuple(item) for item in items} == {tuple(FEED_DEFAULTS)}
    outcomes = (
        report.outcomes.sort("source")
        .select("outcome", "inserted", "skipped")
        .collect()
    )
    assert outcomes == [("loaded", 2, 0), ("loaded", 1, 2), ("loaded", 2, 1)]

    assert reload_latest_scrapes(*reload_args).inserted == 0
    stored_df = store.products.read().select(
        "product_id", "name", "price", "brand", "unit_price"
    )
    new_rows = [
        (51, "z", 1.0),
        (52, names[1], 2.0),
        (53, "m", 5.0),
        (54, "b", 6.0),
        (55, "a", 7.0),
    ]
    assert_same_rows(
        stored_df, [(*row, None, None) for row in [(50, "held", None), *new_rows]]
    )


def test_only_committed_export_replaces_previous_files(spark, tmp_path):
    def read_shop_ids():
        return [row.shop_id for row in read_feed_folder(spark, tmp_path).collect()]

    export_loadable_files(records(spark, [{"shop_id": 1}]), tmp_path)
    with stop_at_write(0), pytest.raises(InjectedFailure):
        export_loadable_files(records(spark, [{"shop_id": 2}]), tmp_path)
    assert read_shop_ids() == [1]
    export_loadable_files(records(spark, [{"shop_id": -3}]), tmp_path)
    assert read_shop_ids() == [-3]


def test_backfill_deflates_from_latest_scrape_of_each_year(spark, tmp_path, caplog):
    rows = [
        {"scraped_at": datetime(2022, 3, 1), "unit_price": 1.0},
        {"scraped_at": datetime(2022, 12, 31, 23, 59, 59), "unit_price": 20.0},
        {"scraped_at": datetime(2024, 1, 1), "unit_price": 200.0},
        {"scraped_at": datetime(2024, 2, 1), "category": "Sal"},
        {"shop_id": 2},
    ]
    rates_by_year = {2018: 1, 2019: -100, 2021: 25, 2022: 100, 2025: 900}
    result = run_backfill(
        spark, tmp_path, rows, rates_by_year, first_year=2019, base_years=[2022, 2024]
    )

    # Base year, year, and the amounts under the 'own_year' and 'following_year' conventions.
    expected = [
        (2022, 2022, 100.0, 100.0),
        (2022, 2021, 80.0, 50.0),
        (2022, 2019, None, 40.0),
        (2024, 2024, 1000.0, 1000.0),
        (2024, 2022, 500.0, 1000.0),
        (2024, 2021, 400.0, 500.0),
        (2024, 2019, None, 400.0),
    ]
    grouped_by_year = result.history.groupBy("base_year", "year")
    amounts_df = grouped_by_year.pivot(
        "convention", ["own_year", "following_year"]
    ).sum("cheapest_core")
    assert_same_rows(amounts_df, expected)
    omitted_df = read_published(spark, tmp_path / "2024/omitted_shops")
    assert_same_rows(omitted_df, [(2, 2024, "no_rates")])
    assert "1 shops have no rates" in caplog.text


def test_backfill_overwrites_only_requested_reports(spark, tmp_path):
    def make_rows(price):
        return [
            {"scraped_at": datetime(year, 1, 1), "unit_price": price}
            for year in (2023, 2024)
        ]

    run_backfill(spark, tmp_path, make_rows(1.0), {2025: 1})
    options = {"base_years": [2024], "conventions": ["own_year"]}
    rerun_result = run_backfill(spark, tmp_path, make_rows(1 / 3), {2025: 1}, **options)

    assert_same_rows(rerun_result.history.select("dearest_full"), [(5 / 3,)])
    expected = {"2023/own_year": 5.0, "2024/following_year": 5.0, "2024/own_year": 1.67}
    for name, amount in expected.items():
        assert_same_rows(
            read_published(spark, tmp_path / name).select("dearest_full"), [(amount,)]
        )
    with pytest.raises(ValueError):
        run_backfill(
            spark, tmp_path, make_rows(1.0), {2025: 1}, conventions=["last_year"]
        )


def test_reload_and_backfill_run_from_cli(spark, tmp_path):
    rice = {
        "category_id": 1,
        "category": "Arroz",
        "required_qty": 5.0,
        "is_extra": False,
    }
    tables = {
        "feed_records": make_scraped_records([{}]),
        "basket_categories": [rice],
        "shops": SHOPS,
    }
    data_dir = write_dataset(
        tmp_path / "data",
        tables | {"stored_rates": make_yearly_rates({2022: 1, 2023: 25})},
    )

    main(["reload", f"{tmp_path}/store", f"{tmp_path}/files", "--data", data_dir])
    assert_same_rows(
        PriceStore(spark, tmp_path / "store").products.read().select("name"), [("A",)]
    )

    backfill_args = "--base-years 2024 --first-year 2023 --conventions own_year".split()
    main(["backfill", f"{tmp_path}/histories", "--data", data_dir, *backfill_args])
    report_df = read_published(spark, tmp_path / "histories/2024/own_year")
    assert report_df.select("year", "cheapest_core").collect() == [
        (2023, 16.0),
        (2024, 20.0),
    ]
