"""Tests for the command-line interface."""

import json

import pytest

from larder.cli import main
from larder.sources.store import PriceStore
from larder.sources.table import read_published
from larder.streaming.prices import LatestPrices
from tests.support.expected import expected_rows
from tests.support.rows import assert_same_rows


@pytest.fixture
def larder(spark, awkward_folder, tmp_path):
    def run_cli(command):
        main([arg.format(data=awkward_folder, to=tmp_path) for arg in command.split()])

    return run_cli


def test_individual_commands_match_full_pipeline_run(spark, larder, tmp_path, capsys):
    larder("create-store {to}/store")
    larder("load-rates {to}/store --data {data} --first 2020-01-01")
    larder("scrape {to}/feed --data {data} --as-of 2025-03-04")
    larder("load-products {to}/store --feed {to}/feed")
    larder("report {to}/store {to}/reports --data {data} --show-shop 1")
    assert "Arroz" in capsys.readouterr().out

    larder("run {to}/all --data {data} --as-of 2025-03-04 --first 2020-01-01")
    stepwise_store, full_run_store = (
        PriceStore(spark, tmp_path / name) for name in ("store", "all/store")
    )
    assert_same_rows(stepwise_store.products.read(), full_run_store.products.read())
    assert_same_rows(stepwise_store.rates.read(), full_run_store.rates.read())


def test_builds_single_shop_report_from_json_files(spark, larder, tmp_path, capsys):
    rice = {"categoria": "Arroz", "nome": "Arroz 1kg", "preco": 5, "preco_por_kg": 5}
    rates = [
        {"data": "01/01/2023", "valor": "25,004"},
        {"data": "01/01/2024", "valor": "1"},
    ]
    (tmp_path / "feed.json").write_text(json.dumps([rice]))
    (tmp_path / "rates.json").write_text(json.dumps(rates))

    larder(
        "load-rates {to}/store --files {to}/rates.json --series-id 9 --show-series 9"
    )
    assert "25.0|" in capsys.readouterr().out
    larder("load-products {to}/store --files {to}/feed.json --shop-id 4")
    larder("report {to}/store {to}/reports --series-id 9")
    history_df = read_published(spark, tmp_path / "reports/history")
    expected = [(4, 2023, 20.0), (4, 2024, 25.0)]
    assert_same_rows(history_df.select("shop_id", "year", "cheapest_core"), expected)


def test_long_series_are_not_truncated_and_report_accepts_base_year(
    spark, larder, tmp_path, capsys
):
    rice = {"categoria": "Arroz", "nome": "Arroz 1kg", "preco": 8, "preco_por_kg": 8}
    rate_overrides = {2009: "25", 2010: "100"}
    rates = [
        {"data": f"01/01/{year}", "valor": rate_overrides.get(year, "1")}
        for year in range(1990, 2025)
    ]
    (tmp_path / "feed.json").write_text(json.dumps([rice]))
    (tmp_path / "rates.json").write_text(json.dumps(rates))

    larder(
        "load-rates {to}/s --files {to}/rates.json --series-id 9 --show-series 9 --first 1990-01-01"
    )
    stdout = capsys.readouterr().out
    assert all(f"|{year}|" in stdout for year in range(1990, 2025))
    larder("load-products {to}/s --files {to}/feed.json --shop-id 4")
    year_args = "--base-year 2010 --first-year 2008 --convention following_year"
    larder("report {to}/s {to}/reports --series-id 9 " + year_args)
    history_df = read_published(spark, tmp_path / "reports/history").select(
        "year", "cheapest_core"
    )
    assert_same_rows(history_df, [(2008, 16.0), (2009, 20.0), (2010, 40.0)])


def test_query_and_stream_commands_write_results(
    spark, larder, awkward_folder, tmp_path
):
    larder("query index_gaps --data {data} --out {to}/gaps")
    gaps_df = spark.read.parquet(f"{tmp_path}/gaps")
    assert_same_rows(gaps_df, expected_rows("index_gaps", awkward_folder))

    larder("stream latest_prices {to}/latest --data {data}")
    latest_prices_df = LatestPrices(spark, tmp_path / "latest").result()
    assert_same_rows(
        latest_prices_df, expected_rows("stream_latest_prices", awkward_folder)
    )
