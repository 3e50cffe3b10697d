"""Tests for store creation and batch loads, using synthetic feeds and payloads."""

import json
import os
from datetime import date, datetime

import pytest

from larder.defaults import standard_basket
from larder.operators.rate_loading import DateRange
from larder.plans import loads
from larder.sources.dataset import Dataset
from larder.sources.feeds import Feed
from larder.sources.landed import read_feed_folder, read_payload_folder
from larder.sources.store import PriceStore, create_store
from larder.toolkit import filesystem, scratch
from tests.support.rows import assert_same_rows, make_df
from tests.support.stops import InjectedFailure, stop_at_write

# Target table -> (load function, source table, number of writes per load).
LOADS = {
    "rates": (loads.load_rates, "index_payloads", 2),
    "products": (loads.load_feed_files, "feed_files", 3),
}


def make_salt_item(name, **fields):
    return {"categoria": "Sal", "nome": name, **fields}


def feed_files(spark, *files):
    defaults = {"shop_id": 1, "landed_at": datetime(2025, 2, 1)}
    rows = [
        {"file_id": n, "body": json.dumps(items), **defaults}
        for n, items in enumerate(files)
    ]
    return make_df(spark, "feed_files", rows)


def write_landed_file(path, content, age=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    if not isinstance(content, bytes):
        content = json.dumps(content, ensure_ascii=False).encode()
    path.write_bytes(content)
    os.utime(path, (1_700_000_000 - age,) * 2)


def outcomes(report):
    return [row.outcome for row in report.outcomes.orderBy("file_id").collect()]


def test_create_store_seeds_categories_and_creates_empty_tables(
    spark, sample_folder, tmp_path
):
    store = create_store(spark, tmp_path)
    dataset = Dataset(spark, sample_folder)
    assert_same_rows(store.categories.read(), dataset.table("basket_categories"))
    for table, name in (
        (store.products, "stored_products"),
        (store.rates, "stored_rates"),
    ):
        stored_df = spark.read.parquet(*table.folders())
        assert stored_df.dtypes == dataset.table(name).dtypes
        assert stored_df.isEmpty()


def test_create_store_leaves_existing_store_unchanged(spark, sample_folder, tmp_path):
    rice_df = standard_basket(spark).filter("category_id = 1")
    products_df = Dataset(spark, sample_folder).table("stored_products")
    create_store(spark, tmp_path, rice_df, products_df)
    store = create_store(spark, tmp_path, standard_basket(spark), products_df.limit(1))
    assert_same_rows(store.categories.read(), rice_df)
    assert_same_rows(store.products.read(), products_df)


def test_load_keeps_first_item_per_name_and_defaults_missing_fields(spark, tmp_path):
    loads.load_feed_files(
        feed_files(spark, [make_salt_item("Old", preco=2.29)]), tmp_path
    )
    items = [
        make_salt_item(""),
        make_salt_item("X", categoria="sal", preco=1),
        make_salt_item("X", preco=2),
        make_salt_item("X", categoria="Arroz", marca="Z", preco=3),
        make_salt_item("Old", preco=None),
        make_salt_item("Y"),
        make_salt_item("W", marca=None, preco=1, preco_por_kg=None),
    ]
    report = loads.load_feed_files(feed_files(spark, items), tmp_path)

    assert (report.received, report.inserted, report.skipped, report.failed) == (
        7,
        3,
        4,
        0,
    )
    stored_df = PriceStore(spark, tmp_path).products.read()
    expected = [
        (1, "Old", "", 2.29, 0.0),
        (2, "X", "", 2.0, 0.0),
        (3, "Y", "", 0.0, 0.0),
    ]
    expected += [(4, "W", None, 1.0, None)]
    assert_same_rows(
        stored_df.select("product_id", "name", "brand", "price", "unit_price"), expected
    )


@pytest.mark.parametrize(
    ("first_price", "outcome"), [(None, "rejected"), (1, "loaded")]
)
def test_outcome_cascades_through_dependent_files(
    spark, tmp_path, first_price, outcome
):
    chain = [
        [
            make_salt_item(f"{n}", preco=None if n else first_price),
            make_salt_item(f"{n + 1}"),
        ]
        for n in range(5)
    ]
    report = loads.load_feed_files(
        feed_files(spark, *chain, [make_salt_item("5")]), tmp_path
    )
    assert outcomes(report) == [outcome] * 5 + ["loaded"]
    assert report.inserted == (6 if first_price else 1)


def test_rejected_file_stays_rejected_after_its_product_name_is_loaded(spark, tmp_path):
    files_df = feed_files(
        spark,
        [make_salt_item("A", preco=None), make_salt_item("B")],
        [make_salt_item("A")],
    )
    for inserted in (1, 0):
        report = loads.load_feed_files(files_df, tmp_path)
        assert (outcomes(report), report.inserted) == (["rejected", "loaded"], inserted)


def test_corrected_file_is_loaded_with_same_file_id(spark, tmp_path):
    for price, outcome in ((None, "rejected"), (2, "loaded")):
        report = loads.load_feed_files(
            feed_files(spark, [make_salt_item("A", preco=price)]), tmp_path
        )
        assert outcomes(report) == [outcome]
    assert_same_rows(report.new_rows.select("name", "price"), [("A", 2.0)])


@pytest.mark.parametrize("target", LOADS)
def test_load_cleans_up_scratch_tables(spark, awkward_folder, tmp_path, target):
    load, source, _ = LOADS[target]
    with scratch.scope(spark):
        scratch_dir = scratch.new_temp_path(spark, "probe").rpartition("/")[0]
        report = load(Dataset(spark, awkward_folder).table(source), tmp_path)
        assert filesystem.children(spark, scratch_dir) == []
    assert report.new_rows.count() == report.inserted > 0


@pytest.mark.parametrize("target", LOADS)
def test_every_landed_file_is_loaded_or_reported(spark, tmp_path, target):
    load = LOADS[target][0]
    read = read_feed_folder if target == "products" else read_payload_folder
    names = ["ok.json", "UP.JSON", "_x.json", "feed.txt", "2025-02/n ü.json"]
    for month, name in enumerate(names, 1):
        write_landed_file(
            tmp_path / "in" / name,
            [make_salt_item(name, data=f"01/{month}/2020", valor="1")],
        )
    write_landed_file(tmp_path / "in/zero.json", b"")
    write_landed_file(tmp_path / "in/notes.md", b"# Notes")

    def run_load(path, store_name):
        report = load(read(spark, f"{tmp_path}/{path}", 1), tmp_path / store_name)
        rows = report.outcomes.collect()
        return {
            row.source.partition("/in/")[2]: (row.outcome, row.inserted) for row in rows
        }

    loaded = ("loaded", 1)
    unreadable = ("unreadable", 0)
    assert run_load("in", "all") == dict.fromkeys(names, loaded) | {
        "zero.json": unreadable,
        "notes.md": unreadable,
    }
    assert run_load("in/feed.txt", "one") == {"feed.txt": loaded}
    assert run_load("in/zero.json", "one") == {"zero.json": unreadable}


def test_file_and_scraped_feed_loads_preserve_record_order(spark, tmp_path):
    defaults = {"shop_id": 1, "category": "Sal"}
    rows = [
        defaults
        | {
            "record_id": n,
            "name": f"Sal {n % 5}",
            "price": float(n),
            "url": f"{99 - n}",
        }
        for n in range(40)
    ]
    feed = Feed(spark, tmp_path / "feed", with_record_id=True)
    feed.replace(
        make_df(spark, "feed_records", [defaults | {"name": "Outdated", "price": 1.0}])
    )
    feed.replace(make_df(spark, "feed_records", rows), records_per_line=7)
    file_report = loads.load_feed_files(
        read_feed_folder(spark, tmp_path / "feed"), tmp_path / "a"
    )
    for report in (file_report, loads.load_scraped_feed(feed.read(), tmp_path / "b")):
        inserted_df = report.new_rows.select("product_id", "price", "brand")
        assert_same_rows(inserted_df, [(n + 1, float(n), None) for n in range(5)])


def test_file_is_rejected_when_named_item_has_no_category_field(spark, tmp_path):
    files_df = feed_files(
        spark, [make_salt_item("A"), {"nome": "V"}], [make_salt_item("B"), {"nome": ""}]
    )
    report = loads.load_feed_files(files_df, tmp_path)
    assert (outcomes(report), report.inserted) == (["rejected", "loaded"], 1)


@pytest.mark.parametrize("target", LOADS)
def test_load_is_idempotent_across_failures_and_retries(
    spark, awkward_folder, tmp_path, target
):
    load, source, num_writes = LOADS[target]
    input_df = Dataset(spark, awkward_folder).table(source)
    assert load(input_df, tmp_path / "unbroken").inserted > 0

    create_store(spark, tmp_path / "stopped")
    for write_index in range(num_writes):
        with stop_at_write(write_index), pytest.raises(InjectedFailure):
            load(input_df.repartition(5), tmp_path / "stopped")
    assert load(input_df, tmp_path / "stopped").inserted == 0
    stores = [PriceStore(spark, tmp_path / name) for name in ("stopped", "unbroken")]
    assert_same_rows(*[getattr(store, target).read() for store in stores])


def test_loads_feed_files_partitioned_by_shop(spark, tmp_path, caplog):
    write_landed_file(
        tmp_path / "in/shop_id=7/a.json", [make_salt_item("Sal Moído", preco=2)]
    )
    write_landed_file(
        tmp_path / "in/shop_id=7/b.json", [make_salt_item("Sal Moído", preco=1)], age=60
    )
    write_landed_file(
        tmp_path / "in/shop_id=8/a.json", [make_salt_item("Sal Moído", preco=3)]
    )
    write_landed_file(tmp_path / "in/shop_id=8/cut.json", b'[{"nome": "A"')
    write_landed_file(
        tmp_path / "in/shop_id=8/latin.json",
        b'[{"categoria": "Sal", "nome": "Mo\xeddo"}]',
    )
    report = loads.load_feed_files(
        read_feed_folder(spark, f"{tmp_path}/in"), tmp_path / "store"
    )

    products_df = PriceStore(spark, tmp_path / "store").products.read()
    stored_df = products_df.select("shop_id", "name", "price")
    assert_same_rows(stored_df, [(7, "Sal Moído", 1.0), (8, "Sal Moído", 3.0)])
    failed = report.outcomes.filter("outcome = 'unreadable'").collect()
    assert sorted(os.path.basename(row.source) for row in failed) == [
        "cut.json",
        "latin.json",
    ]
    assert "2 inputs were not loaded" in caplog.text


def test_missing_feed_file_is_reported(spark, tmp_path):
    files_df = read_feed_folder(spark, f"{tmp_path}/absent.json", shop_id=1)
    assert outcomes(loads.load_feed_files(files_df, tmp_path / "store")) == ["missing"]


def test_feed_files_require_shop_id(spark, tmp_path):
    assert read_feed_folder(spark, str(tmp_path)).isEmpty()
    write_landed_file(tmp_path / "feed.json", [])
    with pytest.raises(ValueError, match="shop_id"):
        read_feed_folder(spark, str(tmp_path))


def test_payload_files_are_loaded_atomically_within_date_range(spark, tmp_path):
    def make_entries(*pairs):
        return [{"data": day, "valor": rate} for day, rate in pairs]

    valid_rates = [
        ("01/12/2015", "1"),
        ("01/01/2016", "1,5"),
        ("1/2/2016", "2.0"),
        ("01/02/2016", "9.9"),
    ]
    write_landed_file(tmp_path / "in/good.json", make_entries(*valid_rates))
    write_landed_file(
        tmp_path / "in/bad.json",
        make_entries(("01/03/2016", "1"), ("31/02/2020", "1")),
        age=60,
    )
    payloads_df = read_payload_folder(spark, f"{tmp_path}/in", series_id=433)
    date_range = DateRange(date(2016, 1, 1), date(2016, 12, 31))
    report = loads.load_rates(payloads_df, tmp_path / "store", date_range)

    assert (report.received, report.inserted, report.skipped, report.failed) == (
        3,
        2,
        1,
        1,
    )
    expected = [(1, 433, date(2016, 1, 1), 1.5), (2, 433, date(2016, 2, 1), 2.0)]
    assert_same_rows(PriceStore(spark, tmp_path / "store").rates.read(), expected)
