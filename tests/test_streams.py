"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

import random
from contextlib import suppress
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from larder.sources.dataset import Dataset
from larder.sources.store import create_store
from larder.streaming.loads import upsert_earliest
from larder.streaming.wiring import JOB_NAMES, build_job
from tests.conftest import CLUSTER_LIKE_CONF
from tests.support.expected import expected_rows
from tests.support.rows import assert_same_rows, make_df, settings
from tests.support.stops import stop_at_write

# Event-time column for each streaming source table.
EVENT_TIME_COLUMNS = {
    "feed_records": "scraped_at",
    "index_payloads": "fetched_at",
    "page_fetches": "fetched_at",
    "sitemap_fetches": "fetched_at",
}


def at_random(times, count):
    return random.Random(0).choices(range(count), k=len(times))


def by_time(times, count):
    return [(rank - 1) * count // len(times) for rank in pc.rank(times).to_pylist()]


def deliver_in_batches(source, target, count=3, assign_batches=at_random):
    """Copy the dataset in batches, using ``assign_batches`` to pick each streamed row's batch."""
    target.mkdir()
    for name in ("basket_categories", "url_rules", "shops"):
        pq.write_table(
            pq.read_table(f"{source}/{name}.parquet"), target / f"{name}.parquet"
        )
    tables = {
        name: pq.read_table(f"{source}/{name}.parquet") for name in EVENT_TIME_COLUMNS
    }
    batch_ids = {
        name: assign_batches(tables[name][time_col], count)
        for name, time_col in EVENT_TIME_COLUMNS.items()
    }
    for batch_id in range(count):
        for name, table in tables.items():
            (target / f"{name}.parquet").mkdir(exist_ok=True)
            staging_path = target / f"{name}.parquet/.arriving"
            pq.write_table(
                table.filter([assigned == batch_id for assigned in batch_ids[name]]),
                staging_path,
            )
            staging_path.rename(staging_path.with_name(f"{batch_id}.parquet"))
        yield batch_id


def assert_final_result(result_df, job_name, folder):
    expected = expected_rows(f"stream_{job_name}", folder)
    assert_same_rows(result_df.select(getattr(expected, "column_names", "*")), expected)


@pytest.fixture
def store(spark, awkward_folder, tmp_path):
    table_names = ["basket_categories", "stored_products", "stored_rates"]
    return create_store(
        spark, tmp_path / "store", *Dataset(spark, awkward_folder).tables(*table_names)
    )


@pytest.mark.parametrize("name", JOB_NAMES)
def test_handles_out_of_order_data_and_write_failures(
    spark, awkward_folder, store, tmp_path, name
):
    def restart():
        job, stream = build_job(
            name, Dataset(spark, tmp_path / "in"), tmp_path / "job", store.location
        )
        return job.catch_up(stream)

    with settings(spark, CLUSTER_LIKE_CONF):
        for batch_id in deliver_in_batches(awkward_folder, tmp_path / "in"):
            with stop_at_write(batch_id), suppress(StreamingQueryException):
                restart()
            restart()
        assert_final_result(restart(), name, awkward_folder)


@pytest.mark.parametrize(
    "name", ["price_alerts", "crawl_sessions", "listing_fetch_lag"]
)
def test_state_carries_across_time_ordered_batches(
    spark, awkward_folder, tmp_path, name
):
    list(deliver_in_batches(awkward_folder, tmp_path / "in", 6, by_time))
    job, stream = build_job(
        name, Dataset(spark, tmp_path / "in", files_per_batch=1), tmp_path / "job"
    )
    assert_final_result(job.catch_up(stream), name, awkward_folder)
    assert (tmp_path / "job/checkpoint/commits/5").exists()


def test_product_load_preserves_existing_rows_and_records_rejection_reasons(
    spark, awkward_folder, store, tmp_path
):
    before_df = store.products.read()
    for _ in deliver_in_batches(awkward_folder, tmp_path / "in"):
        dataset = Dataset(spark, tmp_path / "in")
        job, stream = build_job(
            "product_load", dataset, tmp_path / "job", store.location
        )
        inserted_df = job.catch_up(stream)
        store.products.compact()

    assert_final_result(job.result(), "product_load", awkward_folder)
    after_df = store.products.read()
    assert before_df.exceptAll(after_df).isEmpty()
    assert (
        after_df.select("product_id").distinct().count()
        == before_df.count() + inserted_df.count()
    )
    rejection_reasons = {
        row.record_id: row.fault for row in job.set_aside.read().collect()
    }
    assert len(rejection_reasons) == job.set_aside.read().count()
    assert set(rejection_reasons.values()) == {
        "no_name",
        "unknown_category",
        "bad_price",
    }


@pytest.mark.parametrize("name", JOB_NAMES)
def test_late_row_after_long_history_writes_only_affected_keys(
    spark, sample_folder, tmp_path, name
):
    def delay_earliest_row(times, _count):
        return [int(rank == 1) for rank in pc.rank(times).to_pylist()]

    def count_stored_rows():
        files = [
            file
            for subdir in ("job", "store")
            for file in (tmp_path / subdir).rglob("*.parquet")
        ]
        return sum(pq.read_metadata(file).num_rows for file in files)

    table_names = ["basket_categories", "stored_products", "stored_rates"]
    store = create_store(
        spark, tmp_path / "store", *Dataset(spark, sample_folder).tables(*table_names)
    )
    for _ in deliver_in_batches(sample_folder, tmp_path / "in", 2, delay_earliest_row):
        count_before = count_stored_rows()
        job, stream = build_job(
            name, Dataset(spark, tmp_path / "in"), tmp_path / "job", store.location
        )
        result_df = job.catch_up(stream)
    assert count_stored_rows() - count_before <= 60 < count_before / 100
    assert_final_result(result_df, name, sample_folder)


def test_upsert_earliest_corrects_only_superseded_row_and_preserves_id(spark, store):
    table = store.products.widened("landed_at timestamp_ntz, record_id bigint")

    def upsert_record(day, price):
        row = {
            "record_id": day,
            "shop_id": 1,
            "name": "New",
            "landed_at": datetime(2025, 1, day),
        }
        batch_df = make_df(spark, "feed_records", [row | {"price": price}]).selectExpr(
            "*", "1 category_id"
        )
        upsert_earliest(
            table, batch_df, ["shop_id", "name"], ["landed_at", "record_id"]
        )
        return (
            store.products.read()
            .filter("name = 'New'")
            .select("product_id", "price")
            .collect()
        )

    new_id = table.highest_id() + 1
    assert upsert_record(5, 5.0) == [(new_id, 5.0)]
    folders = table.folders()
    assert (
        upsert_record(3, 3.0)
        == upsert_record(3, 3.0)
        == upsert_record(4, 4.0)
        == [(new_id, 3.0)]
    )
    assert upsert_record(1, 1.0) == [(new_id, 1.0)]
    assert table.folders() == folders and table.corrections.changes.read().count() == 2


def test_rate_load_quarantines_invalid_payloads(spark, awkward_folder, store, tmp_path):
    job, stream = build_job(
        "index_load", Dataset(spark, awkward_folder), tmp_path, store.location
    )
    job.catch_up(stream)
    counts = expected_rows("index_load_counts", awkward_folder)
    assert_same_rows(
        job.set_aside.read(), [row[:3] for row in counts if row[2] != "loaded"]
    )


def test_running_job_picks_up_new_files(spark, awkward_folder, tmp_path):
    batches = deliver_in_batches(awkward_folder, tmp_path / "in")
    next(batches)
    job, stream = build_job(
        "latest_prices", Dataset(spark, tmp_path / "in"), tmp_path / "job"
    )
    query = job.start(stream, every="100 milliseconds")
    try:
        for _ in batches:
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(), expected_rows("stream_latest_prices", awkward_folder)
    )
