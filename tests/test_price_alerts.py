"""Tests for price alert micro-batch reads and failure recovery, using synthetic records."""

from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from larder.sources.table import Table
from larder.streaming.prices import PriceAlerts
from larder.toolkit import scratch
from larder.toolkit.sequences import HOT_GROUP_ROWS_KEY, detect_hot_groups
from tests.support.plans import written_plans
from tests.support.rows import assert_same_rows, make_df, settings
from tests.support.stops import InjectedFailure, stop_at_write

JAN, FEB, MAR, APR = (datetime(2025, month, 1) for month in (1, 2, 3, 4))


def apply(job, batch_id, *records):
    columns = ["record_id", "scraped_at", "price", "url", "shop_id"]
    rows = [
        {"url": "a", "shop_id": 1} | dict(zip(columns, record)) for record in records
    ]
    job.apply(job.prepare(make_df(job.spark, "feed_records", rows)), batch_id)


def alerts(job):
    return job.result().select("scraped_at", "previous_cents", "cents")


def test_batch_materializes_only_its_listings_to_scratch_tables(spark, tmp_path):
    job = PriceAlerts(spark, tmp_path)
    row_counts = []
    original_write = scratch._write_and_read

    def spy_write(*args):
        row_counts.append((stored_df := original_write(*args)).count())
        return stored_df

    with mock.patch.object(scratch, "_write_and_read", spy_write):
        apply(job, 0, (1, JAN, 1.0), (2, FEB, 1.0), (3, MAR, 2.0))
    assert row_counts == [1]
    assert_same_rows(alerts(job), [(MAR, 100, 200)])


def test_step_partitions_for_earlier_months_are_pruned(spark, tmp_path):
    job = PriceAlerts(spark, tmp_path)
    apply(job, 0, (1, JAN, 1.0), (2, FEB, 1.0))
    old_files = list(tmp_path.glob("steps/*/month=2025-0[12]-01/*.parquet"))
    # Corrupt the earlier months' files so that the batch fails if it reads them.
    for file in old_files:
        file.write_bytes(b"unreadable")
    apply(job, 1, (3, MAR, 2.0))
    assert len(old_files) == 2
    assert_same_rows(alerts(job), [(MAR, 100, 200)])


@pytest.mark.parametrize("write", [0, 1])
def test_retried_batch_retracts_invalidated_alert(spark, tmp_path, write):
    job = PriceAlerts(spark, tmp_path)
    apply(job, 0, (1, JAN, 1.0), (2, MAR, 2.0))
    with stop_at_write(write), pytest.raises(InjectedFailure):
        apply(job, 1, (3, FEB, 2.0))
    for _ in range(2):
        apply(job, 1, (3, FEB, 2.0))
        assert_same_rows(alerts(job), [(FEB, 100, 200)])


def test_handles_empty_batches_duplicates_and_missing_url_price_or_shop(
    spark, tmp_path
):
    job = PriceAlerts(spark, tmp_path)
    invalid_rows = [
        (4, FEB, None),
        (5, FEB, float("nan")),
        (6, FEB, 9.0, None),
        (7, MAR, 1.0, ""),
    ]
    null_shop_rows = [(8, JAN, 3.0, "a", None), (9, APR, 1.0, "a", None)]
    apply(job, 0)
    apply(
        job,
        1,
        *[(1, JAN, 1.0), (2, MAR, 5.0), (3, MAR, 2.0)] * 2,
        *invalid_rows,
        *null_shop_rows,
    )
    apply(job, 2, *invalid_rows)
    assert_same_rows(alerts(job), [(MAR, 100, 200), (APR, 300, 100)])


def test_preaggregated_hot_group_is_detected_by_weight(spark):
    counts_df = spark.range(200).select("id", F.expr("if(id = 7, 5000, 1) AS records"))
    with settings(spark, {HOT_GROUP_ROWS_KEY: "1000"}):
        assert detect_hot_groups(counts_df, ["id"]) is None
        hot_df = counts_df.filter(detect_hot_groups(counts_df, ["id"], "records"))
    assert (7, 5000) in hot_df.collect() and hot_df.count() < 20


def test_rebalance_partitions_are_capped_at_bypass_merge_threshold(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint, month int", "month")
    with settings(
        spark, {"spark.sql.shuffle.partitions": "1000"}
    ), written_plans() as plans:
        table.append(spark.range(10).selectExpr("id", "id % 2 AS month"))
    assert ", 200), REBALANCE" in plans[0]
