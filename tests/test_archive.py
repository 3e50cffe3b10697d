"""Tests for ingestion and compaction of month-partitioned tables, using synthetic records."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from larder.defaults import standard_basket
from larder.plans.upkeep import RecordArchive
from larder.sources import table as table_module
from larder.sources.table import Table
from larder.toolkit import filesystem
from tests.support.plans import (
    with_read_counter,
    count_shuffles_with_column,
    written_plans,
)
from tests.support.rows import assert_same_rows, make_df, settings
from tests.support.stops import InjectedFailure


def records(spark, ids):
    defaults = {
        "shop_id": 1,
        "category": "Sal",
        "name": "A",
        "url": "https://shop.example/a",
    }
    rows = [
        {
            "record_id": n,
            "scraped_at": datetime(2024, 1 + n % 3, 1),
            "price": n % 5.0,
            **defaults,
        }
        for n in ids
    ]
    return make_df(spark, "feed_records", rows)


def files_per_partition(table):
    return Counter(Path(file).parent.name for file in table.read().inputFiles())


def test_ingestion_shuffles_once_and_compaction_does_not_shuffle(spark, tmp_path):
    archive = RecordArchive(spark, tmp_path)
    for ids in (range(40), range(20, 60)):
        with written_plans() as plans:
            archive.deliver(
                records(spark, [*ids, *ids]), standard_basket(spark).hint("broadcast")
            )
        assert [count_shuffles_with_column("url", [plan]) for plan in plans] == [1, 1]

    with written_plans() as plans:
        assert len(archive.compact(grace=timedelta(0))) == 4
    assert plans and not any(") Exchange" in plan or ") Sort" in plan for plan in plans)
    assert_same_rows(
        archive.read().drop("scrape_month", "verdict"), records(spark, range(60))
    )
    for table in (archive.archive, archive.quarantine):
        assert len(table.commits()) == 1 and list(
            files_per_partition(table).values()
        ) == [1, 1, 1]


def test_batch_is_scanned_once_for_counts_and_once_per_table(spark, tmp_path):
    archive = RecordArchive(spark, tmp_path)
    for ids in (range(40), range(20, 60)):
        batch_df, read_counter = with_read_counter(records(spark, ids))
        with mock.patch.object(table_module, "_ROWS_PER_TASK", 5):
            archive.deliver(batch_df, standard_basket(spark))
        assert read_counter.value == 3 * len(ids)
    assert_same_rows(
        archive.read().drop("scrape_month", "verdict"), records(spark, range(60))
    )


def test_small_batch_does_not_shuffle_keys_of_large_partition(spark, tmp_path):
    archive = RecordArchive(spark, tmp_path)
    archive.deliver(records(spark, range(600)), standard_basket(spark))
    with written_plans() as plans:
        archive.deliver(records(spark, [0, 1, 600, 601]), standard_basket(spark))
    assert ["LeftSemi" in plan for plan in plans] == [True, True]
    assert_same_rows(
        archive.read().drop("scrape_month", "verdict"), records(spark, range(602))
    )


def test_ingestion_handles_empty_batches_and_null_ids_or_months(spark, tmp_path):
    defaults = {"category": "Sal", "name": "A", "price": 1.0}
    without_date = defaults | {"record_id": 1}
    without_id = defaults | {"scraped_at": datetime(2024, 1, 5)}
    archive = RecordArchive(spark, tmp_path)
    for rows in ([], [without_date, without_id] * 2, [], [without_date, without_id]):
        archive.deliver(make_df(spark, "feed_records", rows), standard_basket(spark))
    # A null ID never matches a stored ID, so each batch appends that record again.
    expected = [(1, None), (None, date(2024, 1, 1)), (None, date(2024, 1, 1))]
    assert_same_rows(archive.read().select("record_id", "scrape_month"), expected)


@pytest.mark.parametrize("stride", [1, 1 << 22])
def test_row_counts_split_large_partition_evenly_regardless_of_id_stride(
    spark, tmp_path, stride
):
    table = Table(spark, tmp_path, "id bigint, month int", "month")
    df = spark.range(200_010).selectExpr(
        f"id * {stride} AS id", "if(id < 10, 1, 2) AS month"
    )
    with mock.patch.object(table_module, "_ROWS_PER_TASK", 50_000):
        table.append_missing(df, ["id"], Counter({1: 10, 2: 200_000}))
        assert files_per_partition(table) == {"month=1": 1, "month=2": 4}
        table.append_missing(df.union(df), ["id"], Counter({1: 20, 2: 400_000}))
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == 200_010 and max(row_counts) < 65_000


def test_large_partition_is_split_across_tasks_and_deduplicated(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint, month int", "month")
    df = spark.range(900).selectExpr("id", "if(id % 9 = 0, NULL, 1) AS month")
    size_limits = {"_ROWS_PER_TASK": 300, "_MERGED_FILE_BYTES": 4000}
    with mock.patch.multiple(table_module, **size_limits):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            table.append_missing(df.filter("id % 2 = 0"), ["id"])
            table.append_missing(df.union(df), ["id"])
        initial_file_count = files_per_partition(table)["month=1"]
        table.compact()
    assert 1 < files_per_partition(table)["month=1"] < initial_file_count
    assert_same_rows(table.read(), df)


def test_partitioned_compaction_is_atomic_and_preserves_extra_columns(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint, month int", "month")
    evolved_table = Table(spark, tmp_path, "id bigint, month int, note string", "month")
    table.append(spark.createDataFrame([(1, 1), (2, 2)], table.schema))
    evolved_table.append(spark.createDataFrame([(3, 2, "kept")], evolved_table.schema))
    with mock.patch.object(
        filesystem, "touch", side_effect=InjectedFailure
    ), pytest.raises(InjectedFailure):
        table.compact()
    assert len(table.folders()) == 2
    table.compact()
    assert len(table.folders()) == 1
    assert_same_rows(evolved_table.read(), [(1, 1, None), (2, 2, None), (3, 2, "kept")])
