"""Tests for persistent tables, feeds and scratch storage."""

import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.sources.dataset import Dataset
from larder.sources.feeds import Feed
from larder.sources.table import KeyedTable, Table
from larder.toolkit import filesystem, scratch
from tests.support.rows import assert_same_rows, settings
from tests.support.stops import InjectedFailure, stop_at_write


def test_append_adds_rows_and_replace_overwrites(spark, tmp_path):
    table = Table(spark, tmp_path / "t", "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 0"))
    table.append(spark.range(3, 4))
    table.compact()
    assert_same_rows(snapshot_df, spark.range(3))
    assert_same_rows(table.read(), spark.range(1, 4))
    assert len(table.folders()) == 1


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint")
    table.append(spark.range(2))
    with stop_at_write(0), pytest.raises(InjectedFailure):
        table.append(spark.range(50))
    with pytest.raises(PySparkException):
        table.replace(spark.range(50).filter(F.assert_true(F.col("id") < 49).isNull()))
    table.append(spark.range(2, 3))
    assert_same_rows(table.read(), spark.range(3))


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    Table(spark, tmp_path, "id bigint").replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_upsert_updates_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id bigint, step int", ["id"], compact_after=2)
    for step in range(5):
        updates_df = spark.range(step, step + 2).withColumn("step", F.lit(step))
        table.upsert(updates_df, replacing=table.read(where=F.col("id") > 0))
        assert dict(table.read().collect()) == {0: 0, step: step, step + 1: step}
        assert len(table.changes.folders()) <= 2


def test_minor_compaction_skips_large_base_and_reads_avoid_file_listing(
    spark, tmp_path
):
    table = KeyedTable(
        spark, tmp_path, "id bigint, value bigint", ["id"], compact_after=3
    )
    table.upsert(spark.range(200_000).withColumn("value", F.xxhash64("id")))
    (base_folder,) = table.changes.folders()
    for step in range(1, 13):
        update_df = spark.range(step, step + 1, numPartitions=1).withColumn(
            "value", F.lit(step)
        )
        table.upsert(update_df, replacing=update_df.withColumn("id", F.col("id") - 1))
        assert (
            table.changes.folders()[0] == base_folder
            and len(table.changes.folders()) <= 4
        )
    with mock.patch.object(filesystem, "children", side_effect=AssertionError):
        assert_same_rows(table.read(among=spark.range(13)), [(12, 12)])
        assert table.read().count() == 200_000 - 12


def test_incomplete_compaction_is_ignored(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint", compact_after=2)
    table.append(spark.range(10, 100_000))
    for _ in range(2):
        table.append(spark.range(1))
    (Path(table.folders()[1]) / "_merged_after").write_bytes(b"")
    assert len(table.folders()) == 3 and table.read().count() == 99_992


def test_key_lookup_pushes_filters_down_to_scan(spark, tmp_path, capsys):
    table = Table(
        spark, tmp_path, "shop int, id bigint, day int", "day", sort_by=["shop"]
    )
    table.append(
        spark.range(100).selectExpr("id % 10 AS shop", "id", "id DIV 50 AS day")
    )
    matched_df = table.read(
        among=spark.createDataFrame([(3, 1), (4, 1)], "shop int, day int")
    )
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "In(shop, [3,4])" in plan and re.search(
        r"PartitionFilters.*day#\d+ = 1", plan
    )
    assert matched_df.count() == 10


def test_large_shop_feed_is_split_into_multiple_lines(spark, sample_folder, tmp_path):
    records_df = Dataset(spark, sample_folder).table("feed_records").distinct()
    feed = Feed(spark, tmp_path, with_record_id=True)
    feed.replace(records_df, records_per_line=100)
    assert feed.table.read().agg(F.max(F.size("records"))).first()[0] < 150
    assert_same_rows(feed.read(), records_df.select(feed.read().columns), tolerance=0)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "other").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch.scope(
            spark
        ):
            file = Path(
                urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
            )
            assert file.exists() and file.is_relative_to(tmp_path)
    assert not file.exists() and (tmp_path / "other").exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_spark)
