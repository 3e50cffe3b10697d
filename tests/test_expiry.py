"""Tests for listing and expiring superseded commit folders."""

import os
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from larder.cli import main
from larder.sources.dataset import Dataset
from larder.sources.expiry import expire_commits, list_superseded_commits
from larder.sources.table import KeyedTable, Table
from larder.streaming.wiring import build_job
from tests.support.rows import assert_same_rows
from tests.support.stops import InjectedFailure, stop_at_write
from tests.test_streams import assert_final_result, deliver_in_batches

ZERO_RETENTION = timedelta(0)


def commits(entries):
    return [entry.commit for entry in entries]


def list_commit_folders(table):
    return [folder for _, folder in table.commits()]


def test_expiry_keeps_only_current_commits_and_preserves_rows(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, "id bigint, value bigint", ["id"], compact_after=2
    )
    table.upsert(spark.range(50_000).withColumn("value", F.xxhash64("id")))
    for step in range(1, 6):
        update_df = spark.range(step, step + 1, numPartitions=1).withColumn(
            "value", F.lit(step)
        )
        table.upsert(update_df, replacing=update_df.withColumn("id", F.col("id") - 1))
        current_folders = table.changes.folders()
        superseded = commits(list_superseded_commits(spark, tmp_path, ZERO_RETENTION))
        assert commits(expire_commits(spark, tmp_path, ZERO_RETENTION)) == superseded
        assert (
            list_commit_folders(table.changes)
            == table.changes.folders()
            == current_folders
        )
    assert any(folder.endswith("merge") for folder in current_folders)
    assert_same_rows(table.read(where=F.col("id") <= 5), [(5, 5)])
    assert table.read().count() == 50_000 - 5


def test_retention_period_starts_when_commit_is_superseded(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint")
    snapshots = []
    for hours_ago in (9, 5, 0):
        table.replace(spark.range(hours_ago))
        os.utime(
            f"{table.folders()[0]}/_SUCCESS", (time.time() - 3600 * hours_ago,) * 2
        )
        snapshots.append(table.read())
    assert commits(expire_commits(spark, tmp_path, timedelta(hours=6))) == []
    assert commits(expire_commits(spark, tmp_path)) == [1]
    assert snapshots[1].count() == 5


def test_expiry_only_removes_commits_written_by_this_process_under_location(
    spark, tmp_path, capsys
):
    target_table, sibling_table = (
        Table(spark, tmp_path / name, "id bigint") for name in ("out/own", "out2")
    )
    for table in (target_table, sibling_table):
        table.append(spark.range(2))
        with stop_at_write(0), pytest.raises(InjectedFailure):
            table.append(spark.range(9))
        table.compact()
    # Copy the table to simulate one written by an earlier run.
    shutil.copytree(target_table.location, tmp_path / "out/deep/earlier")
    unrelated_files = [
        Path(target_table.location, name) for name in ("notes.txt", "commit=mine")
    ]
    for file in unrelated_files:
        file.write_text("mine")

    assert [
        entry.folder
        for entry in expire_commits(spark, tmp_path / "out", ZERO_RETENTION)
    ] == [f"file:{target_table.location}/commit=0000000001-append"]
    assert len(list_commit_folders(sibling_table)) == 3 and all(
        file.exists() for file in unrelated_files
    )
    assert_same_rows(target_table.read(), spark.range(2))

    main(["superseded", f"{tmp_path}/out", "--older-than", "0"])
    output_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    remaining = [("deep/earlier", 1), ("deep/earlier", 2), ("own", 2)]
    expected = [
        f"{tmp_path}/out/{name}/commit={commit:010d}-append"
        for name, commit in remaining
    ]
    assert [folder for size, folder in output_rows if int(size) > 0] == expected


def test_failed_replace_does_not_supersede_commits(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint")
    table.append(spark.range(2))
    with stop_at_write(0), pytest.raises(InjectedFailure):
        table.replace(spark.range(9))
    assert (
        expire_commits(spark, tmp_path, ZERO_RETENTION)
        == list_superseded_commits(spark, tmp_path / "absent")
        == []
    )
    assert_same_rows(table.read(), spark.range(2))


def test_streaming_job_expires_commits_while_running(spark, awkward_folder, tmp_path):
    list(deliver_in_batches(awkward_folder, tmp_path / "in", 4))
    dataset = Dataset(spark, tmp_path / "in", files_per_batch=1)
    job, stream = build_job("latest_prices", dataset, tmp_path / "job")
    job.prices.changes.compact_after = 2
    job.start(stream, expire_after=ZERO_RETENTION).awaitTermination()
    assert list_commit_folders(job.prices.changes) == job.prices.changes.folders()
    assert job.prices.changes.next_commit() > 5
    assert_final_result(job.result(), "latest_prices", awkward_folder)
