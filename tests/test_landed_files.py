"""Tests for recursive file listing and splitting large JSON files. All feeds are synthetic."""

import json
import random
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from larder.plans import loads
from larder.sources import json_files, listing
from larder.sources.dataset import Dataset
from larder.sources.landed import read_feed_folder, read_payload_folder
from tests.support.plain_crawl import parse_strict_json
from tests.support.rows import assert_same_rows
from tests.test_loads import write_landed_file, make_salt_item


def as_lines(items, ending="\n"):
    return "".join(
        json.dumps(item, ensure_ascii=False) + ending for item in items
    ).encode()


def load(spark, tmp_path, part_bytes, store="store"):
    files = read_feed_folder(spark, tmp_path / "in", shop_id=1, part_bytes=part_bytes)
    return loads.load_feed_files(files, tmp_path / store)


def outcomes_by_name(report):
    rows = report.outcomes.collect()
    outcomes = {
        row.source.rpartition("/")[2]: (row.outcome, row.received) for row in rows
    }
    assert len(outcomes) == len(rows)
    return outcomes


def test_tree_with_single_top_level_folder_is_listed_in_parallel(spark, tmp_path):
    names = [
        f"inbox/2025/day={day}/shop {n}/.feed%20.json"
        for day in range(8)
        for n in range(4)
    ]
    for size, name in enumerate([*names, "inbox/top.json"]):
        write_landed_file(tmp_path / name, b"x" * size)
    (tmp_path / "inbox/2025/empty").mkdir()

    task_counts = []
    original_materialize = listing.materialize

    def count_tasks(level_df):
        level_df = original_materialize(
            level_df.withColumn("task", F.spark_partition_id())
        )
        task_counts.append(level_df.select("task").distinct().count())
        return level_df.drop("task")

    with mock.patch.object(listing, "materialize", count_tasks):
        actual = listing.list_files(spark, tmp_path)
    files = [file for file in tmp_path.rglob("*") if file.is_file()]
    modified_at = datetime(2023, 11, 14, 22, 13, 20)
    assert_same_rows(
        actual, [(f"file:{file}", file.stat().st_size, modified_at) for file in files]
    )
    assert (
        len(task_counts) == 5
        and min(task_counts[3:]) > min(spark.sparkContext.defaultParallelism, 8) / 2
    )


def test_path_timestamp_takes_precedence_over_modification_time(spark, tmp_path):
    rates_by_timestamp = {
        "2025-02-25 08%3A30%3A00": "1",
        "2025-02-26": "2",
        "soon": "3",
    }
    for age, (timestamp, rate) in enumerate(rates_by_timestamp.items()):
        body = [{"data": "01/01/2020", "valor": rate}]
        write_landed_file(
            tmp_path / f"series_id=4/fetched_at={timestamp}/rates.json", body, age
        )
    actual = read_payload_folder(spark, tmp_path).select("series_id", "fetched_at")
    expected = [(2025, 2, 25, 8, 30), (2025, 2, 26), (2023, 11, 14, 22, 13, 18)]
    assert_same_rows(actual, [(4, datetime(*timestamp)) for timestamp in expected])


@pytest.mark.parametrize(
    "form", [as_lines, lambda items: json.dumps(items, indent=1).encode()]
)
def test_large_feed_loads_in_parallel_and_preserves_record_order(spark, tmp_path, form):
    items = [
        make_salt_item(f'Sal "{n % 1500}", [é] \\', preco=n, extra={"a": [n, {}]})
        for n in range(4000)
    ]
    write_landed_file(tmp_path / "in/feed", form(items))
    parts = read_feed_folder(spark, tmp_path / "in", 1, part_bytes=10_000)
    part_sizes = parts.select(
        F.spark_partition_id().alias("task"), F.length("body").alias("length")
    )
    task_count, max_length = part_sizes.agg(
        F.count_distinct("task"), F.max("length")
    ).first()
    assert (
        task_count >= min(spark.sparkContext.defaultParallelism, 8)
        and max_length < 10_200
    )

    report = loads.load_feed_files(parts, tmp_path / "store")
    assert outcomes_by_name(report) == {"feed": ("loaded", 4000)}
    expected = [(n + 1, items[n]["nome"], float(n)) for n in range(1500)]
    assert_same_rows(report.new_rows.select("product_id", "name", "price"), expected)


@pytest.mark.parametrize("part_bytes", [30, 1 << 20])
def test_error_in_any_part_fails_entire_file(spark, tmp_path, part_bytes):
    def make_valid_lines(name):
        return as_lines(make_salt_item(f"{name} {n}") for n in range(5))

    suffixes = {
        "plain": (b"", "loaded"),
        "blank lines": (b" \r\n" * 40, "loaded"),
        "cut": (b'{"nome": "A', "unreadable"),
        "two on a line": (b"{}, {}\n", "unreadable"),
        "one on two lines": (b'{"nome":\n""}', "unreadable"),
        "no object": (b"[{}]\n", "unreadable"),
        "null": (b"null\n", "unreadable"),
        "mistyped": (as_lines([make_salt_item("A", preco="1")]), "unreadable"),
        "latin": (b'{"categoria": "Sal", "nome": "Mo\xeddo"}', "unreadable"),
        "no category": (b'{"nome": "A"}', "rejected"),
        "null price": (as_lines([make_salt_item("A", preco=None)]), "rejected"),
    }
    files = {
        name: (make_valid_lines(name) + suffix, outcome)
        for name, (suffix, outcome) in suffixes.items()
    }
    files |= {
        "late start": (
            b"\n" * 99 + as_lines([make_salt_item(" ")] + [{}] * 4, "\r\n")[:-2],
            "loaded",
        ),
        "wrapped": (as_lines([{"produtos": [make_salt_item("B")]}]), "unreadable"),
        "last comma": (
            b"[" + make_valid_lines("C").replace(b"\n", b" " * 40 + b",") + b"]",
            "unreadable",
        ),
        "prose": (b"no feed, " * 30, "unreadable"),
    }
    for name, (content, _) in files.items():
        write_landed_file(tmp_path / "in" / name, content)
    write_landed_file(tmp_path / "in/nothing", b"[" + b" " * 99 + b"]")

    expected = {
        name: (outcome, 5 * (outcome == "loaded"))
        for name, (_, outcome) in files.items()
    }
    report = load(spark, tmp_path, part_bytes)
    assert outcomes_by_name(report) == expected | {"nothing": ("loaded", 0)}
    assert report.inserted == 11


@pytest.mark.parametrize("part_bytes", [1, 7])
def test_all_parts_are_valid_iff_json_array_is_valid(spark, tmp_path, part_bytes):
    rng = random.Random(part_bytes)

    def generate_value(depth):
        if depth > 2 or rng.random() < 0.5:
            return "".join(rng.choices('\\\\"[]{},é ', k=rng.randint(0, 6)))
        children = [generate_value(depth + 1) for _ in range(rng.randint(0, 3))]
        return rng.choice([children, {generate_value(3): child for child in children}])

    texts = [
        json.dumps([generate_value(0) for _ in range(n % 7)], ensure_ascii=False)
        for n in range(300)
    ]
    # Corrupt half of the files at a single random position.
    for index, text in enumerate(texts[:150]):
        pos = rng.randint(1, len(text))
        texts[index] = (
            text[:pos] + rng.choice(["", *',"\\]}[']) + text[pos + rng.randint(0, 1) :]
        )
    for index, text in enumerate(texts):
        write_landed_file(tmp_path / f"{index}", text.encode())

    parts = json_files.read_parts(
        listing.list_files(spark, tmp_path), part_bytes
    ).toPandas()
    assert parts.source.nunique() == len(texts) < len(parts) / 2
    for source, file_parts in parts.sort_values("part").groupby("source"):
        arrays = [parse_strict_json(body) for body in file_parts.body]
        reassembled = None if None in arrays else sum(arrays, [])
        assert reassembled == parse_strict_json(texts[int(source.rpartition("/")[2])])


def test_file_with_oversized_record_is_returned_with_empty_body(spark, tmp_path):
    write_landed_file(
        tmp_path / "feed", [make_salt_item("A" * 500), make_salt_item("B")]
    )
    with mock.patch.object(json_files, "LONGEST_RECORD", 100):
        parts = read_feed_folder(spark, tmp_path, 1, part_bytes=50)
    assert parts.where("part = 0").first().body == ""


def test_split_file_load_matches_whole_file_load(spark, awkward_folder, tmp_path):
    files = (
        Dataset(spark, awkward_folder)
        .table("feed_files")
        .where("body NOT RLIKE '^ *[{]'")
    )
    for index, file in enumerate(
        files.distinct().orderBy("landed_at", "file_id").collect()
    ):
        write_landed_file(
            tmp_path / f"in/shop_id={file.shop_id}/{file.file_id}",
            file.body.encode(),
            -index,
        )
    whole_result = loads.load_feed_files(files, tmp_path / "whole")
    split_result = read_feed_folder(spark, tmp_path / "in", part_bytes=150)
    split_result = loads.load_feed_files(split_result, tmp_path / "parts")
    assert_same_rows(
        split_result.new_rows.drop("file_id"), whole_result.new_rows.drop("file_id")
    )
    expected = {
        f"{row.file_id}": (row.outcome, row.received)
        for row in whole_result.outcomes.collect()
    }
    assert (
        outcomes_by_name(split_result) == expected
        and whole_result.inserted
        and whole_result.failed
    )
