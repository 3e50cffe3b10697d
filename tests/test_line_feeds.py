"""Tests for exporting and parsing feed files. All feeds, including malformed ones, are synthetic."""

import json
from datetime import datetime

import pytest

from larder.functions.json_values import parse_json_lines
from larder.operators.product_loading import parse_feed_files
from larder.plans.loads import load_feed_files
from larder.plans.scraping import export_line_feeds
from larder.sources.feeds import FeedFiles
from larder.sources.landed import read_feed_folder
from tests.support.plans import count_shuffles_with_column, written_plans
from tests.support.rows import assert_same_rows, make_df, settings
from tests.test_landed_files import as_lines
from tests.test_loads import write_landed_file, make_salt_item


def records(spark, count):
    """Build records in descending ID order, twice. Shop 0 gets every fourth, shop 1 the rest."""
    defaults = {"scraped_at": datetime(2024, 7, 2), "category": "Sal", "price": 4.0}
    rows = [
        {
            "record_id": n,
            "shop_id": min(n % 4, 1),
            "name": f"Moído {n}",
            "url": f"{n}",
            **defaults,
        }
        for n in range(count)
    ]
    return make_df(spark, "feed_records", rows[::-1] * 2)


def test_export_shuffles_records_once_and_load_materializes_items_once(spark, tmp_path):
    with written_plans() as plans:
        export_line_feeds(records(spark, 20), tmp_path / "feed")
    assert count_shuffles_with_column("url|entry|buf", plans) == 1

    with written_plans() as plans:
        report = load_feed_files(
            read_feed_folder(spark, tmp_path / "feed"), tmp_path / "store"
        )
    (explode_plan,) = [plan for plan in plans if "posexplode" in plan]
    assert "from_json" in explode_plan and report.inserted == report.received == 20


@pytest.mark.parametrize("line_wise", [False, True])
def test_exported_records_are_deduplicated_and_ordered_across_batches(
    spark, tmp_path, line_wise
):
    feed = FeedFiles(spark, tmp_path)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        feed.replace(records(spark, 120), records_per_file=7, line_wise=line_wise)

    ids_by_shop = {0: [], 1: []}
    for entry in feed.manifest.read().sort("part").collect():
        content = (tmp_path / entry.file).read_bytes()
        items = (
            list(map(json.loads, content.splitlines()))
            if line_wise
            else json.loads(content)
        )
        assert len(content) == entry.size and 0 < len(items) <= 7
        ids_by_shop[entry.shop_id] += [int(item["url"]) for item in items]
    assert ids_by_shop == {
        0: list(range(0, 120, 4)),
        1: [n for n in range(120) if n % 4],
    }


def test_parse_json_lines_requires_one_value_per_nonblank_line(spark):
    cases = {
        "[1]\n[2, 3]": [[1], [2, 3]],
        "\n [1]\r\n \t\r\n[]\n": [[1], []],
        "": [],
        "null\n[1]": [None, [1]],
        "[1], [2]\n": None,
        "[1,\n2]": None,
        "[1] x": None,
        '[1]],"x":[[2]': None,
        ']},{"x":[': None,
        "[1]]}": None,
    }
    texts_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(texts_df.select("text", parse_json_lines("text", "array<int>")).collect())
        == cases
    )
    # The newline falls inside a field that is not in the schema.
    malformed = ['{"x": [1\n2], "a": 1}', '{"x": [\n]}],"y":[{}']
    malformed_df = spark.createDataFrame([(text,) for text in malformed], "text string")
    assert_same_rows(
        malformed_df.select(parse_json_lines("text", "struct<a: int>")),
        [(None,), (None,)],
    )


@pytest.mark.parametrize("part_bytes", [30, 1 << 20])
def test_file_with_type_mismatch_yields_no_items(spark, tmp_path, part_bytes):
    write_landed_file(
        tmp_path / "bad",
        as_lines(
            [make_salt_item("A"), make_salt_item("B"), make_salt_item("C", preco="1")]
        ),
    )
    write_landed_file(
        tmp_path / "good", as_lines([make_salt_item("D"), make_salt_item("E")])
    )
    parsed = parse_feed_files(read_feed_folder(spark, tmp_path, 1, part_bytes))
    expected = [("unreadable", None, None), ("loaded", 0, "D"), ("loaded", 1, "E")]
    assert_same_rows(parsed.select("outcome", "item_pos", "item.name"), expected)
