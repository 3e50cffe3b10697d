"""Tests for numeric, time, text and pack size column expressions."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.functions import numbers, packs, text, times
from larder.functions.json_values import parse_json_document
from tests.support.rows import make_df, settings


def apply(spark, data_type, values, *expressions):
    """Apply the expressions to column ``x`` in sequence and return the result for each input."""
    df = make_df(
        spark, f"n int, x {data_type}", [{"n": n, "x": x} for n, x in enumerate(values)]
    )
    for expression in expressions:
        df = df.withColumn("x", expression)
    return df.orderBy("n").toArrow()["x"].to_pylist()


def assert_cases(spark, data_type, cases, *expressions):
    assert dict(zip(cases, apply(spark, data_type, cases, *expressions))) == cases


@pytest.mark.parametrize("digits", [2, 4])
def test_round_exact_matches_python_round(spark, digits):
    rng = random.Random(digits)
    midpoints = [(n + 0.5) / 10**digits for n in range(-3000, 3000)]
    values = midpoints + [
        math.nextafter(x, direction)
        for x in midpoints
        for direction in (-math.inf, math.inf)
    ]
    values += [
        rng.randint(1, 9999) / 100 / rng.choice([0.4, 0.9, 2, 8]) for _ in range(20000)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 18) for _ in range(20000)]
    values += [2.675, 0.125, 5e-324, 1.7e308, math.inf, -math.inf]
    rounded = apply(spark, "double", values, numbers.round_exact("x", digits))
    assert rounded == [round(value, digits) for value in values]


def test_round_exact_preserves_null_and_nan_and_normalizes_negative_zero(spark):
    rounded = apply(
        spark, "double", [None, math.nan, -0.001], numbers.round_exact("x", 2)
    )
    assert list(map(repr, rounded)) == ["None", "nan", "0.0"]


def test_parse_decimal_accepts_only_finite_decimals(spark):
    cases = {"5.5": 5.5, "-.5": -0.5, " 7 ": 7.0, "1e2": 100.0}
    cases |= dict.fromkeys(
        ["4,99", "5d", "0x1p3", "NaN", "Infinity", "1e999", ".", "", None]
    )
    assert_cases(spark, "string", cases, numbers.parse_decimal(F.col("x")))


def test_parse_json_document_requires_single_complete_value(spark):
    cases = {"[1, 2]": [1, 2], " []\n": []}
    cases |= dict.fromkeys(
        ["[1", "[1] x", "[1],[2]", "[1,]", "[NaN]", "1", "{}", "null", "", None]
    )
    injections = [
        '[1]],"x":[1',
        '[1]],"x":[[2]',
        '[1]],"values":[[2]',
        '[1]]},"x":{"y":[1',
        "[1]]}}",
    ]
    cases |= dict.fromkeys(injections)
    assert_cases(spark, "string", cases, parse_json_document("x", "array<int>"))


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    midnight = times.timestamp_ntz_literal(
        datetime(2024, 3, 9, 21, tzinfo=timezone(timedelta(hours=-3)))
    )
    outputs = F.struct(
        times.to_week_start("x.at").alias("week"),
        times.to_month_start("x.at").alias("month"),
        (times.time_bucket("x.at", 3600) % 24).alias("hour"),
        times.seconds_between("x.start", "x.at").alias("seconds"),
    )
    inputs = F.struct(F.col("x").alias("at"), midnight.alias("start"))
    expected = {
        "week": date(2024, 3, 4),
        "month": date(2024, 3, 1),
        "hour": 2,
        "seconds": 9000,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_cases(spark, "timestamp_ntz", {dst_gap_time: expected}, inputs, outputs)


def test_normalize_name_ignores_case_accents_and_spacing(spark):
    spellings = [
        "Açúcar 1kg",
        "AÇÚCAR\u00a0 1KG ",
        "Ac\u0327u\u0301car - 1kg 🌾",
        "acucar 1kg",
    ]
    cases = dict.fromkeys(spellings, "acucar 1kg") | {"!?": "", None: None}
    assert_cases(spark, "string", cases, text.normalize_name("x"))


def test_shingles_are_distinct_and_overlap(spark):
    cases = {"a ba b": ["a b", " ba", "ba "], "abc": ["abc"], "ab": []}
    assert_cases(spark, "string", cases, text.shingles("x", 3))


def label_from_name():
    size = F.struct(
        packs.parse_size_quantity("x").alias("qty"),
        packs.parse_size_unit("x").alias("unit"),
    )
    return packs.extract_size("x"), size, packs.pack_label("x.qty", "x.unit")


def test_extracts_pack_sizes_from_names(spark):
    cases = {
        "5kg": "5.0kg",
        "5\u00a0KG": "5.0kg",
        "1,5kg": "1.5kg",
        "500g": "0.5kg",
        "900ml": "0.9L",
        "2 litros": "2.0L",
        "1L": "1.0l",
        "Tipo 1 5kg": "5.0kg",
        "3x200g": "0.2kg",
        "1kg + 100g": "1.0kg",
        "1.000g": "0.001kg",
        "1.2.5kg": "2.5kg",
        "0,05g": "0.00005kg",
        "20000000kg": "20000000.0kg",
        "7" * 5000 + " sacos de 2kg": "2.0kg",
    }
    cases |= dict.fromkeys(["500gr", "500mg", "2 latas", "5 lã", "1kg_", "", None])
    assert_cases(spark, "string", cases, *label_from_name())


def test_pack_labels_use_shortest_decimal_representation(spark):
    amounts = [f"{n / 10}" for n in range(1, 20000)]
    cases = {
        f"{amount}g": f"{Decimal(repr(float(amount) / 1000)):f}kg" for amount in amounts
    }
    assert_cases(spark, "string", cases, *label_from_name())


def test_lenient_and_strict_label_parsing(spark):
    labels = ["0.9L", "2KG", "1.5 kg", "0.0kg", "1kg\n", "pacote", None]
    lenient_sizes = apply(spark, "string", labels, packs.extract_leading_number("x"))
    assert lenient_sizes == [0.9, 2.0, 1.5, 0.0, 1.0, None, None]
    assert (
        apply(spark, "string", labels, packs.parse_label_size("x"))
        == [0.9, 2.0] + [None] * 5
    )
