"""Validate the inflation service's payloads and select the monthly rates to insert.

A payload is a JSON array of entries such as ``{"data": "01/07/2024", "valor": "0,12"}``.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.json_values import parse_json_document
from larder.functions.numbers import parse_decimal
from larder.operators.cache import is_successful
from larder.toolkit.relational import (
    with_column_evaluated_once,
    first_per_key,
    last_per_key,
    deduplicate_by_key,
)

RATE_KEY = ["series_id", "ref_date"]
ARRIVAL = ["fetched_at", "payload_id", "entry_pos"]

_DMY_DATE_OR_ANY_PATTERN = (
    r"(?s)\A(?:([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})|.*)\z"
)


class DateRange(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    def holds(self, column: str) -> Column:
        """Return whether the date in ``column`` falls within the range."""
        return F.col(column).between(self.first, self.last)


DEFAULT_PERIOD = DateRange(date(2015, 1, 1), date(2024, 12, 31))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per payload, replacing the body with typed ``entries`` and an ``outcome``.

    The outcome is 'http_error', 'unreadable' (not a JSON array), 'rejected' (at least one entry
    is invalid) or 'loaded'.
    """
    json_array = parse_json_document(
        F.when(is_successful(), F.col("body")), "array<variant>"
    )
    # Only JSON strings cast to binary, so non-string values and non-object entries become null.
    raw_entries = json_array.try_cast("array<struct<data: binary, valor: binary>>")
    entries = F.transform(raw_entries, _parse_entry)
    all_valid = F.expr(
        "forall(entries, e -> e.ref_date IS NOT NULL AND e.rate_pct IS NOT NULL)"
    )
    outcome = (
        F.when(all_valid, "loaded")
        .when(F.col("entries").isNotNull(), "rejected")
        .when(is_successful(), "unreadable")
        .otherwise("http_error")
    )
    parsed = with_column_evaluated_once(payloads, "entries", entries).withColumn(
        "outcome", outcome
    )
    return deduplicate_by_key(parsed.drop("body", "status"), ["payload_id"])


def explode_entries(parsed: DataFrame, period: DateRange = DEFAULT_PERIOD) -> DataFrame:
    """Explode readable payloads into entries, each with a ``state``: 'bad', 'outside' or 'ok'."""
    state = (
        F.when(F.col("ref_date").isNull() | F.col("rate_pct").isNull(), "bad")
        .when(period.holds("ref_date"), "ok")
        .otherwise("outside")
    )
    entries = parsed.select("*", F.posexplode("entries").alias("entry_pos", "entry"))
    return entries.select(*ARRIVAL, "series_id", "entry.*").withColumn("state", state)


def get_valid_rates(
    parsed: DataFrame, period: DateRange | None = DEFAULT_PERIOD
) -> DataFrame:
    """Return the entries of valid payloads, filtered to ``period`` if one is given."""
    entries = explode_entries(parsed.filter("outcome = 'loaded'")).drop("state")
    return entries.filter(period.holds("ref_date")) if period else entries


def find_new_rates(received: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first entry received for each series and date that is not already stored."""
    return first_per_key(received, RATE_KEY, ARRIVAL).join(
        stored, RATE_KEY, "left_anti"
    )


def deduplicate_rates(rates: DataFrame) -> DataFrame:
    """Keep the first stored rate per series and date, since a migrated table may repeat one."""
    return first_per_key(rates, RATE_KEY, ["rate_id"])


def load_counts(
    parsed: DataFrame, inserted: DataFrame, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Return each payload's outcome and ``received``, ``inserted`` and ``skipped`` counts."""
    entries_in_period = F.filter(
        "entries", lambda entry: entry["ref_date"].between(*period)
    )
    received_count = F.when(
        F.col("outcome") == "loaded", F.size(entries_in_period)
    ).otherwise(0)
    inserted_counts = inserted.groupBy("payload_id").agg(F.count("*").alias("inserted"))
    return (
        parsed.withColumn("received", received_count.cast("bigint"))
        .drop("entries", "fetched_at")
        .join(inserted_counts, "payload_id", "left")
        .fillna(0, ["inserted"])
        .withColumn("skipped", F.expr("received - inserted"))
    )


def find_revised_rates(received: DataFrame, stored: DataFrame) -> DataFrame:
    """Find stored rates that differ from the latest entry received for their series and date."""
    latest = (
        last_per_key(received, [*RATE_KEY, "rate_pct"], ARRIVAL)
        .groupBy(*RATE_KEY)
        .agg(
            F.max(F.struct(*ARRIVAL, "rate_pct")).alias("latest"),
            F.count("*").alias("versions"),
        )
    )
    return (
        stored.join(latest.hint("merge"), RATE_KEY)
        .filter("rate_pct != latest.rate_pct")
        .selectExpr(
            *RATE_KEY,
            "rate_pct AS stored_pct",
            "latest.rate_pct AS latest_pct",
            "latest.payload_id",
            "versions",
        )
    )


def _parse_entry(entry: Column) -> Column:
    ymd_date = F.regexp_replace(
        entry["data"].cast("string"), _DMY_DATE_OR_ANY_PATTERN, "$3-$2-$1"
    )
    rate = F.replace(entry["valor"].cast("string"), F.lit(","), F.lit("."))
    return F.struct(
        ymd_date.try_cast("date").alias("ref_date"),
        parse_decimal(rate).alias("rate_pct"),
    )
