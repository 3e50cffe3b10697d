"""Jobs that publish and update the five basket reports and backfill histories from past scrapes.

The history table is always committed last. A snapshot written beforehand to the ``basis`` table
records the store's high-water marks for that commit, so an interrupted run changes nothing that
the next run depends on.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import round_exact
from larder.functions.times import in_years
from larder.operators import baskets, inflation, trends
from larder.session import run_concurrently
from larder.sources.store import PriceStore
from larder.sources.table import Table, publish, read_published
from larder.toolkit.relational import skew_join
from larder.toolkit.scratch import materialize, scope

log = logging.getLogger(__name__)

_REPORT_SORT_ORDER = ["shop_id", "tier", "is_extra", "category", "year"]
_SNAPSHOT_SCHEMA = """last_product_id bigint, last_rate_id bigint, first_year int, convention string,
    base_year int, history_commit int"""


@dataclass(frozen=True)
class Reports:
    """The published tables, each stored in a subfolder named after its field.

    ``omitted_shops`` gives the ``reason`` a shop is missing from all reports ('no_core_products')
    or only from the history ('no_rates').
    """

    cheapest_core: DataFrame
    cheapest_full: DataFrame
    dearest_core: DataFrame
    dearest_full: DataFrame
    history: DataFrame
    totals: DataFrame
    omitted_shops: DataFrame


@dataclass(frozen=True)
class ReportSnapshot:
    """The store's high-water marks and the report parameters used for a history commit."""

    last_product_id: int
    last_rate_id: int
    first_year: int
    convention: str
    base_year: int | None
    history_commit: int | None = None


@dataclass(frozen=True)
class ReportUpdateResult:
    """The current ``reports`` and the number of shops updated by this run.

    ``changes`` is also persisted in the subfolder of the same name. It is the history diff from
    the latest update that affected any shop, so a rerun returns the same diff.
    """

    reports: Reports
    renewed_shops: int
    changes: DataFrame


def open_store(spark: SparkSession, location: str) -> PriceStore:
    """Open the store at ``location``, raising ``FileNotFoundError`` if it does not exist."""
    store = PriceStore(spark, location)
    if not store.categories.folders():
        raise FileNotFoundError(f"no price store at {store.location}")
    return store


def read_report_snapshot(spark: SparkSession, report_location: str) -> ReportSnapshot:
    """Return the published reports' snapshot, raising ``FileNotFoundError`` if there is none."""
    if not (snapshots := _read_current_snapshots(spark, report_location)):
        raise FileNotFoundError(
            f"no reports to renew at {report_location}; publish them first"
        )
    return snapshots[0]


def publish_reports(
    shops: DataFrame,
    store_location: str,
    report_location: str,
    first_year: int = inflation.FIRST_REPORT_YEAR,
    convention: str = "own_year",
    base_year: int | None = None,
) -> Reports:
    """Rebuild and overwrite all reports, ranking the products only once.

    See ``inflation.build_basket_history`` for the year and convention parameters.
    """
    store = open_store(shops.sparkSession, store_location)
    snapshot = ReportSnapshot(
        *_get_high_water_marks(store), first_year, convention, base_year
    )
    with scope(store.spark):
        tables = _build_report_tables(
            store, shops, store.products.read(), store.rates.read(), snapshot
        )
        return Reports(**_write_reports(tables, snapshot, report_location))


def update_reports(
    shops: DataFrame, store_location: str, report_location: str
) -> ReportUpdateResult:
    """Recompute the reports of shops with new products or rates since the last snapshot.

    Other shops' rows are copied unchanged, and the published years and convention are reused. Run
    ``publish_reports`` instead after changing the shops or after a stream has updated stored rows.

    The changes are the output of ``inflation.diff_basket_histories``, plus the ``new_products``
    count for each shop and the ``new_rates`` count for its series.
    """
    spark = shops.sparkSession
    store = open_store(spark, store_location)
    previous_snapshot = read_report_snapshot(spark, report_location)
    last_product_id, last_rate_id = _get_high_water_marks(store)
    snapshot = replace(
        previous_snapshot, last_product_id=last_product_id, last_rate_id=last_rate_id
    )
    old_tables = {
        f.name: read_published(spark, f"{report_location}/{f.name}")
        for f in fields(Reports)
    }
    with scope(spark):
        affected_shops = materialize(
            _find_affected_shops(store, shops, previous_snapshot, snapshot)
        )
        shop_ids = affected_shops.select("shop_id")
        series_ids = affected_shops.select("series_id")
        products = store.products.read(among=shop_ids)
        rates = store.rates.read(among=series_ids)
        new_tables = _build_report_tables(
            store, affected_shops, products, rates, snapshot
        )
        new_tables["history"] = materialize(new_tables["history"])
        stale_history = old_tables["history"].join(shop_ids, "shop_id", "left_semi")
        changes = inflation.diff_basket_histories(stale_history, new_tables["history"])
        changes = changes.join(affected_shops.drop("series_id"), "shop_id")
        if not (affected_count := affected_shops.count()):
            latest_changes = Table(
                spark, f"{report_location}/changes", changes.schema
            ).read()
            return ReportUpdateResult(Reports(**old_tables), 0, latest_changes)
        tables = {
            n: old_tables[n]
            .join(shop_ids, "shop_id", "left_anti")
            .unionByName(new_tables[n])
            for n in old_tables
        }
        published = _write_reports(
            tables | {"changes": changes}, snapshot, report_location
        )
    log.info("renewed %d shops; see %s/changes", affected_count, report_location)
    changes = published.pop("changes")
    return ReportUpdateResult(Reports(**published), affected_count, changes)


@dataclass(frozen=True)
class BackfillResult:
    """The unrounded ``history`` for all base years, and the shops omitted for missing rates."""

    history: DataFrame
    omitted_shops: DataFrame


def backfill_histories(
    records: DataFrame,
    categories: DataFrame,
    shops: DataFrame,
    rates: DataFrame,
    report_location: str,
    base_years: Sequence[int] | None = None,
    first_year: int = inflation.FIRST_REPORT_YEAR,
    conventions: Sequence[str] = inflation.CONVENTIONS,
) -> BackfillResult:
    """Write the basket history for each base year, priced from each shop's last scrape that year.

    Reports are rounded to cents and written to ``<base year>/<convention>``; shops without rates
    are written to ``<base year>/omitted_shops``. Other years and conventions are left untouched.
    ``base_years`` defaults to every year in which any shop listed a core item.
    """
    spark, conventions = records.sparkSession, sorted(set(conventions))
    if not conventions or not set(conventions) <= set(inflation.CONVENTIONS):
        raise ValueError(
            f"choose conventions from {inflation.CONVENTIONS}, not {conventions}"
        )
    if base_years is not None:
        records = records.filter(in_years("scraped_at", base_years))
    daily_costs = trends.daily_basket_cost(records, categories)
    totals = materialize(inflation.get_year_end_totals(daily_costs))
    if base_years is None:
        base_years = [
            year for (year,) in totals.select("base_year").distinct().collect()
        ]

    deflated = inflation.build_rebased_histories(
        totals, shops, rates, first_year, conventions
    )
    history = materialize(deflated)
    rounded = history.withColumns(
        {c: round_exact(c, 2) for c in inflation.BASKET_AMOUNT_COLUMNS}
    )
    tables = {name: rounded.filter(F.col("convention") == name) for name in conventions}
    tables["omitted_shops"] = _find_shops_without_rates(
        totals.select("shop_id", "base_year"), shops, rates
    )

    def write_table(year: int, name: str) -> None:
        df = tables[name].filter(F.col("base_year") == year)
        publish(_sort_report_rows(df), f"{report_location}/{year}/{name}")

    for year in sorted(set(base_years)):
        run_concurrently(spark, *[partial(write_table, year, name) for name in tables])
    for year, count in tables["omitted_shops"].groupBy("base_year").count().collect():
        log.warning(
            "%d shops have no rates; see %s/%d/omitted_shops",
            count,
            report_location,
            year,
        )
    return BackfillResult(history, tables["omitted_shops"])


def _get_high_water_marks(store: PriceStore) -> list[int]:
    return run_concurrently(
        store.spark, store.products.highest_id, store.rates.highest_id
    )


def _read_current_snapshots(
    spark: SparkSession, report_location: str
) -> list[ReportSnapshot]:
    """Return a list with the snapshot of the current history commit, or an empty list if none."""
    history = _history(spark, report_location)
    snapshot_table = Table(spark, f"{report_location}/basis", _SNAPSHOT_SCHEMA)
    current_folders = history.folders()
    snapshots = (
        [ReportSnapshot(*row) for row in snapshot_table.read().collect()]
        if current_folders
        else []
    )
    return [
        snapshot
        for snapshot in snapshots
        if history.look_up(snapshot.history_commit)[0] in current_folders
    ]


def _history(spark: SparkSession, report_location: str) -> Table:
    return Table(spark, f"{report_location}/history", "shop_id bigint")


def _write_reports(
    tables: dict[str, DataFrame], snapshot: ReportSnapshot, location: str
) -> dict:
    """Publish the tables, storing both snapshots so the old one applies until history commits."""
    spark = tables["history"].sparkSession
    pending_snapshot = replace(
        snapshot, history_commit=_history(spark, location).next_commit()
    )
    snapshots_json = json.dumps(
        [
            asdict(s)
            for s in [*_read_current_snapshots(spark, location), pending_snapshot]
        ]
    )
    snapshots_df = spark.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(F.lit(snapshots_json), f"array<struct<{_SNAPSHOT_SCHEMA}>>")
        )
    )

    def write_table(name: str) -> DataFrame:
        return publish(_sort_report_rows(tables[name]), f"{location}/{name}")

    names = [name for name in tables if name != "history"]
    write_tasks = [partial(write_table, name) for name in names]
    write_tasks.append(partial(publish, snapshots_df, f"{location}/basis"))
    published = dict(zip(names, run_concurrently(spark, *write_tasks))) | {
        "history": write_table("history")
    }
    for reason, count in published["omitted_shops"].groupBy("reason").count().collect():
        log.warning(
            "%d shops omitted for %s; see %s/omitted_shops", count, reason, location
        )
    return published


def _find_affected_shops(
    store: PriceStore, shops: DataFrame, before: ReportSnapshot, after: ReportSnapshot
) -> DataFrame:
    """Return shops with ``new_products`` or ``new_rates`` between snapshots, and their series."""
    is_new_product = F.col("product_id").between(
        before.last_product_id + 1, after.last_product_id
    )
    is_new_rate = F.col("rate_id").between(before.last_rate_id + 1, after.last_rate_id)
    product_counts = (
        store.products.read().filter(is_new_product).groupBy("shop_id").count()
    )
    rate_counts = store.rates.read().filter(is_new_rate).groupBy("series_id").count()
    return (
        skew_join(
            shops, rate_counts.toDF("series_id", "new_rates"), ["series_id"], "left"
        )
        .join(product_counts.toDF("shop_id", "new_products"), "shop_id", "full")
        .fillna(0, ["new_products", "new_rates"])
        .filter("new_products + new_rates > 0")
        .select("shop_id", "series_id", "new_products", "new_rates")
    )


def _build_report_tables(
    store: PriceStore,
    shops: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    snapshot: ReportSnapshot,
) -> dict[str, DataFrame]:
    lines = materialize(baskets.report_lines(products, store.categories.read()))
    totals = baskets.extract_totals(lines)
    history_args = snapshot.first_year, snapshot.convention, snapshot.base_year
    history = inflation.build_basket_history(totals, shops, rates, *history_args)
    tables = {
        "history": history,
        "totals": totals,
        "omitted_shops": _find_omitted_shops(shops, products, rates, totals),
    }
    for tier in baskets.TIERS:
        tier_lines = lines.filter(F.col("tier") == tier)
        tables[f"{tier}_core"] = baskets.build_core_report(tier_lines)
        tables[f"{tier}_full"] = baskets.build_full_report(tier_lines)
    return tables


def _sort_report_rows(df: DataFrame) -> DataFrame:
    """Partition by shop and sort its few rows: core lines, then extras, by category; or by year."""
    sort_columns = [column for column in _REPORT_SORT_ORDER if column in df.columns]
    return df.repartition("shop_id").sortWithinPartitions(*sort_columns)


def _find_omitted_shops(
    shops: DataFrame, products: DataFrame, rates: DataFrame, totals: DataFrame
) -> DataFrame:
    reported_shops = totals.select("shop_id").distinct()
    all_shops = shops.select("shop_id").union(products.select("shop_id")).distinct()
    without_basket = all_shops.join(reported_shops, "shop_id", "left_anti")
    without_rates = _find_shops_without_rates(reported_shops, shops, rates)
    return without_basket.withColumn("reason", F.lit("no_core_products")).unionByName(
        without_rates
    )


def _find_shops_without_rates(
    df: DataFrame, shops: DataFrame, rates: DataFrame
) -> DataFrame:
    shops_with_rates = shops.join(rates.select("series_id"), "series_id", "left_semi")
    return df.join(shops_with_rates, "shop_id", "left_anti").withColumn(
        "reason", F.lit("no_rates")
    )
