"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.inflation import (
    CONVENTIONS,
    FIRST_REPORT_YEAR,
    build_inflation_report,
)
from larder.operators.rate_loading import DEFAULT_PERIOD, DateRange
from larder.plans import end_to_end, loads, refresh, reports, scraping
from larder.queries import get_all_queries
from larder.session import build_session
from larder.sources import expiry, landed
from larder.sources.dataset import Dataset
from larder.sources.feeds import Feed
from larder.sources.store import PriceStore, create_store
from larder.streaming import wiring
from larder.toolkit import filesystem

_MAX_COLUMN_WIDTH = 48


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    options.handler(build_session(), options)


def _create_store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the store and seed its basket from --data, defaulting to the standard basket."""
    basket_df = (
        Dataset(spark, options.data).table("basket_categories")
        if options.data
        else None
    )
    create_store(spark, options.store, basket_df)


def _load_rates(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load inflation payloads into the store."""
    if options.files:
        payloads_df = landed.read_payload_folder(
            spark, options.files, options.series_id
        )
    else:
        payloads_df = Dataset(spark, options.data).documents("index_payloads")
    loads.load_rates(payloads_df, options.store, DateRange(options.first, options.last))
    if options.show_series is not None:
        rates_df = PriceStore(spark, options.store).rates.read()
        _print_table(
            build_inflation_report(
                rates_df.filter(F.col("series_id") == options.show_series)
            ).sort("year")
        )


def _scrape(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the product feed from cached sitemaps and pages."""
    scraping.scrape_dataset(Dataset(spark, options.data), options.as_of, options.feed)


def _load_products(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a scraped feed or JSON feed files into the store."""
    if options.feed:
        feed = Feed(spark, options.feed, with_record_id=True)
        loads.load_scraped_feed(feed.read(), options.store)
    elif options.files:
        files_df = landed.read_feed_folder(spark, options.files, options.shop_id)
        loads.load_feed_files(files_df, options.store)
    else:
        loads.load_feed_files(
            Dataset(spark, options.data).documents("feed_files"), options.store
        )


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export each shop's latest scrape as JSON files and load them into the store."""
    records_df = Dataset(spark, options.data).table("feed_records")
    reload_fn = (
        loads.replay_scrapes if options.all_scrapes else loads.reload_latest_scrapes
    )
    reload_fn(records_df, options.files, options.store)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the five basket reports for the shops in --data, or for all shops using one series."""
    if options.data:
        shops_df = Dataset(spark, options.data).table("shops")
    else:
        shop_ids_df = (
            PriceStore(spark, options.store)
            .products.read()
            .select("shop_id")
            .distinct()
        )
        shops_df = shop_ids_df.withColumn(
            "series_id", F.lit(options.series_id).cast("bigint")
        )
    history_args = options.first_year, options.convention, options.base_year
    published_reports = reports.publish_reports(
        shops_df, options.store, options.reports, *history_args
    )
    if options.show_shop is not None:
        for name, report_df in vars(published_reports).items():
            print(name)
            _print_table(
                report_df.filter(F.col("shop_id") == options.show_shop).drop(
                    "shop_id", "url"
                )
            )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load pending feeds and payloads, then refresh the reports of the affected shops."""
    dataset = Dataset(spark, options.data)
    files_df = options.feeds and landed.read_feed_folder(spark, options.feeds)
    payloads_df = options.payloads and landed.read_payload_folder(
        spark, options.payloads
    )
    pending_dfs = files_df or dataset.documents(
        "feed_files"
    ), payloads_df or dataset.documents("index_payloads")
    period = DateRange(options.first, options.last)
    refresh.refresh_reports(
        *pending_dfs, dataset.table("shops"), options.store, options.reports, period
    )


def _list_obsolete_dirs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the size in bytes and the path of each obsolete table directory under a location."""
    for commit in expiry.list_superseded_commits(
        spark, options.location, options.older_than
    ):
        print(filesystem.size(spark, commit.folder), commit.folder, sep="\t")


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the basket history for past years, using prices from each year's last scrape."""
    dataset = Dataset(spark, options.data)
    input_dfs = dataset.tables(
        "feed_records", "basket_categories", "shops", "stored_rates"
    )
    history_args = options.base_years, options.first_year, options.conventions
    reports.backfill_histories(*input_dfs, options.reports, *history_args)


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run every stage, from raw responses to reports. Rerun to resume."""
    period = DateRange(options.first, options.last)
    end_to_end.run_pipeline(
        Dataset(spark, options.data), options.location, options.as_of, period
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query and write its result or show the first rows."""
    result_df = get_all_queries()[options.name](spark, options.data)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=_MAX_COLUMN_WIDTH)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --every."""
    store_path = options.store or f"{options.location}/store"
    job, stream_df = wiring.build_job(
        options.job, Dataset(spark, options.data), options.location, store_path
    )
    job.start(stream_df, options.every, options.expire_after).awaitTermination()


def _print_table(df: DataFrame) -> None:
    """Print all rows. Intended for the data of a single shop or series."""
    df.show(df.count(), truncate=_MAX_COLUMN_WIDTH)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    data_help = "folder of Parquet input tables"

    def add_command(name, handler, *path_args, needs_data=True):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if needs_data:
            subparser.add_argument("--data", required=True, help=data_help)
        return subparser

    def add_input_group(subparser, entity):
        subparser.add_argument(
            f"--{entity}-id", type=int, help=f"the one {entity} that all --files are of"
        )
        input_group = subparser.add_mutually_exclusive_group(required=True)
        input_group.add_argument("--data", help=data_help)
        input_group.add_argument(
            "--files", help="a JSON file, or a tree of folders of them"
        )
        return input_group

    create_parser = add_command(
        "create-store", _create_store, "store", needs_data=False
    )
    create_parser.add_argument("--data", help=data_help)
    rates_parser = add_command("load-rates", _load_rates, "store", needs_data=False)
    add_input_group(rates_parser, "series")
    rates_parser.add_argument(
        "--show-series", type=int, help="also print this series' annual rates"
    )
    scrape_parser = add_command("scrape", _scrape, "feed")
    products_parser = add_command(
        "load-products", _load_products, "store", needs_data=False
    )
    add_input_group(products_parser, "shop").add_argument(
        "--feed", help="a feed written by 'scrape'"
    )
    report_parser = add_command("report", _report, "store", "reports", needs_data=False)
    series_group = report_parser.add_mutually_exclusive_group(required=True)
    series_group.add_argument("--data", help=data_help)
    series_group.add_argument(
        "--series-id", type=int, help="the inflation series of every shop"
    )
    report_parser.add_argument(
        "--show-shop", type=int, help="also print this shop's reports"
    )
    report_parser.add_argument(
        "--base-year", type=int, help="the year of the stored prices; the latest"
    )
    report_parser.add_argument("--first-year", type=int, default=FIRST_REPORT_YEAR)
    report_parser.add_argument(
        "--convention", choices=CONVENTIONS, default=CONVENTIONS[0]
    )
    reload_parser = add_command("reload", _reload, "store", "files")
    reload_parser.add_argument(
        "--all-scrapes", action="store_true", help="take them all, as JSON Lines"
    )
    refresh_parser = add_command("refresh", _refresh, "store", "reports")
    refresh_parser.add_argument(
        "--feeds", help="a folder of feed files, in place of those in --data"
    )
    refresh_parser.add_argument(
        "--payloads", help="a folder of payloads, in place of those in --data"
    )
    superseded_parser = add_command(
        "superseded", _list_obsolete_dirs, "location", needs_data=False
    )
    superseded_parser.add_argument(
        "--older-than",
        type=_parse_minutes,
        default=expiry.READER_GRACE_PERIOD,
        metavar="MINUTES",
    )
    backfill_parser = add_command("backfill", _backfill, "reports")
    backfill_parser.add_argument(
        "--base-years", type=int, nargs="+", help="by default all scraped years"
    )
    backfill_parser.add_argument("--first-year", type=int, default=FIRST_REPORT_YEAR)
    backfill_parser.add_argument(
        "--conventions", choices=CONVENTIONS, nargs="+", default=CONVENTIONS
    )
    run_parser = add_command("run", _run_pipeline, "location")

    for subparser in (rates_parser, refresh_parser, run_parser):
        subparser.add_argument(
            "--first", type=date.fromisoformat, default=DEFAULT_PERIOD.first
        )
        subparser.add_argument(
            "--last", type=date.fromisoformat, default=DEFAULT_PERIOD.last
        )
    for subparser in (scrape_parser, run_parser):
        now = datetime.now(timezone.utc)
        subparser.add_argument(
            "--as-of", type=datetime.fromisoformat, default=now, help="UTC; now"
        )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=sorted(get_all_queries()), metavar="name")
    query_parser.add_argument("--out", help="a new folder for the result, as Parquet")
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=wiring.JOB_NAMES)
    stream_parser.add_argument(
        "location", help="where the job keeps its tables and checkpoint"
    )
    stream_parser.add_argument(
        "--store", help="the store that a load fills; by default in the location"
    )
    stream_parser.add_argument("--every", help="an interval such as '5 minutes'")
    stream_parser.add_argument(
        "--expire-after",
        type=_parse_minutes,
        metavar="MINUTES",
        help="free its superseded folders",
    )
    return parser
