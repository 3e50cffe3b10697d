"""Jobs that maintain current prices, price intervals and the archive from scraped records."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import is_positive
from larder.functions.times import to_month_start
from larder.operators.listings import build_price_intervals
from larder.operators.product_loading import merge_latest_prices
from larder.operators.quality import with_validation_errors
from larder.session import run_concurrently
from larder.sources import schemas
from larder.sources.expiry import READER_GRACE_PERIOD, SupersededCommit, expire_commits
from larder.sources.table import Table, publish
from larder.toolkit.scratch import scope

_PARTITION_COLUMN = "scrape_month"


def upsert_prices(
    products: DataFrame, records: DataFrame, categories: DataFrame, location: str
) -> DataFrame:
    """Upsert the records' latest prices into the copy of the product table at ``location``.

    ``products`` seeds the copy on the first run. The merged table replaces it atomically, and its
    ``action`` column records what this merge did to each row.
    """
    table = Table(products.sparkSession, location, f"{schemas.PRODUCTS}, action string")
    current_products = table.read() if table.folders() else products
    with scope(table.spark):
        table.replace(merge_latest_prices(current_products, records, categories))
    return table.read()


def write_price_history(records: DataFrame, location: str) -> DataFrame:
    """Overwrite and return the table of price intervals for every listing."""
    with scope(records.sparkSession):
        return publish(build_price_intervals(records), location)


class RecordArchive:
    """Feed records partitioned by scrape month: valid in ``archive``, invalid in ``quarantine``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        schema = f"{schemas.FEED_RECORDS}, {_PARTITION_COLUMN} date"
        quarantine_schema = f"{schema}, verdict string"
        table_options = {"partition_by": _PARTITION_COLUMN, "compression": "zstd"}
        self.archive = Table(spark, f"{location}/archive", schema, **table_options)
        self.quarantine = Table(
            spark, f"{location}/quarantine", quarantine_schema, **table_options
        )

    def deliver(self, records: DataFrame, categories: DataFrame) -> None:
        """Append records that are not yet stored, scanning only their month partitions.

        A single count by month drives partition pruning and task sizing for both tables.
        """
        validated = with_validation_errors(
            records, categories, is_positive("price")
        ).withColumns(
            {"verdict": F.col("fault"), _PARTITION_COLUMN: to_month_start("scraped_at")}
        )
        valid_records = validated.filter("fault IS NULL")
        invalid_records = validated.filter("fault IS NOT NULL")
        valid_counts = Counter()
        invalid_counts = Counter()
        for error, month, count in (
            validated.groupBy("fault", _PARTITION_COLUMN).count().collect()
        ):
            (invalid_counts if error else valid_counts)[month] += count
        run_concurrently(
            records.sparkSession,
            lambda: self.archive.append_missing(
                valid_records, ["record_id"], valid_counts
            ),
            lambda: self.quarantine.append_missing(
                invalid_records, ["record_id"], invalid_counts
            ),
        )

    def compact(self, grace: timedelta = READER_GRACE_PERIOD) -> list[SupersededCommit]:
        """Compact appended batches into a few large files per month, then run ``expire_commits``."""
        fragmented_tables = [
            table
            for table in (self.archive, self.quarantine)
            if len(table.folders()) > 1
        ]
        if fragmented_tables:
            run_concurrently(
                self.spark, *(table.compact for table in fragmented_tables)
            )
        return expire_commits(self.spark, self.location, grace)

    def read(self) -> DataFrame:
        """Return all stored records with a ``verdict`` of 'archived' or their validation error."""
        archived = self.archive.read().withColumn("verdict", F.lit("archived"))
        return archived.unionByName(self.quarantine.read())

    def summary(self) -> DataFrame:
        """Count records, shops and late arrivals (landed in a later month) by month and verdict."""
        return (
            self.read()
            .groupBy(_PARTITION_COLUMN, "verdict")
            .agg(
                F.count("*").alias("records"),
                F.count_distinct("shop_id").alias("shops"),
                F.count_if(
                    to_month_start("landed_at") > F.col(_PARTITION_COLUMN)
                ).alias("late_records"),
            )
        )
