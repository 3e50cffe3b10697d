"""Read JSON files from a landing directory into the schema of the matching input table.

Files are stored, at any depth, under partition directories such as ``shop_id=7`` or
``series_id=433``, unless the caller specifies a single shop or series for all of them. They are
loaded in timestamp order. A directory such as ``landed_at=2025-02-01T08%3A30`` or
``fetched_at=2025-02-25`` sets a timestamp that survives copying; otherwise the file's modification
time is used. A file's id is a hash of its modification time and its path (stored in ``source``), so
a corrected file is treated as a new one.

Every file produces a row, regardless of its name or size. A file that is empty, is not UTF-8, is
not JSON or has no shop or series id gets an empty body, which the loaders report as unreadable.
Spark's built-in sources skip empty and hidden files, so the tasks list and read files directly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.feeds import Feed, FeedFiles
from larder.sources.json_files import PART_BYTES, read_parts
from larder.sources.listing import list_files


def read_feed_folder(
    spark: SparkSession,
    location: str,
    shop_id: int | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read feed files, each containing offers as a JSON array or JSON Lines, as ``feed_files`` rows.

    Each file produces one row per ``part`` of about ``part_bytes``, so large files are read and
    parsed in parallel. The location may also be a single file, or the ``Feed`` or ``FeedFiles``
    output of a scrape or an export.
    """
    feed = Feed(spark, location)
    if feed.table.folders():
        owner_id = (
            F.col("shop_id") if shop_id is None else F.lit(shop_id).cast("bigint")
        )
        return feed.as_files().withColumn("shop_id", owner_id)
    export = FeedFiles(spark, location)
    listing = (
        export.listing() if export.manifest.folders() else list_files(spark, location)
    )
    owner_id = _owner_id(listing, location, "shop_id", shop_id)
    return read_parts(listing, part_bytes).select(
        _file_id().alias("file_id"),
        owner_id.alias("shop_id"),
        _file_timestamp("landed_at"),
        _validated_body(owner_id),
        "source",
        "part",
        "line_wise",
    )


def read_payload_folder(
    spark: SparkSession, location: str, series_id: int | None = None
) -> DataFrame:
    """Read saved responses from the inflation service as ``index_payloads`` rows."""
    listing = list_files(spark, location)
    owner_id = _owner_id(listing, location, "series_id", series_id)
    return read_parts(listing, part_bytes=None).select(
        _file_id().alias("payload_id"),
        owner_id.alias("series_id"),
        _file_timestamp("fetched_at"),
        _validated_body(owner_id),
        "source",
        F.lit(200).alias("status"),
    )


def _owner_id(
    files: DataFrame, location: str, key: str, explicit_id: int | None
) -> Column:
    if explicit_id is not None:
        return F.lit(explicit_id).cast("bigint")
    owner_id = _partition_value(key, "-?[0-9]+").try_cast("bigint")
    num_files, num_with_id = files.agg(F.count("time"), F.count(owner_id)).first()
    if num_files and not num_with_id:
        raise ValueError(
            f"put the files in {location} into {key}=<number> folders or give one"
        )
    return owner_id


def _file_timestamp(key: str) -> Column:
    partition_time = F.try_url_decode(_partition_value(key, "[^/]+")).try_cast(
        "timestamp_ntz"
    )
    return F.coalesce(partition_time, "time").alias(key)


def _partition_value(key: str, value_pattern: str) -> Column:
    """Extract the value from the innermost ``<key>=<value>`` partition directory."""
    return F.regexp_extract("source", f".*/{key}=({value_pattern})/", 1)


def _file_id() -> Column:
    return F.xxhash64("source", "time")


def _validated_body(owner_id: Column) -> Column:
    is_missing_owner = owner_id.isNull() & F.col("body").isNotNull()
    return F.when(is_missing_owner, "").otherwise(F.col("body")).alias("body")
