"""Product feeds: each shop's offers as UTF-8 JSON records with Portuguese keys.

A shop's feed is split into parts so that large feeds can be written and read in parallel. Each part
is a JSON array in the format the loader accepts. There are two storage layouts:

- ``Feed`` writes lines of ``{"shop_id": 7, "part": 0, "records": [...]}``, so small shops share
  files. Records are sorted by ``record_id`` if they have one, and by URL otherwise.
- ``FeedFiles`` writes each part to a separate file, as either a plain array or JSON Lines.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from larder.functions.numbers import is_finite
from larder.sources.schemas import FEED_FIELDS, FeedField
from larder.sources.table import Table
from larder.toolkit.filesystem import qualify_path, write_file_atomically
from larder.toolkit.relational import add_row_numbers, deduplicate_by_key
from larder.toolkit.scratch import materialize, scope

log = logging.getLogger(__name__)

RECORDS_PER_PART = 1000
RECORDS_PER_JSONL_FILE = 50_000

_RECORDS_PER_TASK = 250_000


class Feed:
    """All shops' feeds in one table. Every record includes every key, even if its value is null."""

    def __init__(
        self, spark: SparkSession, location: str, with_record_id: bool = False
    ):
        id_fields = (
            [FeedField("record_id", "record_id", "bigint")] if with_record_id else []
        )
        self.fields = id_fields + FEED_FIELDS
        fields_ddl = ", ".join(
            f"{field.key}: {field.data_type}" for field in self.fields
        )
        self.order = [field.column for field in id_fields] + ["url"]
        schema = f"shop_id bigint, part bigint, records array<struct<{fields_ddl}>>"
        self.table = Table(spark, location, schema, file_format="json")

    def replace(
        self, offers: DataFrame, records_per_line: int = RECORDS_PER_PART
    ) -> None:
        """Overwrite the feeds with ``offers``, which must be distinct and are scanned repeatedly."""
        with scope(offers.sparkSession):
            self.table.replace(
                _group_into_parts(offers, self.fields, self.order, records_per_line)
            )

    def as_files(self) -> DataFrame:
        """Return each line as a ``feed_files`` row. Timestamps only order a shop's parts."""
        lines = self.table.read().select("shop_id", "part", _serialize_body())
        file_id = F.xxhash64("shop_id", "part", "body").alias("file_id")
        return lines.select(
            file_id, "shop_id", _part_to_timestamp().alias("landed_at"), "body"
        )

    def read(self) -> DataFrame:
        """Return the current records with ``shop_id``, using the library's column names."""
        if not self.table.folders():
            log.warning("no feed has been written to %s", self.table.location)
        records = self.table.read().select("shop_id", F.inline("records"))
        return records.toDF("shop_id", *[field.column for field in self.fields])


class FeedFiles:
    """All shops' feeds, stored as files such as ``shop_id=7/part-0000000000.json``.

    Each export is written to a new directory and committed by listing its files in the
    ``manifest``. An interrupted export therefore leaves the previous one active, and readers never
    have to list a directory per shop.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = qualify_path(spark, str(location))
        schema = "shop_id bigint, part bigint, file string, size bigint"
        self.manifest = Table(spark, f"{self.location}/manifest", schema)

    def replace(
        self,
        records: DataFrame,
        records_per_file: int = RECORDS_PER_PART,
        line_wise: bool = False,
    ) -> None:
        """Overwrite the feeds with ``records``, deduplicated and sorted by ``record_id``.

        Writes JSON arrays, or JSON Lines with a ``.jsonl`` extension if ``line_wise`` is set.
        Records that share an id must be exact duplicates. The input is scanned several times.
        """
        location = self.location
        export_dir = f"export-{self.manifest.next_commit():010d}-{uuid.uuid4().hex[:8]}"
        prefix, separator, suffix = (
            (b"", b"\n", b"\n") if line_wise else (b"[", b",", b"]")
        )

        def write_part(entry: dict, json_records: list[bytes]) -> dict:
            content = prefix + separator.join(json_records) + suffix
            write_file_atomically(f"{location}/{entry['file']}", content)
            return entry | {"size": len(content)}

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entry, buffer = None, []
            for batch in batches:
                json_records = batch["text"].to_numpy(zero_copy_only=False).tolist()
                part_starts = np.flatnonzero(batch["file"].is_valid())
                entries = batch.drop_columns("text").take(part_starts)
                written = []
                offset = 0
                for start, next_entry in zip(part_starts, entries.to_pylist()):
                    written += (
                        [write_part(entry, buffer + json_records[offset:start])]
                        if entry
                        else []
                    )
                    entry, buffer, offset = next_entry, [], start
                buffer += json_records[offset:]
                yield pa.RecordBatch.from_pylist(written, arrow_schema)
            yield pa.RecordBatch.from_pylist(
                [write_part(entry, buffer)] if entry else [], arrow_schema
            )

        arrow_schema = to_arrow_schema(self.manifest.schema)
        extension = "jsonl" if line_wise else "json"
        file_path = F.format_string(
            f"{export_dir}/shop_id=%d/part-%010d.{extension}", "shop_id", "part"
        )
        json_col = F.to_json(
            F.struct(*map(_to_json_value, FEED_FIELDS)), {"ignoreNullFields": "false"}
        )
        columns = F.when(F.col("opens_part"), file_path).alias("file"), json_col.cast(
            "binary"
        ).alias("text")
        with scope(records.sparkSession):
            sorted_df = _sort_and_deduplicate_parts(records, records_per_file).select(
                "shop_id", "part", *columns
            )
            self.manifest.replace(
                sorted_df.mapInArrow(write_partition, self.manifest.schema)
            )

    def listing(self) -> DataFrame:
        """Return each current file's path (``source``), ``size`` and an ordering-only ``time``."""
        source = F.concat(F.lit(f"{self.location}/"), "file")
        files = self.manifest.read()
        return files.select(
            source.alias("source"), "size", _part_to_timestamp().alias("time")
        )


def _group_into_parts(
    offers: DataFrame,
    fields: Sequence[FeedField],
    sort_cols: Sequence[str],
    part_size: int,
) -> DataFrame:
    """Group each shop's sorted ``records`` into consecutive parts of at most ``part_size``."""
    record = F.struct(*map(_to_json_value, fields)).alias("record")
    records = offers.select("shop_id", F.struct(*sort_cols, record).alias("entry"))
    parts = _assign_parts(records, "entry", part_size).groupBy("shop_id", "part")
    return parts.agg(F.sort_array(F.collect_list("entry")).record.alias("records"))


def _sort_and_deduplicate_parts(records: DataFrame, part_size: int) -> DataFrame:
    """Return each ``part`` as contiguous, sorted, deduplicated rows within one partition.

    ``opens_part`` flags the first row of each part. Sorting makes duplicates adjacent, so dropping
    them needs no extra shuffle.
    """
    records = records.select(
        "shop_id", "record_id", *[field.column for field in FEED_FIELDS]
    )
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, records.count() // _RECORDS_PER_TASK)
    # Spark drops a constant ``part`` from the window key, so could not reuse a shuffle keyed on it.
    partition_cols = ["slot", "shop_id", "part"]
    window = Window.partitionBy(*partition_cols).orderBy("record_id")
    is_duplicate = F.lag("record_id").over(window).eqNullSafe(F.col("record_id"))
    return (
        _assign_parts(records, "record_id", part_size, has_copies=True)
        .withColumn("slot", F.xxhash64("shop_id", "part"))
        .repartition(num_partitions, "slot")
        .withColumns(
            {"opens_part": F.row_number().over(window) == 1, "repeats": is_duplicate}
        )
        .where("opens_part OR NOT repeats")
        .sortWithinPartitions(*partition_cols, "record_id")
    )


def _assign_parts(
    df: DataFrame, sort_col: str, part_size: int, has_copies: bool = False
) -> DataFrame:
    """Add a per-shop ``part`` number in ``sort_col`` order, with at most ``part_size`` rows each."""
    shop_counts = df.groupBy("shop_id").count()
    key_cols = ["shop_id", sort_col]
    large_shops = materialize(
        shop_counts.where(F.col("count") > part_size).select("shop_id")
    )
    numbered_df = df.join(large_shops, "shop_id", "left_anti").withColumn(
        "place", F.lit(0)
    )
    if not large_shops.isEmpty():
        large_feeds = df.join(large_shops, "shop_id", "left_semi")
        large_feeds = (
            deduplicate_by_key(large_feeds, key_cols) if has_copies else large_feeds
        )
        numbered_df = numbered_df.union(add_row_numbers(large_feeds, key_cols, "place"))
    return numbered_df.withColumn("part", F.expr(f"place DIV {part_size}")).drop(
        "place"
    )


def _serialize_body() -> Column:
    return F.to_json("records", {"ignoreNullFields": "false"}).alias("body")


def _part_to_timestamp() -> Column:
    return F.expr("timestampadd(SECOND, coalesce(part, 0), TIMESTAMP_NTZ '1970-01-01')")


def _to_json_value(field: FeedField) -> Column:
    """Alias the field's column to its JSON key. JSON has no infinity or NaN, so they become null."""
    value = F.col(field.column)
    if field.data_type == "double":
        value = F.when(is_finite(value), value)
    return value.alias(field.key)
