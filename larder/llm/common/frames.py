"""Helpers for keying documents, joining results back to them, and checkpointing DataFrames."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import apply_defaults
from larder.toolkit import scratch

# Composite key that identifies documents and defines their sort order.
DOC_KEY = ["id", "version"]
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's default config and cap the size of Arrow batches sent to Python."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 << 20))
    return apply_defaults(spark)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return prepare(spark).read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns: the id (``NULL_ID_SENTINEL`` if null) and a text hash."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("version")]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the ``DOC_KEY`` and ``text`` columns."""
    return documents.select(*key_columns(), text_or_empty().alias("text"))


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Add ``DOC_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*key_columns(), F.struct("*").alias("row"))


def unwrap_rows(
    df: DataFrame, result_columns: dict[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct. Result columns replace same-named fields or are appended."""
    fields = df.schema["row"].dataType.names
    columns = {name.lower(): (name, F.col("row")[name]) for name in fields}
    columns |= {name: (name, value) for name, value in (result_columns or {}).items()}
    return df.select(*(value.alias(name) for name, value in columns.values()))


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files, and read it back."""
    return _write(df, scratch.new_temp_path(df.sparkSession, "corpus"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's checkpoints on exit, except the one written by the yielded function."""
    result_path = scratch.new_temp_path(prepare(spark), "result")
    with scratch.scope(spark):
        yield lambda df: _write(df, result_path)


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
