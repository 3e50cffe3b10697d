"""Batch and streaming readers for a folder of Parquet input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from larder.defaults import standard_basket, standard_url_rules
from larder.session import apply_defaults
from larder.sources import schemas
from larder.toolkit import filesystem
from larder.toolkit.relational import repartition_for_parsing

log = logging.getLogger(__name__)

_STANDARD_TABLES = {
    "basket_categories": standard_basket,
    "url_rules": standard_url_rules,
}


class Dataset:
    """Reads ``<folder>/<table>.parquet``, a file or a folder of files, with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str, files_per_batch: int = 1000):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")
        self.files_per_batch = files_per_batch

    def table(self, name: str) -> DataFrame:
        """Read a table. Missing basket or URL rule tables fall back to the standard ones."""
        location = f"{self.folder}/{name}.parquet"
        if name in _STANDARD_TABLES and not filesystem.exists(self.spark, location):
            log.info("%s is absent; using the standard table", location)
            return _STANDARD_TABLES[name](self.spark)
        return self.spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(location)

    def tables(self, *names: str) -> list[DataFrame]:
        """Read the named tables in the given order."""
        return [self.table(name) for name in names]

    def documents(self, name: str) -> DataFrame:
        """Read a table and repartition it for parsing its document bodies."""
        return repartition_for_parsing(self.table(name))

    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing and new files, up to ``files_per_batch`` per micro-batch."""
        reader = self.spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name])
        # By default Spark skips files more than a week older than the newest file it has seen.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a dataset folder in the given order."""
    return Dataset(spark, folder).tables(*names)
