"""Scratch tables for intermediate results, stored in the cluster's shared checkpoint directory.

They survive executor loss, truncate the lineage of iterative jobs and give the planner accurate
size statistics. Every scratch directory gets a new random name from this module, and only those
directories are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from larder.toolkit import filesystem

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the enclosing ``scope`` (or else the application) ends."""
    parent = _scope_folder.get() or _get_application_folder(spark)
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the rows to a scratch table and read them back, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    return _write_and_read(rows, spark, new_temp_path(spark, "rows"))


class IterationCheckpointer:
    """Checkpoint the state of each iteration, keeping only the latest on disk."""

    def __init__(self):
        self._location = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows. The DataFrame returned by the previous call becomes unreadable."""
        spark = rows.sparkSession
        previous_location = self._location
        self._location = new_temp_path(spark, "state")
        state = _write_and_read(rows, spark, self._location)
        if previous_location:
            _delete_path(spark, previous_location)
        return state


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created inside the block."""
    scope_dir = new_temp_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_path(spark, scope_dir)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def _write_and_read(rows: DataFrame, spark: SparkSession, location: str) -> DataFrame:
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def _delete_path(spark: SparkSession, own_location: str) -> None:
    file_system, path = filesystem.resolve_hadoop_path(spark, own_location)
    file_system.delete(path, True)


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_dir(spark).rstrip("/")
    if parent not in _application_folders:
        app_dir = f"{parent}/larder-{uuid.uuid4().hex}"
        file_system, path = filesystem.resolve_hadoop_path(spark, app_dir)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_folders[parent] = app_dir
    return _application_folders[parent]
