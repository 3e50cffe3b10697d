"""Distributed breadth-first listing of a directory tree.

The directories at each depth are distributed across all cores before the next depth is listed, so
the work is spread out regardless of the tree's shape. Each individual directory is still listed by
a single task, since file systems cannot split a listing. Each level is materialized before use, so
losing an executor only requires relisting its directories, and later stages all see the same files.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.functions.shipping import register_pickle_by_value
from larder.toolkit.filesystem import resolve_arrow_path, qualify_path
from larder.toolkit.scratch import materialize

register_pickle_by_value(__name__)

_ENTRY_SCHEMA = "source string, size bigint, time timestamp_ntz, is_folder boolean"
_FOLDERS_PER_TASK = 2000
_MAX_BATCH_CHARS = 1 << 22


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list each file's path (``source``), ``size`` and modification ``time``.

    Hidden and empty files are included. The location may itself be a file. If it does not exist,
    it produces one row with a null size and time. A directory that cannot be opened due to
    permissions is listed as an empty file, so that downstream readers report it.
    """
    folders = spark.range(1).select(
        F.lit(qualify_path(spark, str(location))).alias("source")
    )
    levels, num_folders = [], 1
    while num_folders:
        num_partitions = max(
            min(num_folders, spark.sparkContext.defaultParallelism),
            num_folders // _FOLDERS_PER_TASK,
        )
        levels.append(
            materialize(
                flat_map_in_tasks(folders, _list_entries, _ENTRY_SCHEMA, num_partitions)
            )
        )
        folders = levels[-1].where("is_folder").select("source")
        num_folders = folders.count()
    return reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")


def flat_map_in_tasks(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Repartition rows that reference files, then flat-map ``func`` over them."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for row in (
            row
            for batch in batches
            for input_row in batch.to_pylist()
            for row in func(input_row)
        ):
            buffer.append(row)
            buffered_chars += sum(
                len(value) for value in row.values() if isinstance(value, str)
            )
            if buffered_chars >= _MAX_BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.repartition(num_partitions).mapInArrow(map_partition, schema)


def _list_entries(folder: dict) -> Iterator[dict]:
    """Yield a directory's entries, or the path itself if it is not a directory."""
    file_system, path = resolve_arrow_path(folder["source"])
    file_infos = [file_system.get_file_info(path)]
    if file_infos[0].type == fs.FileType.Directory:
        try:
            file_infos = file_system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
        except PermissionError:
            file_infos = [
                fs.FileInfo(path, fs.FileType.File, mtime=file_infos[0].mtime, size=0)
            ]
    for info in file_infos:
        yield {
            "source": folder["source"] + info.path[len(path) :],
            "size": info.size,
            "time": info.mtime,
            "is_folder": info.type == fs.FileType.Directory,
        }
