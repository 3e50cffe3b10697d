"""File system helpers that use Hadoop on the driver and Arrow inside executor tasks."""

import re
import uuid
from datetime import datetime, timezone
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

from larder.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop file system and path for a location."""
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location with its scheme and absolute path, so it resolves the same on every node."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a location from ``qualify_path``."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )


def write_file_atomically(location: str, content: bytes) -> None:
    """Write a file to a location from ``qualify_path``, atomically even if the task runs twice."""
    file_system, path = resolve_arrow_path(location)
    file_system.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    file_system.move(temp_path, path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def children(
    spark: SparkSession, location: str, pattern: str = "*", folders_only: bool = False
) -> list[str]:
    """List the sorted entry names that match a glob pattern; empty if the directory is missing."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    glob_filter = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.GlobFilter")(
        pattern
    )
    entries = file_system.listStatus(path, glob_filter)
    return sorted(
        e.getPath().getName() for e in entries if not folders_only or e.isDirectory()
    )


def get_modification_time(spark: SparkSession, location: str) -> datetime:
    """Return a file's last modification time in UTC."""
    file_system, path = resolve_hadoop_path(spark, location)
    milliseconds = file_system.getFileStatus(path).getModificationTime()
    return datetime.fromtimestamp(milliseconds / 1000, timezone.utc)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.create(path).close()


def write_int(spark: SparkSession, location: str, number: int) -> None:
    """Write a single integer to a file, overwriting any existing content."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    stream.writeBytes(f"{number}\n")
    stream.close()


def read_int(spark: SparkSession, location: str) -> int | None:
    """Read an integer written by ``write_int``; return None if the file is missing or incomplete."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    try:
        stream = file_system.open(path)
        try:
            content = bytes(stream.readAllBytes())
        finally:
            stream.close()
    except Py4JJavaError as error:
        if not re.search(
            "EOF|Checksum|FileNotFound", error.java_exception.getClass().getName()
        ):
            raise
        return None
    return int(content) if content.endswith(b"\n") else None
