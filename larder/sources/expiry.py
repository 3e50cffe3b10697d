"""Cleanup of commit folders superseded by table merges and overwrites.

A superseded folder is retained for a grace period, since an in-flight reader may still be using it.
``expire_commits`` deletes it later, but only if the current process wrote it. This covers the jobs
that accumulate such folders (streams and repeated batch loads) and ensures that a mistyped location
cannot delete unrelated files. Folders from other runs are only reported, by
``list_superseded_commits``, and must be deleted by their owner.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from larder.sources.table import OWN_COMMITS, Table
from larder.toolkit import filesystem

READER_GRACE_PERIOD = timedelta(hours=1)


@dataclass(frozen=True)
class SupersededCommit:
    """A table commit whose ``folder`` new readers no longer use, superseded at time ``since``."""

    table: str
    commit: int
    folder: str
    since: datetime


def list_superseded_commits(
    spark: SparkSession, location: str, grace: timedelta = READER_GRACE_PERIOD
) -> list[SupersededCommit]:
    """List commits superseded at least ``grace`` ago in all tables at or under ``location``."""
    tables = _list_table_locations(spark, str(location).rstrip("/"))
    return [
        entry
        for table in tables
        for entry in _list_superseded_in_table(spark, table, grace)
    ]


def expire_commits(
    spark: SparkSession, location: str, grace: timedelta = READER_GRACE_PERIOD
) -> list[SupersededCommit]:
    """Delete the superseded commits written by this process, and return them.

    Table contents are unaffected, even if this is interrupted. A DataFrame read from a
    table more than ``grace`` ago may no longer be usable.
    """
    prefix = f"{filesystem.qualify_path(spark, str(location))}/"
    removed = []
    for table, own_commits in list(OWN_COMMITS.items()):
        if f"{table}/".startswith(prefix):
            for entry in _list_superseded_in_table(spark, table, grace):
                if entry.commit in own_commits:
                    file_system, commit_path = filesystem.resolve_hadoop_path(
                        spark, entry.folder
                    )
                    file_system.delete(commit_path, True)
                    own_commits.remove(entry.commit)
                    removed.append(entry)
    return removed


def _list_superseded_in_table(
    spark: SparkSession, location: str, grace: timedelta
) -> list[SupersededCommit]:
    """List superseded commits, each dated by the first completed commit that excluded it."""
    table = Table(spark, location, StructType())
    cutoff = datetime.now(timezone.utc) - grace
    active_commits, superseded = [], []
    for commit_number, folder in table.commits():
        is_complete, last_retained = table.look_up(commit_number)
        if is_complete and active_commits and active_commits[-1][0] > last_retained:
            superseded_at = filesystem.get_modification_time(
                spark, f"{folder}/_SUCCESS"
            )
            if grace and superseded_at > cutoff:
                break
            while active_commits and active_commits[-1][0] > last_retained:
                superseded.append(
                    SupersededCommit(location, *active_commits.pop(), superseded_at)
                )
        active_commits.append((commit_number, folder))
    return sorted(superseded, key=lambda entry: entry.commit)


def _list_table_locations(spark: SparkSession, location: str) -> Iterator[str]:
    """Recursively yield ``location`` and subfolders, except commits, partitions and checkpoints."""
    yield location
    for name in filesystem.children(spark, location, folders_only=True):
        if "=" not in name and name != "checkpoint":
            yield from _list_table_locations(spark, f"{location}/{name}")
