"""Persistent tables with atomic writes.

Spark's built-in append and overwrite modes leave partial output if a job fails while committing.
Here each write goes to a new numbered commit directory, and readers see only the directories that
are marked as complete. Data files are immutable, so a DataFrame is a snapshot of the table at read
time. A table supports only one writer at a time.

Recent commits are compacted once their combined size reaches that of the oldest among them. This
keeps the number of directories small regardless of the number of writes, and each row is rewritten
only a logarithmic number of times.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from larder.session import run_concurrently
from larder.toolkit import filesystem
from larder.toolkit.relational import first_per_key, deduplicate_by_key

# Commits written by this process, keyed by qualified table location. It may expire only these.
OWN_COMMITS: dict[str, set[int]] = defaultdict(set)

_COMMIT_PREFIX = "commit="
_COMMIT_KINDS = ("append", "replace", "merge")
_COMMIT_PATTERN = re.compile(f"{_COMMIT_PREFIX}[0-9]{{10}}-({'|'.join(_COMMIT_KINDS)})")
# Hint file that lets readers avoid listing every commit directory.
_LAST_COMMIT_FILE = "_last_commit"
# Marks a merge commit as complete and records the last commit that it does not supersede.
_MERGED_AFTER_FILE = "_merged_after"
_MAX_PRUNING_VALUES = 2000
_ROWS_PER_TASK = 250_000
# Shuffling this many stored keys is still cheaper than shuffling one full row.
_MAX_KEYS_PER_ROW = 10
# Consecutive ids go to the same task in runs of this length, as their rows compress well together.
_IDS_PER_RUN = 1024
_MERGED_FILE_BYTES = 64 << 20
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
    "parquet.block.size": str(16 << 20),
}


class Table:
    """A table at ``location``, consisting of the last completed overwrite and all later appends.

    Files are sorted by ``sort_by``, so filters on its first column can skip most row groups.
    ``compact_after`` is the minimum number of commits in an automatic compaction. ``compression``
    overrides the session's compression codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
        sort_by: Sequence[str] = (),
        compact_after: int = 8,
        compression: str | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = [partition_by] if partition_by else []
        self.file_format = file_format
        self.sort_by = list(sort_by)
        self.compact_after = compact_after
        self._options = _WRITE_OPTIONS | (
            {"compression": compression} if compression else {}
        )

    def folders(self) -> list[str]:
        """Return the active commit directories, oldest first, or [] if the table does not exist."""
        active_paths = []
        commit_number = self.next_commit() - 1
        while commit_number:
            path, commit_number = self.look_up(commit_number)
            active_paths += [path] if path else []
        return active_paths[::-1]

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally semi-joined with ``among`` on all of its columns.

        A nonexistent table reads as empty. ``among`` is evaluated several times, so it should be
        materialized.
        """
        if among is None:
            return self.read_folders(self.folders())
        return (
            self._near(among)
            .join(among, among.columns, "left_semi")
            .select(self.schema.names)
        )

    def read_folders(self, paths: list[str]) -> DataFrame:
        """Read the given commit directories."""
        if not paths:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(columns).limit(0)
        return self._reader().schema(self.schema).load(paths).select(self.schema.names)

    def missing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row per key not yet in the table. Rows sharing a key must be identical."""
        existing_df, _ = self._held(rows, key)
        return deduplicate_by_key(rows, key).join(existing_df, list(key), "left_anti")

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or with the given rows."""
        if not self.folders():
            self.replace(self.read_folders([]) if rows is None else rows)

    def append(self, rows: DataFrame, compact_fn: Callable | None = None) -> str:
        """Append the rows and return the commit directory they were written to.

        If this triggers a compaction, ``compact_fn`` can reduce the rows being compacted. It
        receives those rows and a flag indicating whether they make up the whole table.
        """
        commit_path = self._write(self._gather(self._conform(rows)), "append")
        self._merge_if_due(compact_fn)
        return commit_path

    def append_missing(
        self, rows: DataFrame, key: Sequence[str], counts: Counter | None = None
    ) -> None:
        """Append the ``missing`` rows, scanning the input several times but shuffling it only once.

        If ``counts`` gives the input row count for every partition, the input is scanned only
        once, or twice if those partitions already contain far more rows.
        """
        if self.partition_by:
            new_df = self._missing_in_ranges(rows, key, counts)
        else:
            new_df = self.missing(rows, key)
        self._write(self._conform(new_df), "append")
        self._merge_if_due()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with the rows, which may be derived from the table itself."""
        self._write(self._gather(self._conform(rows)), "replace")

    def compact(self) -> None:
        """Compact all active commits into one immediately."""
        self._merge(self.folders(), 0)

    def next_commit(self) -> int:
        """Return the next commit number. Numbers of incomplete commits are not reused."""
        last = filesystem.read_int(self.spark, self._hint_file())
        if last is None:
            return max((number for number, _ in self.commits()), default=0) + 1
        while any(
            filesystem.exists(self.spark, self._folder(last + 1, kind))
            for kind in _COMMIT_KINDS
        ):
            last += 1
        return last + 1

    def commits(self) -> list[tuple[int, str]]:
        """Return the number and path of every commit on disk, active or not, oldest first."""
        names = filesystem.children(self.spark, self.location, f"{_COMMIT_PREFIX}*")
        return [
            (_parse_commit_number(n), f"{self.location}/{n}")
            for n in names
            if _COMMIT_PATTERN.fullmatch(n)
        ]

    def look_up(self, commit_number: int) -> tuple[str | None, int]:
        """Return a commit's path (None if incomplete) and the last earlier commit to check."""
        append_path, replace_path, merge_path = (
            self._folder(commit_number, kind) for kind in _COMMIT_KINDS
        )
        if filesystem.exists(self.spark, f"{append_path}/_SUCCESS"):
            return append_path, commit_number - 1
        if filesystem.exists(self.spark, f"{replace_path}/_SUCCESS"):
            return replace_path, 0
        base_commit = filesystem.read_int(
            self.spark, f"{merge_path}/{_MERGED_AFTER_FILE}"
        )
        return (
            (None, commit_number - 1)
            if base_commit is None
            else (merge_path, base_commit)
        )

    def _folder(self, commit_number: int, kind: str) -> str:
        return f"{self.location}/{_COMMIT_PREFIX}{commit_number:010d}-{kind}"

    def _near(self, rows: DataFrame, counts: Counter | None = None) -> DataFrame:
        """Read the table, pruning partitions and row groups that cannot match ``rows``."""
        paths = self.folders()
        pruned_df = self.read_folders(paths)
        for name in [*self.partition_by, *self.sort_by[:1]]:
            if paths and name in rows.columns:
                if counts is not None and name in self.partition_by:
                    values = list(counts)
                else:
                    distinct = (
                        rows.select(name)
                        .distinct()
                        .limit(_MAX_PRUNING_VALUES + 1)
                        .collect()
                    )
                    values = [value for (value,) in distinct]
                if len(values) <= _MAX_PRUNING_VALUES and None not in values:
                    pruned_df = pruned_df.filter(F.col(name).isin(values))
        return pruned_df

    def _held(
        self, rows: DataFrame, key: Sequence[str], counts: Counter | None = None
    ) -> tuple[DataFrame, Counter]:
        """Return the existing rows that share a key with ``rows``, or a superset of them.

        An exact match needs a semi join, which scans ``rows``. If the pruned table is small
        relative to ``counts``, the join is skipped and the superset is returned with its own
        per-partition row counts.
        """
        pruned_df = self._near(rows, counts)
        if counts is not None:
            existing_counts = Counter(
                dict(pruned_df.groupBy(*self.partition_by).count().collect())
            )
            if existing_counts.total() <= _MAX_KEYS_PER_ROW * counts.total():
                return pruned_df.dropna(subset=list(key)), existing_counts
        return pruned_df.join(rows.select(*key), list(key), "left_semi"), Counter()

    def _missing_in_ranges(
        self, rows: DataFrame, key: Sequence[str], counts: Counter | None
    ) -> DataFrame:
        """Return the ``missing`` rows, in ranges that each span few partitions and sort in memory.

        Duplicates are identical in every column, so the shuffle that determines the file layout
        also co-locates each row with its duplicates and with any matching key in the table.
        """
        layout_cols = list(dict.fromkeys([*self.partition_by, *self.sort_by, *key]))
        incoming_df = self._conform(rows).withColumn("_is_new", F.lit(True))
        existing_df, existing_counts = self._held(rows, key, counts)
        existing_df = existing_df.select(*layout_cols, F.lit(False).alias("_is_new"))
        combined_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
        if counts is None:
            combined_df = combined_df.repartitionByRange(
                _num_tasks(rows.count()), *layout_cols
            )
        else:
            combined_df = self._deal(combined_df, key, counts + existing_counts)
            layout_cols = [*layout_cols, "_task"]
        return first_per_key(combined_df, layout_cols, ["_is_new"]).filter("_is_new")

    def _deal(self, rows: DataFrame, key: Sequence[str], counts: Counter) -> DataFrame:
        """Repartition by ``_task``, allocating tasks to each table partition by its row count.

        Tasks are assigned by key hash, avoiding the sampling scan that range partitioning needs.
        """
        id_cols = [
            name for name in key if isinstance(self.schema[name].dataType, IntegralType)
        ]
        hash_cols = [
            F.expr(f"{name} DIV {_IDS_PER_RUN}") if name in id_cols else name
            for name in key
        ]
        task_exprs, total_tasks = [], 0
        for value, count in counts.items():
            in_partition = F.col(self.partition_by[0]).eqNullSafe(value)
            num_tasks = _num_tasks(count)
            task_exprs.append(
                F.when(in_partition, total_tasks + F.pmod("_hash", F.lit(num_tasks)))
            )
            total_tasks += num_tasks
        return (
            rows.withColumn("_hash", F.hash(*hash_cols))
            .withColumn("_task", F.coalesce(*task_exprs, F.lit(0)))
            .drop("_hash")
            .repartitionById(max(total_tasks, 1), "_task")
        )

    def _merge_if_due(self, compact_fn: Callable | None = None) -> None:
        paths = self.folders()
        if len(paths) >= self.compact_after:
            sizes = [filesystem.size(self.spark, path) for path in paths]
            starts = range(len(paths) - self.compact_after + 1)
            if eligible := [
                start for start in starts if sizes[start] <= sum(sizes[start + 1 :])
            ]:
                self._merge(paths, eligible[0], compact_fn)

    def _merge(
        self, paths: list[str], start: int, compact_fn: Callable | None = None
    ) -> None:
        """Compact ``paths[start:]`` into one commit, preserving columns added by other writers."""
        df = self.read_folders(paths[start:])
        kind = "merge" if start else "replace"
        if has_files := bool(df.inputFiles()):
            stored_df = (
                self._reader().load(paths[start:], mergeSchema=True).drop("commit")
            )
            df = stored_df.unionByName(df.limit(0), allowMissingColumns=True)
        if has_files and self.partition_by and not (compact_fn or self.sort_by):
            commit_path = self._join_files(
                paths[start:], df.drop(*self.partition_by).schema, kind
            )
        else:
            df = compact_fn(df, start == 0) if compact_fn else df
            sort_cols = self.sort_by
            df = (
                df.repartitionByRange(*sort_cols) if sort_cols else df.hint("rebalance")
            )
            commit_path = self._write(self._gather(df), kind)
        if start:
            base_commit = _parse_commit_number(paths[start - 1])
            filesystem.write_int(
                self.spark, f"{commit_path}/{_MERGED_AFTER_FILE}", base_commit
            )

    def _join_files(self, paths: list[str], schema: StructType, kind: str) -> str:
        """Coalesce each partition's files into a few large ones, without a shuffle or a sort."""
        partition_paths = defaultdict(list)
        for path in paths:
            for name in filesystem.children(
                self.spark, path, f"{self.partition_by[0]}=*"
            ):
                partition_paths[name].append(f"{path}/{name}")

        def compact_partitions(names: list[str], commit_path: str) -> None:
            for name in names:
                size = sum(
                    filesystem.size(self.spark, path) for path in partition_paths[name]
                )
                df = (
                    self._reader()
                    .schema(schema)
                    .load(partition_paths[name])
                    .select(schema.names)
                )
                writer = df.coalesce(size // _MERGED_FILE_BYTES + 1).write
                writer.options(**self._options).save(
                    f"{commit_path}/{name}", self.file_format
                )

        num_threads = min(
            len(partition_paths), self.spark.sparkContext.defaultParallelism
        )
        partition_groups = [
            list(partition_paths)[i::num_threads] for i in range(num_threads)
        ]
        with self._commit(kind) as commit_path:
            run_concurrently(
                self.spark,
                *(
                    partial(compact_partitions, names, commit_path)
                    for names in partition_groups
                ),
            )
            filesystem.touch(self.spark, f"{commit_path}/_SUCCESS")
        return commit_path

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.file_format)
        return reader.options(basePath=self.location, mode="FAILFAST")

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks.

        The initial shuffle partition count is capped at the bypass merge threshold, so Spark
        writes shuffle output straight to disk. Above it, a task that has just sorted the rows
        would buffer them in memory a second time.
        """
        if not self.partition_by:
            return rows
        bypass_threshold = self.spark.conf.get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
        num_partitions = min(
            int(bypass_threshold),
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return rows.hint("rebalance", num_partitions, *self.partition_by)

    def _write(self, rows: DataFrame, kind: str) -> str:
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        with self._commit(kind) as commit_path:
            writer = rows.write.partitionBy(*self.partition_by).options(**self._options)
            writer.save(commit_path, self.file_format)
        return commit_path

    @contextmanager
    def _commit(self, kind: str) -> Iterator[str]:
        """Yield the next commit's directory, and record the commit in OWN_COMMITS on success."""
        commit_number = self.next_commit()
        if commit_number > self.compact_after or filesystem.exists(
            self.spark, self._hint_file()
        ):
            filesystem.write_int(self.spark, self._hint_file(), commit_number)
        yield self._folder(commit_number, kind)
        OWN_COMMITS[filesystem.qualify_path(self.spark, self.location)].add(
            commit_number
        )

    def _hint_file(self) -> str:
        return f"{self.location}/{_LAST_COMMIT_FILE}"


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the affected rows.

    Changes are appended to a change log and resolved to the latest per key on read or compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        partition_by: str | None = None,
        compact_after: int = 8,
    ):
        self.key = list(key)
        schema = f"{schema}, _commit int, _live boolean"
        self.changes = Table(
            spark,
            location,
            schema,
            partition_by,
            sort_by=key,
            compact_after=compact_after,
        )

    def read(
        self, among: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, applying filters before the change log is resolved.

        ``among`` holds the values to look up for a subset of the key columns. ``where`` is a
        predicate on the key or the partition column.
        """
        changes_df = self.changes.read(among)
        if where is not None:
            changes_df = changes_df.filter(where)
        if len(self.changes.folders()) > 1:
            changes_df = self._fold(changes_df, is_whole=True)
        return changes_df.drop("_commit", "_live")

    def upsert(self, rows: DataFrame, replacing: DataFrame | None = None) -> str:
        """Upsert ``rows``, and delete any keys in ``replacing`` that are not in ``rows``.

        Keys in ``rows`` must be unique. Returns the commit directory written in ``changes``.
        """
        changes_df = self._stamp(rows, live=True)
        if replacing is not None and self.changes.folders():
            changes_df = changes_df.unionByName(self._stamp(replacing, live=False))
        return self.changes.append(changes_df, self._fold)

    def _fold(self, changes: DataFrame, is_whole: bool) -> DataFrame:
        """Return the latest change per key.

        Tombstones must be kept unless ``is_whole``, since other commits may hold older changes.
        """
        latest_df = first_per_key(
            changes, self.key, [F.desc("_commit"), F.desc("_live")]
        )
        return latest_df.filter("_live") if is_whole else latest_df

    def _stamp(self, rows: DataFrame, live: bool) -> DataFrame:
        metadata_cols = {
            "_commit": F.lit(self.changes.next_commit()),
            "_live": F.lit(live),
        }
        return rows.withColumns(metadata_cols).select(self.changes.schema.names)


class NumberedTable(Table):
    """An append-only table with increasing ids. Corrections are stored in a separate table."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        owner: str,
        id_column: str,
    ):
        super().__init__(spark, location, schema, sort_by=[owner])
        self.id_column = id_column
        self.corrections = KeyedTable(
            spark, f"{location}/corrections", schema, [owner, id_column]
        )

    def widened(self, columns: str) -> "NumberedTable":
        """Return the same table with extra columns, which are null in rows from other writers."""
        schema = f"{self.schema.toDDL()}, {columns}"
        return NumberedTable(
            self.spark, self.location, schema, self.sort_by[0], self.id_column
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read with corrections applied. ``among`` may only use columns they never change."""
        base_df = super().read(among)
        if not self.corrections.changes.folders():
            return base_df
        corrections_df = self.corrections.read(among)
        return corrections_df.unionByName(
            base_df.join(corrections_df, self.id_column, "left_anti")
        )

    def highest_id(self) -> int:
        """Return the highest assigned id, or 0. Only the latest non-empty commit is scanned."""
        for path in reversed(self.folders()):
            (max_id,) = self.read_folders([path]).agg(F.max(self.id_column)).first()
            if max_id is not None:
                return max_id
        return 0


def publish(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with the rows and read it back."""
    table = Table(rows.sparkSession, location, rows.schema)
    table.replace(rows)
    return table.read()


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version of the table published at ``location``, such as a report."""
    paths = Table(spark, location, StructType()).folders()
    if not paths:
        raise FileNotFoundError(f"nothing is published at {location}")
    return spark.read.parquet(*paths)


def _num_tasks(rows: int) -> int:
    return max(math.ceil(rows / _ROWS_PER_TASK), 1)


def _parse_commit_number(commit_path: str) -> int:
    return int(commit_path.rpartition(_COMMIT_PREFIX)[2].partition("-")[0])
