"""Relational helpers that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.toolkit.scratch import materialize


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows
    per key.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return top_n_per_key(df, key, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row per key with the highest values in the ``order_by`` columns."""
    return first_per_key(df, key, [F.desc(name) for name in order_by])


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are identical.

    This is faster than ``dropDuplicates`` on wide rows.
    """
    return first_per_key(df, key, key)


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition documents across all cores before parsing if at least half would be idle.

    Markup compresses so well that a few file splits can contain a lot of parsing work. Larger
    inputs are returned unchanged and parsed in the scan tasks.
    """
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() * 2 <= num_cores:
        return documents.repartition(num_cores)
    return documents


def skew_join(
    df: DataFrame, aggregated_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to one that was aggregated by the join key.

    Adaptive query execution splits a skewed partition only when both sides come directly from a
    shuffle. The aggregated side is already partitioned by the key and would skip its shuffle, so
    a rebalance hint forces one.
    """
    return df.join(aggregated_df.hint("rebalance"), list(key), how)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that later filters reuse its value instead of recomputing it."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must be unique.

    Range partitions are sorted in parallel, and only one count per shuffle partition is collected.
    The numbers depend only on the sort order, not on the input partitioning.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.max("_position")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    for partition_id, row_count, last_position in sorted(partition_stats):
        after += row_count
        offsets[partition_id] = after - last_position
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "_range")
    return sorted_df.withColumn(name, F.col("_position") + offset).drop(*position_cols)
