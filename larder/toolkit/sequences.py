"""Skew-safe lag/lead, running aggregates and exact medians within groups of any size.

A window function sorts each group in a single task, which stalls the job when one listing, city or
category holds a large share of the rows. ``OrderedGroups`` detects these hot groups and splits them
into slices along their sort order. Each slice gets one extra row that summarizes the preceding (or
following) slices, so windows over the slices give exactly the same result as one over the group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.toolkit.scratch import materialize

HOT_GROUP_ROWS_KEY = "spark.larder.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 500_000
_SLOTS_PER_PARTITION = 8


@dataclass(frozen=True)
class WindowFeature:
    """A lag, a lead, or an aggregate over the preceding or following rows of a group."""

    value: Column
    ahead: bool
    aggregate: Callable[[str], Column] | None = None


def lag_struct(*columns: str) -> WindowFeature:
    """Select the previous row's columns as a struct; null for the first row."""
    return WindowFeature(F.struct(*columns), ahead=False)


def lead_struct(*columns: str) -> WindowFeature:
    """Select the next row's columns as a struct; null for the last row."""
    return WindowFeature(F.struct(*columns), ahead=True)


def aggregate_preceding(
    aggregate: Callable[[str], Column], value: Column
) -> WindowFeature:
    """Compute the sum, min or max over all preceding rows; null for the first row."""
    return WindowFeature(value, ahead=False, aggregate=aggregate)


def aggregate_following(
    aggregate: Callable[[str], Column], value: Column
) -> WindowFeature:
    """Compute the sum, min or max over all following rows; null for the last row."""
    return WindowFeature(value, ahead=True, aggregate=aggregate)


class OrderedGroups:
    """Skew-safe windows over ``df``, partitioned by ``key`` and sorted by ``order_by``.

    ``slice_expr`` must be non-decreasing in ``order_by``, like a timestamp truncated to the hour.
    The constructor scans the key columns once, and the instance can then be reused for any
    DataFrame derived from the same groups. If ``df`` is pre-aggregated, ``weight`` names the column
    holding the number of rows that each row represents.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        slice_expr: Column,
        weight: str | None = None,
    ):
        self.key = list(key)
        self.order = list(order_by)
        self._slice_of = slice_expr
        self._is_hot = detect_hot_groups(df, key, weight)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key if no group is hot, so that finer aggregations reuse the shuffle."""
        return df.repartition(*self.key) if self._is_hot is None else df

    def annotate(self, df: DataFrame, **features: WindowFeature) -> DataFrame:
        """Add a column for each window feature. The sort key must be unique within a group."""
        value_cols = {name: feature.value for name, feature in features.items()}
        if self._is_hot is None:
            return _apply_window_features(
                df.withColumns(value_cols), features, self.key, self.order
            )

        sliced = materialize(df).withColumns(
            {**value_cols, "_slice": F.when(self._is_hot, self._slice_of)}
        )
        summaries = (
            sliced.filter(self._is_hot)
            .groupBy(*self.key, "_slice")
            .agg(
                *[
                    self._summarize(name, feature).alias(name)
                    for name, feature in features.items()
                ]
            )
        )
        carry_rows = _apply_window_features(
            summaries, features, self.key, ["_slice"]
        ).withColumn("_carried", F.lit(True))
        combined = sliced.unionByName(carry_rows, allowMissingColumns=True)
        return (
            _apply_window_features(
                combined,
                features,
                [*self.key, "_slice"],
                self.order,
                first=[F.desc("_carried")],
            )
            .filter(F.col("_carried").isNull())
            .drop("_slice", "_carried")
        )

    def _summarize(self, name: str, feature: WindowFeature) -> Column:
        if feature.aggregate:
            return feature.aggregate(name)
        boundary_agg = F.min_by if feature.ahead else F.max_by
        return boundary_agg(name, F.struct(*self.order))


def detect_hot_groups(
    df: DataFrame, key: Sequence[str], weight: str | None = None
) -> Column | None:
    """Return a predicate matching every group too large for one task, or None if there are none.

    Keys are counted in a fixed number of hash buckets, so very little data is shuffled. A bucket is
    hot if its row count exceeds both ``spark.larder.hotGroupRows`` and the average shuffle partition
    size. Small groups that hash to a hot bucket also match, which is harmless.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*key), F.lit(num_partitions * _SLOTS_PER_PARTITION))
    bucket_sizes = dict(
        df.groupBy(bucket).agg(F.sum(weight) if weight else F.count("*")).collect()
    )
    threshold = max(
        int(conf.get(HOT_GROUP_ROWS_KEY, str(_DEFAULT_HOT_GROUP_ROWS))),
        sum(bucket_sizes.values()) / num_partitions,
    )
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def price_band(column: str) -> Column:
    """Bucket a non-negative amount into logarithmic bands, each 0.1% wide."""
    return F.floor(F.log(F.col(column) + 1e-9) * 1000)


def exact_median_bounds(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` and the exact ``lower`` and ``upper`` median of positive values per key.

    Equal values are aggregated into counts before ranking, and no group is held in memory.
    """
    groups = OrderedGroups(df, key, [value_col], price_band(value_col))
    counts = groups.gather(df.select(*key, value_col)).groupBy(*key, value_col).count()
    ranked = groups.annotate(
        counts,
        below=aggregate_preceding(F.sum, F.col("count")),
        above=aggregate_following(F.sum, F.col("count")),
    )
    return (
        ranked.fillna(0, ["below", "above"])
        .filter("abs(below - above) <= count")
        .groupBy(*key)
        .agg(
            F.expr("max(below + count + above)").alias("count"),
            F.min(value_col).alias("lower"),
            F.max(value_col).alias("upper"),
        )
    )


def _apply_window_features(
    df: DataFrame,
    features: dict[str, WindowFeature],
    key: Sequence[str],
    order_by: Sequence[str],
    first: Sequence[Column] = (),
) -> DataFrame:
    """Replace each feature's column with its lag, lead or running aggregate within the partition."""
    window_cols = {}
    for name, feature in features.items():
        direction = F.desc if feature.ahead else F.asc
        window = Window.partitionBy(*key).orderBy(*first, *map(direction, order_by))
        if feature.aggregate:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            window_cols[name] = feature.aggregate(name).over(preceding_window)
        else:
            window_cols[name] = F.lag(name).over(window)
    return df.withColumns(window_cols)
