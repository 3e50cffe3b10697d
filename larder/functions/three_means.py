"""Optimal split of a histogram into three ranges (one-dimensional k-means with k = 3)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def range_starts(bins: Column | str) -> Column:
    """Return the start bins of the second and third ranges, given sorted (bin, count, total) structs."""
    return F.arrow_udf(_split_batch, "array<bigint>")(bins)


def split(bins: list[dict]) -> list[int]:
    """Find the two split points that minimize squared error by exhaustive search.

    Requires at least three bins. The error is a constant minus the sum of total ** 2 / count over
    the three ranges, so the search maximizes that sum.
    """
    cumulative_counts = np.cumsum([0] + [item["count"] for item in bins])
    cumulative_totals = np.cumsum([0.0] + [item["total"] for item in bins])

    def compute_gain(start, end):
        return (cumulative_totals[end] - cumulative_totals[start]) ** 2 / (
            cumulative_counts[end] - cumulative_counts[start]
        )

    candidates = []
    for second_start in range(1, len(bins) - 1):
        third_starts = np.arange(second_start + 1, len(bins))
        gains = (
            compute_gain(0, second_start)
            + compute_gain(second_start, third_starts)
            + compute_gain(third_starts, len(bins))
        )
        candidates.append((gains.max(), second_start, third_starts[gains.argmax()]))
    _, second_start, third_start = max(candidates)
    return [bins[second_start]["bin"], bins[third_start]["bin"]]


def _split_batch(histograms: pa.Array) -> pa.Array:
    return pa.array(list(map(split, histograms.to_pylist())), pa.list_(pa.int64()))
