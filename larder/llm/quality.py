"""Document quality filtering based on compression ratio bands.

The compression ratio of prose depends mostly on its length. Text far below the expected band is
repetitive, and text far above it is noise, such as encoded data. Fixed-size chunks are also
checked, since a repetitive half and a noisy half average out over the whole document.

Rows are evaluated map-side. The default bands are wide enough for prose in any language and can be
fitted to a corpus from a histogram of all its documents, so no text is shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common.arrays import (
    combine_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_runs,
    window_hashes,
)
from larder.llm.common.batches import columns_to_numpy, flatten_bytes, apply_in_slices
from larder.llm.common.frames import text_or_empty
from larder.llm.common.tokens import byte_table, find_words, flag_bytes, hash_spans

# (length in bytes, min ratio, max ratio) for prose, where the ratio is compressed size over
# uncompressed size at zstd level 3. Intermediate lengths are interpolated on a log scale.
PROSE_BANDS = (
    (64, 0.55, 1.25),
    (256, 0.42, 0.92),
    (1024, 0.34, 0.75),
    (4096, 0.27, 0.65),
    (16384, 0.22, 0.59),
    (65536, 0.19, 0.56),
    (1048576, 0.15, 0.54),
)
_COMPRESSION_LEVEL = 3
_REPEAT_WINDOW_WORDS = 3
# One band is fitted per half power of two in length, and each is split into finer length buckets.
_BANDS = 62
_CLASSES_PER_BAND = 32
_RATIO_STEPS = 500
_SYMBOL_BYTE_TABLE = byte_table(b"#*$%&|<>")
_CONTINUATION_BYTE_TABLE = byte_table(range(0x80, 0xC0))
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    + ", ratio double, low double, high double, n_chunks long, n_low long, n_high long"
)

Bands = Sequence[tuple[int, float, float]]


def evaluate_quality(
    documents: DataFrame,
    bands: Bands = PROSE_BANDS,
    chunk_bytes: int = 2048,
    max_outlier_fraction: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a trigram that occurs more than once in the text). ``base_failed``
    flags documents with too few words or too many repeated words.

    A document that passes those checks is kept if its ``compression_ratio`` is within the band for
    its length (inclusive) and ``n_odd_chunks``, the number of chunks outside the band for
    ``chunk_bytes``, is at most ``max_outlier_fraction`` of ``n_chunks``. The last chunk is aligned
    to the end of the text and may overlap the previous one. ``reason`` names the first failed rule.

    Null and empty texts get zero counts and a null ratio, and fail as too short. Ids are not read,
    and duplicate rows are preserved. Input columns with these names are overwritten.
    """

    @F.arrow_udf(_METRICS_SCHEMA)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda text_slice: _compute_metrics(text_slice, bands, chunk_bytes), texts
        )

    metrics = metrics_udf(text_or_empty())
    too_short = metrics.n_words < min_words
    too_many_repeats = (
        100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
    )
    n_outlier_chunks = metrics.n_low + metrics.n_high
    too_many_outliers = n_outlier_chunks > max_outlier_fraction * metrics.n_chunks
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(metrics.ratio < metrics.low, "repetitive")
        .when(metrics.ratio > metrics.high, "incompressible")
        .when(
            too_many_outliers & (metrics.n_low >= metrics.n_high), "repetitive_chunks"
        )
        .when(too_many_outliers, "incompressible_chunks")
    )
    return documents.withColumns(
        {name: metrics[name] for name in _COUNT_COLUMNS}
        | {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
            "compression_ratio": metrics.ratio,
            "n_chunks": metrics.n_chunks,
            "n_odd_chunks": n_outlier_chunks,
        }
    )


def fit_bands(
    documents: DataFrame, deviations: float = 4.0, min_margin: float = 0.08
) -> list[tuple[int, float, float]]:
    """Narrow ``PROSE_BANDS`` to fit a corpus, at the lengths where it has enough data.

    The lower bound is ``deviations`` robust standard deviations below the median ratio, with a
    margin of at least ``min_margin`` times the median. The upper margin is twice as wide, since
    names and numbers make valid text harder to compress. Length buckets are weighted equally so
    that a large group of duplicates cannot skew the fit. Null and empty texts are ignored.
    """

    @F.arrow_udf("long")
    def compressed_size(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        return pa.array(_compressed_sizes(data, offsets[:-1], offsets[1:]))

    length = F.octet_length(text_or_empty())
    length_bucket = F.floor((2 * F.log2(length) + 0.5) * _CLASSES_PER_BAND).alias(
        "fine"
    )
    ratio_bucket = F.round(
        compressed_size(text_or_empty()) / length * _RATIO_STEPS
    ).alias("step")
    histogram = (
        documents.filter(length > 0)
        .select(length_bucket, ratio_bucket)
        .groupBy("fine", "step")
        .count()
    )
    weight = F.col("count") / F.sum("count").over(Window.partitionBy("fine"))
    band = F.floor(F.col("fine") / _CLASSES_PER_BAND).alias("band")
    weighted = (
        histogram.withColumn("weight", weight)
        .groupBy(band, "step")
        .agg(F.sum("weight"))
    )
    band, ratio_bucket, weight = columns_to_numpy(weighted.toArrow(), *weighted.columns)

    fitted, ratio = [], ratio_bucket / _RATIO_STEPS
    for band_idx in range(_BANDS):
        knot = round(2 ** (band_idx / 2))
        low, high = band_limits(PROSE_BANDS, knot)
        in_band = (band == band_idx) & (low <= ratio) & (ratio <= high)
        if round(weight[in_band].sum()) >= _CLASSES_PER_BAND // 2:
            median = _weighted_median(ratio[in_band], weight[in_band])
            robust_std = 1.4826 * _weighted_median(
                np.abs(ratio[in_band] - median), weight[in_band]
            )
            margin = max(deviations * robust_std, min_margin * median)
            low, high = np.clip([median - margin, median + 2 * margin], low, high)
        fitted.append((knot, float(low), float(high)))
    return fitted


def band_limits(
    bands: Bands, lengths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum acceptable ratio for the given lengths in bytes."""
    knots, lows, highs = zip(*sorted(bands))
    log_lengths = np.log(np.maximum(lengths, 1))
    knots = np.log(knots)
    return np.interp(log_lengths, knots, lows), np.interp(log_lengths, knots, highs)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    # Round the weights so that ties do not depend on floating-point summation order.
    return np.quantile(
        values, 0.5, weights=np.round(weights * 1e9), method="inverted_cdf"
    )


def _compute_metrics(texts: pa.Array, bands: Bands, chunk_bytes: int) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    metrics = _compute_text_counts(data, offsets) | _compute_compression_stats(
        data, offsets, bands, chunk_bytes
    )
    return pa.record_batch(metrics).to_struct_array()


def _compute_text_counts(data: np.ndarray, offsets: np.ndarray) -> dict:
    def count_bytes(table: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(flag_bytes(data, table)), offsets)
        )

    starts, lengths, n_words = find_words(data, offsets)
    word_bytes = np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(n_words)])
    texts = (data[start:end].tobytes() for start, end in zip(offsets, offsets[1:]))
    return {
        "n_words": n_words,
        "word_chars": word_bytes - count_bytes(_CONTINUATION_BYTE_TABLE),
        "n_symbols": count_bytes(_SYMBOL_BYTE_TABLE),
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, texts), np.int64),
        "n_repeat_words": _count_repeat_words(
            hash_spans(data, starts, lengths), n_words
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeat_words(word_hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    doc_idx = lengths_to_parent_indices(n_words)
    starts = ranges(
        lengths_to_offsets(n_words)[:-1],
        np.maximum(n_words - _REPEAT_WINDOW_WORDS + 1, 0),
    )
    ngram_keys = combine_hashes(
        window_hashes(word_hashes, _REPEAT_WINDOW_WORDS)[starts],
        doc_idx[starts].view(np.uint64),
    )
    order = np.argsort(ngram_keys)
    _, ngram_counts = find_runs(ngram_keys[order])
    repeated_starts = starts[order[np.repeat(ngram_counts > 1, ngram_counts)]]
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW_WORDS)] = True
    return np.bincount(doc_idx[is_repeated], minlength=len(n_words))


def _compressed_sizes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL).compress
    view = memoryview(data)
    spans = zip(starts.tolist(), ends.tolist())
    return np.array([len(compress(view[start:end])) for start, end in spans], np.int64)


def _compute_compression_stats(
    data: np.ndarray, offsets: np.ndarray, bands: Bands, chunk_bytes: int
) -> dict:
    lengths = np.diff(offsets)
    ratios = _compressed_sizes(data, offsets[:-1], offsets[1:]) / np.maximum(lengths, 1)
    low, high = band_limits(bands, lengths)

    n_chunks = np.where(lengths > chunk_bytes, -(-lengths // chunk_bytes), 0)
    doc_idx = lengths_to_parent_indices(n_chunks)
    ends = np.minimum(
        offsets[doc_idx] + ranges(1, n_chunks) * chunk_bytes, offsets[doc_idx + 1]
    )
    chunk_ratios = _compressed_sizes(data, ends - chunk_bytes, ends) / chunk_bytes
    chunk_low, chunk_high = band_limits(bands, chunk_bytes)
    return {
        "ratio": pa.array(ratios, mask=lengths == 0),
        "low": low,
        "high": high,
        "n_chunks": n_chunks,
        "n_low": np.bincount(doc_idx[chunk_ratios < chunk_low], minlength=len(lengths)),
        "n_high": np.bincount(
            doc_idx[chunk_ratios > chunk_high], minlength=len(lengths)
        ),
    }
