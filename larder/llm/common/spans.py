"""Remove byte spans from documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common.frames import DOC_KEY, checkpoint, wrap_rows


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct with a sorted array of its ``spans``.

    The input ``spans`` has the ``DOC_KEY`` columns, ``start``, ``end`` and any additional columns.
    """
    span = F.struct(*spans.drop(*DOC_KEY).columns)
    spans_by_doc = checkpoint(
        spans.groupBy(*DOC_KEY).agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )
    joined = wrap_rows(documents).join(spans_by_doc, DOC_KEY, "left")
    return joined.select("row", F.coalesce("spans", F.array()).alias("spans"))


def remaining_bytes(separator: str = "") -> Column:
    """Return a struct of the ``bytes`` outside all spans and the number of ``gaps`` removed.

    Applies to the output of ``with_spans``. If the removal leaves a trailing ``separator`` that
    the original text did not end with, it is stripped too.
    """
    separator_bytes = separator.encode()

    @F.arrow_udf("bytes binary, gaps long")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        results = [
            _remove_spans(text or b"", zip(row_starts, row_ends), separator_bytes)
            for text, row_starts, row_ends in rows
        ]
        return pa.array(results, pa.struct({"bytes": pa.binary(), "gaps": pa.int64()}))

    text_bytes = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    has_spans = F.size("spans") > 0
    result = remove_spans_udf(F.when(has_spans, text_bytes), "spans.start", "spans.end")
    unchanged = F.struct(text_bytes.alias("bytes"), F.lit(0).cast("long").alias("gaps"))
    return F.when(has_spans, result).otherwise(unchanged)


def remaining_text(separator: str) -> Column:
    """Return the remaining bytes as a string, preserving nulls. Spans must not split characters."""
    return F.when(
        F.col("row.text").isNotNull(), remaining_bytes(separator).bytes.cast("string")
    )


def _remove_spans(text: bytes, spans, separator: bytes) -> tuple[bytes, int]:
    segments, cursor = [], 0
    for start, end in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    remaining = b"".join([*segments, text[cursor:]])
    return (
        remaining if text.endswith(separator) else remaining.removesuffix(separator)
    ), len(segments)
