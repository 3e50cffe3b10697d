"""Corpus-wide near-duplicate line removal, keeping the first occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common.frames import unwrap_rows
from larder.llm.common.spans import remaining_text, with_spans
from larder.llm.common.tokens import WORD_PATTERN, character_shingles
from larder.llm.minhash import UnitSpec, find_duplicate_units
from larder.toolkit.relational import with_column_evaluated_once


def dedup_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 7,
    recall: float = 0.995,
) -> DataFrame:
    """Deduplicate similar lines, keeping each cluster's first line in the earliest document.

    Lines are split on ``\\n``, then trimmed and lowercased for comparison. Two lines match if the
    Jaccard similarity of their character shingles is at least ``threshold``, and clusters are the
    connected components of the matches. A pair at the threshold is detected with probability
    ``recall``, more similar pairs with higher probability, and exact duplicates always. A line
    shorter than a shingle only matches exact duplicates.

    Blank lines and null texts are preserved. If all of a document's lines are removed, its text is
    empty. ``removed`` lists each removed line's ``start`` and ``end`` byte offsets, with the
    ``doc_id`` of the retained line in ``kept_in``. Duplicate rows count as one document and are not
    deduplicated against each other; null ids sort last. Other columns pass through.
    """
    spans_df = _with_duplicate_spans(documents, threshold, shingle_chars, recall)
    return unwrap_rows(
        spans_df, {"text": remaining_text("\n"), "removed": F.col("spans")}
    )


def drop_duplicate_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 7,
    recall: float = 0.995,
) -> DataFrame:
    """Like ``dedup_lines``, but omit ``removed`` and drop documents left with no words.

    Documents that had no words in the input are kept.
    """
    spans_df = _with_duplicate_spans(documents, threshold, shingle_chars, recall)
    spans_df = with_column_evaluated_once(spans_df, "rest", remaining_text("\n"))
    spans_df = spans_df.filter(
        (F.size("spans") == 0) | F.col("rest").rlike(WORD_PATTERN)
    )
    return unwrap_rows(spans_df, {"text": F.col("rest")})


def _with_duplicate_spans(
    documents: DataFrame, threshold: float, shingle_chars: int, recall: float
) -> DataFrame:
    line_spec = UnitSpec("\n", character_shingles, shingle_chars)
    return with_spans(
        documents, find_duplicate_units(documents, line_spec, threshold, recall)
    )
