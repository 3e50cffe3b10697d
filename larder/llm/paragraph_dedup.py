"""Remove near-duplicate paragraphs and repeated passages embedded in paragraphs.

Every paragraph, however short, is a unit for MinHash banding. A passage copied into the middle of a
longer paragraph does not make that paragraph a near-duplicate, so passages are added as extra
units. They go through the same banding, exact verification and connected components as paragraphs.

There are too many word windows to make each one a unit, so the window with the minimum hash is
selected from the overlapping windows in each range of text (winnowing; see Schleimer, Wilkerson and
Aiken, SIGMOD 2003). A selected window becomes a unit if it also occurs outside exact copies of its
paragraphs. Windows that repeat an earlier one are reduced to a minimal set covering the same text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common.arrays import (
    combine_hashes,
    mix,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_runs,
    window_hashes,
    sliding_argmin,
)
from larder.llm.common.batches import flatten_bytes, slice_text_rows
from larder.llm.common.frames import (
    DOC_KEY,
    checkpoint,
    select_keyed_texts,
    total_bytes,
    unwrap_rows,
)
from larder.llm.common.repeats import KeyArrays, find_repeated_keys
from larder.llm.common.spans import remaining_text, with_spans
from larder.llm.common.tokens import (
    BYTES_PER_WORD,
    find_words,
    hash_spans,
    lower_ascii,
    word_shingles,
)
from larder.llm.minhash import UnitSpec, find_duplicate_units
from larder.toolkit.relational import repartition_for_parsing


def dedup_paragraphs(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.998,
    passage_words: int | None = 50,
    separator: str = "\n",
) -> DataFrame:
    """Deduplicate similar paragraphs and passages, keeping the first one in the earliest document.

    Two units match if the Jaccard similarity of their word shingles (ASCII case-insensitive) is at
    least ``threshold``. Units shorter than one shingle only match identical units. Duplicate groups
    are the connected components of the matches. A pair at the threshold is found with probability
    ``recall``, and exact duplicates are always found. Paragraphs are split on ``separator``, which
    must be whitespace. Blank paragraphs are kept.

    A passage of ``passage_words`` words that also occurs earlier, in the same or another document,
    is removed, except for up to a fifth of that many words at either end. Passages up to a fifth
    shorter may also be removed. Pass None to remove only whole paragraphs.

    ``removed`` lists the spans as ``start`` and ``end`` byte offsets, with the ``doc_id`` of the
    earliest original in ``kept_in``. Null and empty texts are unchanged. Duplicate rows count as
    one document and get the same result; null ids sort last. Other columns pass through.
    """
    if not separator.encode().isspace():
        raise ValueError("paragraphs must be separated by white space")
    unit_spec = UnitSpec(separator, word_shingles, shingle_words)
    passages = None
    if passage_words:
        passages = checkpoint(
            _find_repeated_passages(
                select_keyed_texts(documents), unit_spec, passage_words
            )
        )
    spans = find_duplicate_units(documents, unit_spec, threshold, recall, passages)
    rows = with_spans(documents, _merge_overlapping_spans(spans))
    return unwrap_rows(
        rows, {"text": remaining_text(separator), "removed": F.col("spans")}
    )


def winnow(
    word_hashes: np.ndarray, word_counts: np.ndarray, passage_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select windows by winnowing and return their first word index, last word index and hash.

    ``word_counts`` gives the number of ``word_hashes`` in each text. Every run of ``passage_words``
    words contains a selected window, and identical runs select the same one.
    """
    window_words = passage_words - passage_words // 5
    hashes = window_hashes(word_hashes, window_words)
    passage_starts = ranges(
        lengths_to_offsets(word_counts)[:-1],
        np.maximum(word_counts - passage_words + 1, 0),
    )
    selected = sliding_argmin(hashes, passage_words - window_words + 1)[passage_starts]
    first_word = selected[find_runs(selected)[0]].astype(np.int64)
    return first_word, first_word + (window_words - 1), mix(hashes[first_word])


def _find_repeated_passages(
    texts: DataFrame, unit_spec: UnitSpec, passage_words: int
) -> DataFrame:
    """Find winnowed windows that also occur outside the same position in identical paragraphs."""

    def extract_window_keys(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.RecordBatch, KeyArrays]]:
        for row_slice in slice_text_rows(batch["text"]):
            paragraphs, row_idx, paragraph_starts = unit_spec.cut(
                batch["text"][row_slice]
            )
            data, offsets = flatten_bytes(paragraphs)
            starts, lengths, word_counts = find_words(data, offsets)
            word_hashes = hash_spans(lower_ascii(data), starts, lengths)
            paragraph_idx = lengths_to_parent_indices(word_counts)
            first, last, keys = winnow(
                word_hashes, np.bincount(row_idx[paragraph_idx]), passage_words
            )

            # Fingerprint each window's context within its paragraphs using prefix sums of hashes.
            prefix_sums = lengths_to_offsets(
                combine_hashes(
                    word_hashes, ranges(0, word_counts).view(np.uint64)
                ).view(np.int64)
            )
            boundary_sums = prefix_sums[lengths_to_offsets(word_counts)]
            prefix_hash = (
                prefix_sums[first] - boundary_sums[paragraph_idx[first]]
            ).view(np.uint64)
            context_hash = (
                boundary_sums[paragraph_idx[last] + 1]
                - boundary_sums[paragraph_idx[first]]
            ).view(np.uint64)
            starts = starts + (paragraph_starts - offsets[:-1])[paragraph_idx]
            locations = {
                "owner": row_idx[paragraph_idx[first]],
                "start": starts[first].astype(np.int32),
                "length": (starts[last] + lengths[last] - starts[first]).astype(
                    np.int32
                ),
            }
            key_arrays = {
                name: np.tile(values, 2) for name, values in locations.items()
            }
            key_arrays["key"] = np.concatenate(
                [
                    keys,
                    mix(
                        combine_hashes(combine_hashes(keys, prefix_hash), context_hash)
                    ),
                ]
            )
            key_arrays["length"][len(keys) :] = 0
            key_arrays["mark"] = np.asarray(batch["id"][row_slice])[key_arrays["owner"]]
            yield batch.select(DOC_KEY)[row_slice], key_arrays

    def select_passage_spans(doc_keys: pa.Table, key_arrays: KeyArrays) -> pa.Table:
        # If a window's context key is also repeated, it sorts directly before its content key.
        order = np.lexsort(
            (key_arrays["length"], key_arrays["start"], key_arrays["owner"])
        )
        run_starts, run_lengths = find_runs(
            key_arrays["owner"][order], key_arrays["start"][order]
        )
        context_idx, content_idx = (
            order[run_starts],
            order[run_starts + run_lengths - 1],
        )
        content_idx = content_idx[
            (run_lengths == 1)
            | (key_arrays["count"][context_idx] < key_arrays["count"][content_idx])
        ]
        doc_idx, start, length, key_code, first_doc_id = (
            key_arrays[name][content_idx].astype(np.int64)
            for name in "owner start length code mark".split()
        )
        key_order = np.lexsort((start, key_code, doc_idx))
        selected = np.zeros(len(content_idx), bool)
        selected[key_order[find_runs(doc_idx[key_order], key_code[key_order])[0]]] = (
            True
        )
        selected &= first_doc_id == np.asarray(doc_keys["id"])[doc_idx]
        duplicate_idx = np.flatnonzero(~selected)
        packed_start = doc_idx << 32 | start
        selected[
            duplicate_idx[
                _find_minimal_cover(
                    packed_start[duplicate_idx], (packed_start + length)[duplicate_idx]
                )
            ]
        ] = True
        spans = {name: doc_keys[name].take(doc_idx) for name in DOC_KEY}
        return pa.table(spans | {"start": start, "end": start + length}).filter(
            selected
        )

    estimated_keys = (
        4 * total_bytes(texts, "text") // (BYTES_PER_WORD * (passage_words // 5 + 2))
    )
    schema = "id long, version long, start long, end long"
    return find_repeated_keys(
        repartition_for_parsing(texts),
        DOC_KEY,
        estimated_keys,
        extract_window_keys,
        select_passage_spans,
        schema,
    )


def _find_minimal_cover(starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Return indices of the fewest spans with the same coverage. Both arrays must be ascending."""
    furthest_reachable = np.searchsorted(starts, ends, "right") - 1
    selected = []
    i = 0
    while i < len(starts):
        selected.append(i)
        i = max(furthest_reachable[i], i + 1)
    return selected


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", F.col("start") >= prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "run")
        .agg(
            *map(
                F.expr,
                ["min(start) AS start", "max(end) AS end", "min(kept_in) AS kept_in"],
            )
        )
        .drop("run")
    )
