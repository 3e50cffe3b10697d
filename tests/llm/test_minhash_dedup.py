"""Tests for line and paragraph deduplication against brute force, and for LSH band recall."""

import re
from collections import defaultdict

import numpy as np
import pytest

from larder.llm.common import collisions
from larder.llm.common.tokens import find_words, hash_spans
from larder.llm.line_dedup import dedup_lines, drop_duplicate_lines
from larder.llm.minhash import compute_band_keys, tune_bands
from larder.llm.paragraph_dedup import dedup_paragraphs, winnow
from tests.llm import corpora, plain
from tests.llm.corpora import (
    replace_words,
    make_df,
    make_near_duplicates,
    edge_case_rows,
    random_words,
    text,
)
from tests.support.rows import assert_same_rows

NEAR_CERTAIN_PROBABILITY = 1 - 1e-7


def line_set(line):
    return plain.windows(line.strip().lower(), 7)


def paragraph_set(paragraph):
    return plain.word_shingles(paragraph, 5)


def find_shifted_passages(documents, ids):
    """Return the spans of winnowed windows that recur in different paragraphs or positions."""
    spans_by_passage = defaultdict(list)
    for doc_index, content in enumerate(documents):
        word_spans = [match.span() for match in re.finditer(rb"\S+", content)]
        data = np.frombuffer(content.lower(), np.uint8)
        starts, lengths, counts = find_words(data, np.array([0, len(data)]))
        for first, last, _ in zip(
            *winnow(hash_spans(data, starts, lengths), counts, 50)
        ):
            start, end = word_spans[first][0], word_spans[last][1]
            spans_by_passage[tuple(content[start:end].lower().split())].append(
                (doc_index, start, end)
            )

    def get_context(doc_index, start, end):
        content = documents[doc_index]
        before = content[:start].rpartition(b"\n")[2]
        after = content[end:].partition(b"\n")[0]
        lines = [before, *content[start:end].split(b"\n"), after]
        return tuple(tuple(line.lower().split()) for line in lines)

    repeated = [spans for spans in spans_by_passage.values() if len(spans) > 1]
    originals, duplicates = [], []
    for spans in (
        spans for spans in repeated if len({get_context(*span) for span in spans}) > 1
    ):
        first_spans = {
            span[0]: span
            for span in reversed(spans)
            if ids[span[0]] == ids[spans[0][0]]
        }
        originals += first_spans.values()
        duplicates += set(spans) - set(first_spans.values())

    covering_spans = []
    for doc_index, start, end in sorted(duplicates):
        if (
            len(covering_spans) > 1
            and covering_spans[-2][0] == doc_index
            and covering_spans[-2][2] >= start
        ):
            covering_spans.pop()
        covering_spans.append((doc_index, start, end))
    return originals + covering_spans


def deduplicate_similar_units(rows):
    """Return each row's ID and text after deduplicating paragraphs and passages by brute force."""
    distinct_rows = plain.sorted_distinct_documents(rows)
    documents = [(text or "").encode() for _, text in distinct_rows]
    units = [
        (*span, 0)
        for span in find_shifted_passages(documents, [n for n, _ in distinct_rows])
    ]
    for doc_index, content in enumerate(documents):
        units += [
            (doc_index, *match.span(), 1) for match in re.finditer(rb"[^\n]+", content)
        ]
    shingle_sets = {
        unit: paragraph_set(documents[unit[0]][unit[1] : unit[2]].decode())
        for unit in units
    }
    first_units = {}
    for unit in sorted(filter(shingle_sets.get, units)):
        first_units.setdefault(shingle_sets[unit], unit)
    roots = plain.component_roots(len(first_units), plain.links(list(first_units), 0.8))
    canonical_units = dict(
        zip(first_units, map(list(first_units.values()).__getitem__, roots))
    )

    keep_masks = [np.ones(len(content), bool) for content in documents]
    for doc_index, start, end, separator_length in filter(shingle_sets.get, units):
        canonical_doc, _, canonical_end, _ = canonical_units[
            shingle_sets[doc_index, start, end, separator_length]
        ]
        if doc_index != canonical_doc or start >= canonical_end:
            keep_masks[doc_index][start : end + separator_length] = False
    deduped_texts = {}
    for row, content, keep_mask in zip(distinct_rows, documents, keep_masks):
        remaining = bytes(np.frombuffer(content, np.uint8)[keep_mask]).decode()
        deduped_texts[row] = row[1] and (
            remaining if row[1].endswith("\n") else remaining.removesuffix("\n")
        )
    return [(row[0], deduped_texts[row]) for row in rows]


def mixed_rows():
    variants = make_near_duplicates("variants", 60, 120, most_edits=5)
    drift_words = random_words("drift", 200)
    texts = [
        f"{text(n, 25)}\n{line}\n\nShared footer {n % 2}"
        for n, line in enumerate(variants)
    ]
    texts += [
        " ".join(drift_words[start : start + 50]) + "\n" for start in range(0, 150, 3)
    ]
    texts += [f"{text('twice', 30)}\n  {text('twice', 30).upper()} \nend"]
    return [(i * 37 % 997, text) for i, text in enumerate(texts)] + edge_case_rows()


@pytest.mark.parametrize("size", [9, 45, 900])
def test_band_collision_rate_at_threshold_meets_recall_target(size):
    bands, rows_per_band = tune_bands(0.8, 0.995)
    assert 1 - (1 - 0.8**rows_per_band) ** bands >= 0.995
    hashes = np.random.default_rng(0).integers(0, 2**64, (4000, 2 * size), np.uint64)

    def get_band_keys(start):
        return compute_band_keys(
            hashes[:, start : start + size].ravel(),
            np.full(4000, size),
            bands,
            rows_per_band,
        )

    assert (get_band_keys(0) == get_band_keys(size // 9)).any(axis=1).mean() >= 0.99
    assert not (get_band_keys(0) == get_band_keys(size)).any()


def test_tune_bands_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.01, 0.999)


def test_line_dedup_matches_brute_force(spark):
    rows = mixed_rows()
    result_df = dedup_lines(
        make_df(spark, rows), recall=NEAR_CERTAIN_PROBABILITY
    ).select("doc_id", "text")
    assert_same_rows(result_df, plain.deduplicate_similar_lines(rows, line_set, 0.8))


def test_paragraph_dedup_matches_brute_force(spark):
    rows = mixed_rows()
    result_df = dedup_paragraphs(
        make_df(spark, rows), recall=NEAR_CERTAIN_PROBABILITY, passage_words=None
    )
    expected = plain.deduplicate_similar_lines(rows, paragraph_set, 0.8)
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_short_paragraph_and_passage_dedup_matches_brute_force(spark):
    short = "\n".join(text(f"short{i}", 15) for i in range(3))
    passage = text("passage", 200)
    long = text("long", 60_000)
    embedded = f"{text('a', 60)} {text('first', 70)} {text('b', 60)}"
    repeated = " ".join([text("c", 30), passage, text("d", 30), passage])
    rows = [
        (2001, short),
        (2002, short),
        (2003, repeated),
        (2004, embedded),
        (2004, embedded),
    ]
    rows += [(2005, long), (None, f"é {long[5000:9000]}\n{passage} z"), *mixed_rows()]
    rows += [(2006, f"{text('e', 80)} {'to and fro ' * 100}{text('f', 80)}")]
    actual = (
        dedup_paragraphs(make_df(spark, rows), recall=NEAR_CERTAIN_PROBABILITY)
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(actual, deduplicate_similar_units(rows))
    text_by_id = dict(actual)
    assert (text_by_id[2001], text_by_id[2002], text_by_id[2005]) == (short, "", long)
    assert (
        text_by_id[2003].startswith(repeated[: -len(passage)])
        and len(text_by_id[2003].split()) <= 280
    )
    assert 120 <= len(text_by_id[2004].split()) <= 140


def test_templated_lines_avoid_quadratic_comparisons_without_missing_duplicates(
    spark, monkeypatch
):
    pair_counts = []
    original_propose = collisions._propose
    prefix = text("template", 20)

    def count_pairs(tiles, *args, **kwargs):
        tile_sizes = tiles.groupBy("tile").count()
        pair_counts[-1] += (
            tile_sizes.selectExpr("sum(count * count DIV 2)").first()[0] or 0
        )
        return original_propose(tiles, *args, **kwargs)

    monkeypatch.setattr(collisions, "_propose", count_pairs)
    for count in (4000, 16_000):
        lines = [f"{prefix} {text(i, 6)}" for i in range(count)]
        lines += [f"{line} more" for line in lines[:50]]
        pair_counts.append(0)
        duplicates_df = (
            dedup_lines(make_df(spark, enumerate(lines)))
            .filter("text = ''")
            .select("doc_id")
        )
        assert_same_rows(duplicates_df, spark.range(count, count + 50))
    assert pair_counts[1] < 6 * pair_counts[0]


def test_removed_span_references_canonical_document(spark):
    long = random_words("long", 60_000)
    edited = " ".join(replace_words(long, range(0, 60_000, 50)))
    rows = [
        (7, "née\nsame line"),
        (9, "où\nSame line\nend"),
        (3, " ".join(long)),
        (4, edited),
    ]
    result_df = dedup_lines(
        corpora.with_clashing_columns(make_df(spark, rows), "removed")
    )
    removed = {
        row.doc_id: [tuple(span) for span in row.removed] for row in result_df.collect()
    }
    assert removed == {7: [], 9: [(4, 14, 7)], 3: [], 4: [(0, len(edited) + 1, 3)]}
    corpora.assert_clashing_columns_kept(result_df)


def test_drops_only_documents_emptied_by_dedup(spark):
    rows = [
        (1, "a line"),
        (2, "a line\n \na line"),
        (3, "a line\nits own"),
        (4, " "),
        (5, None),
    ]
    deduped_df = drop_duplicate_lines(make_df(spark, rows))
    assert_same_rows(deduped_df, [(1, "a line"), (3, "its own"), (4, " "), (5, None)])


def test_removes_embedded_duplicate_passages_and_preserves_surrounding_text(spark):
    def embed_passage(doc_id, seed):
        return [
            *random_words(f"before{doc_id}", 90 + doc_id),
            *random_words(seed, 50),
            *random_words(doc_id, 80),
        ]

    words_by_id = {
        doc_id: embed_passage(doc_id, f"passage{doc_id % 20}") for doc_id in range(60)
    }
    result_df = dedup_paragraphs(
        make_df(spark, ((n, " ".join(words)) for n, words in words_by_id.items()))
    )
    for row in result_df.collect():
        before = words_by_id[row.doc_id]
        after = row.text.split()
        if row.doc_id < 20:
            assert after == before and row.removed == []
        else:
            assert 40 <= len(before) - len(after) <= 50
            assert after[: 90 + row.doc_id] == before[: 90 + row.doc_id]
            assert after[-80:] == before[-80:]
            assert {span.kept_in for span in row.removed} == {row.doc_id % 20}


def test_paragraph_dedup_supports_blank_line_separator(spark):
    paragraph = f"{text('top', 15)}\n{text('bottom', 15)}"
    rows = [
        (1, paragraph),
        (2, f"title\n\n{paragraph.replace(chr(10), ' ')}"),
        *edge_case_rows()[:3],
    ]
    documents = corpora.with_clashing_columns(make_df(spark, rows))
    result_df = dedup_paragraphs(documents, separator="\n\n")
    assert_same_rows(
        result_df.select("doc_id", "text"), [rows[0], (2, "title"), *rows[2:]]
    )
    corpora.assert_clashing_columns_kept(result_df)


@pytest.mark.parametrize("operator", [dedup_lines, dedup_paragraphs])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_is_unchanged(spark, operator, rows):
    assert_same_rows(operator(make_df(spark, rows)).select("doc_id", "text"), rows)
