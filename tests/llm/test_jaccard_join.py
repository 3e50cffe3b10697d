"""Tests for the n-gram Jaccard similarity join against a brute-force pairwise comparison."""

import pytest

from larder.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    find_similar_pairs,
)
from tests.llm import corpora, plain
from tests.llm.corpora import (
    replace_words,
    make_df,
    make_near_duplicates,
    edge_case_rows,
    random_words,
)
from tests.support.rows import assert_same_rows


def expected_components(rows, width, threshold):
    documents = plain.sorted_distinct_documents(rows)
    shingle_sets = [plain.word_shingles(text, width) for _, text in documents]
    roots = plain.component_roots(
        len(shingle_sets), plain.links(shingle_sets, threshold)
    )
    results = {
        row: (len(shingle_sets[i]), documents[roots[i]][0])
        for i, row in enumerate(documents)
    }
    return [(row[0], *results[row]) for row in rows]


def mixed_rows():
    drift_words = random_words("drift", 400)
    template = corpora.text("template", 90)
    texts = [
        *make_near_duplicates("group", 120, 150, most_edits=4),
        *(" ".join(drift_words[start : start + 100]) for start in range(0, 300, 5)),
        *(f"{template} {corpora.text(i, i % 15)}" for i in range(60)),
        *[corpora.text("copied", 30)] * 100,
    ]
    return [(i * 37 % 997, text) for i, text in enumerate(texts)] + edge_case_rows()


@pytest.mark.parametrize(
    "width, threshold, fragments", [(3, 0.9, 8), (5, 0.8, 1), (1, 0.5, 30)]
)
def test_components_match_brute_force(spark, width, threshold, fragments):
    rows = mixed_rows()
    result_df = jaccard_components(make_df(spark, rows), width, threshold, fragments)
    assert_same_rows(result_df, expected_components(rows, width, threshold))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short = random_words("short", 12)
    other = random_words("other", 11)
    long = random_words("long", 120_000)
    texts = [
        short,
        short[:11],
        other,
        other[:10],
        long,
        replace_words(long, range(0, 120_000, 100)),
    ]
    texts.append(long[:100_000] + random_words("tail", 20_000))
    result_df = jaccard_components(
        make_df(spark, enumerate(map(" ".join, texts))), 3, 0.9
    )
    shingle_counts = [10, 9, 9, 8, 119_998, 119_998, 119_998]
    assert_same_rows(result_df, zip(range(7), shingle_counts, [0, 0, 2, 3, 4, 4, 6]))


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark):
    texts = make_near_duplicates("pairs", 60, 40, most_edits=2)
    similarities = plain.links([plain.word_shingles(text, 3) for text in texts], 0.8)
    rows = [
        *enumerate(texts),
        (50, texts[3].upper()),
        (51, texts[3]),
        (51, texts[3]),
        (52, None),
    ]
    expected = [
        (a, b, float(similarity)) for (a, b), similarity in similarities.items()
    ]
    assert len(expected) > 40
    pairs_df = find_similar_pairs(make_df(spark, rows), 3, 0.8)
    assert_same_rows(pairs_df, [*expected, (3, 50, 1.0), (3, 51, 1.0)])


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    documents = corpora.with_clashing_columns(
        make_df(spark, edge_case_rows()), "fingerprint"
    )
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.schema.names == documents.schema.names
    expected_ids = [
        1000,
        1001,
        1002,
        1003,
        1005,
        1006,
        1008,
        1008,
        None,
        None,
        -(2**62),
        2**62,
    ]
    assert_same_rows(deduped_df.select("doc_id"), zip(expected_ids))
    corpora.assert_clashing_columns_kept(deduped_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_yields_singleton_components(spark, rows):
    assert_same_rows(
        jaccard_components(make_df(spark, rows)), [(n, 0, n) for n, _ in rows]
    )
