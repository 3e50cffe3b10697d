"""Tests for suffix sorting against ``sorted`` and substring dedup against a sliding-window scan."""

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.suffix_array import compute_lcp_array, sort_suffixes
from larder.llm.suffix_dedup import dedup_substrings
from tests.llm import corpora, plain
from tests.llm.corpora import make_df, edge_case_rows
from tests.support.rows import assert_same_rows

COLUMNS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=120).map(
    bytes
)


def expected_removals(rows, width):
    seen, results = set(), {}
    for row in plain.sorted_distinct_documents(rows):
        data = (row[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[row] = (
            len(data),
            removal_mask.count(b"x"),
            len(re.findall(b"x+", removal_mask)),
            kept_bytes,
        )
    return [(row[0], *results[row]) for row in rows]


@settings(max_examples=300, deadline=None, database=None)
@given(small_alphabet_bytes | st.binary(max_size=60), st.integers(1, 130))
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("width, hot_count", [(100, 128), (100, 4), (12, 8)])
def test_removals_match_sliding_window_scan(spark, width, hot_count):
    rng = random.Random(1)
    passage = corpora.text("passage", 40)
    texts = [
        *corpora.make_near_duplicates("group", 100, 20, most_edits=3),
        *(
            f"{corpora.text(n, 9)} {passage[n % 7 : 60 + 3 * n]} {n}é"
            for n in range(80)
        ),
        *("".join(rng.choices("ab", k=300)) for _ in range(5)),
        "a" * 20_000,
        "abc" * 50,
        "b" * (width + 1),
        "c" * width,
        "c" * (width - 1),
    ]
    rows = [(i * 37 % 997, text) for i, text in enumerate(texts)] + edge_case_rows()
    result_df = dedup_substrings(make_df(spark, rows), width, hot_count)
    assert_same_rows(result_df.select(*COLUMNS), expected_removals(rows, width))


def test_finds_duplicates_in_long_text_without_spanning_document_boundaries(spark):
    long = corpora.text("long", 100_000)
    split_text = corpora.text("halves", 40)[:160]
    rows = [
        (1, split_text[:80]),
        (2, split_text[80:]),
        (3, split_text),
        (4, long + long[8150:8250]),
    ]
    rows += [(5, long[-99:]), (6, long[300_000:400_000])]
    result_df = dedup_substrings(make_df(spark, rows)).select(
        "doc_id", "n_removed", "n_spans"
    )
    assert_same_rows(
        result_df,
        [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 100, 1), (5, 0, 0), (6, 10**5, 1)],
    )


def test_replaces_split_utf8_character_and_preserves_other_columns(spark):
    rows = [(1, "0123456789é"), (2, "0123456789è!"), (3, None)]
    result_df = dedup_substrings(
        corpora.with_clashing_columns(make_df(spark, rows), "N_Spans"), 10
    )
    expected = [(1, "0123456789é", 0), (2, "�!", 1), (3, None, 0)]
    assert_same_rows(result_df.select("doc_id", "text", "n_spans"), expected)
    corpora.assert_clashing_columns_kept(result_df)


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(make_df(spark, [])).collect() == []
