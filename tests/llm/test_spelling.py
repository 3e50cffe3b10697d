"""Tests for the gram index and spelling variants against brute force. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import gram_index, spelling
from larder.llm.gram_index import GramDictionary
from tests.llm import corpora
from tests.llm.corpora import make_df, edge_case_rows
from tests.support.rows import assert_same_rows


def single_edit_variants(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = product(splits, ["", *alphabet], (0, 1))
    return {
        prefix + inserted + suffix[n_deleted:]
        for (prefix, suffix), inserted, n_deleted in edits
    } - {word}


def expected_variants(words, min_length=6, min_count=5):
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbours = {}
    forms = {}
    for word, n in counts.items():
        neighbours[word] = sorted(
            single_edit_variants(word, alphabet) & counts.keys(),
            key=lambda w: (-counts[w], w),
        )
        if neighbours[word] and counts[neighbours[word][0]] >= 5 * n:
            forms[word] = neighbours[word][0]

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


def make_words_df(spark, words):
    return make_df(spark, [(word,) for word in words], "word string")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", max_size=12), min_size=1, max_size=12), st.integers(1, 4)
)
def test_single_edit_respects_gram_bound_and_leaves_a_shared_gram(words, threshold):
    padded = [f"\x02{word}\x03" for word in words]
    spans = (
        (w, start, n)
        for w in padded
        for n in range(2, 8)
        for start in range(len(w) - n + 1)
    )
    counts = Counter(word[start : start + size] for word, start, size in spans)
    dictionary = GramDictionary(gram for gram, n in counts.items() if n >= threshold)
    for variant in single_edit_variants(words[0], "abcd"):
        max_gram_length = min(len(variant), len(words[0])) // 2 + 1
        (grams, bound), (variant_grams, _) = (
            dictionary.decompose(w, max_gram_length) for w in (words[0], variant)
        )
        assert len(set(grams) - set(variant_grams)) <= bound and set(grams) & set(
            variant_grams
        )


def test_frequent_substrings_produce_longer_grams(spark):
    words_df = make_words_df(
        spark, [f"{a}{b}tion" for a, b in product("abcdefg", repeat=2)]
    )
    dictionary = gram_index.build_dictionary(words_df, longest_gram=4)
    assert dictionary.decompose("xytion", 4)[0] == [
        "\x02x",
        "xy",
        "yt",
        "tion",
        "ion\x03",
    ]
    assert (
        len(gram_index.build_dictionary(words_df, prune_below=1, max_grams=12).frequent)
        == 10
    )


@pytest.mark.parametrize("longest_list", [1, 12, 10_000])
def test_finds_all_one_edit_pairs_regardless_of_posting_list_limit(spark, longest_list):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé😀", [5, 3, 1, 1], k=n % 12)) for n in range(2500)}
    expected = [
        (a, b) for a in words for b in single_edit_variants(a, "abé😀") & words if a < b
    ]
    pairs_df = gram_index.find_one_edit_pairs(
        make_words_df(spark, [*words, "a", None]), longest_list=longest_list
    )
    assert_same_rows(pairs_df, expected)


def test_group_variants_handles_ties_chains_and_very_long_words(spark):
    long = "".join(corpora.random_words("long", 10_000))
    counts = {"colour": 125, "colous": 25, "colons": 5, "colors": 4, "color": 999}
    counts |= {
        "batter": 25,
        "butter": 25,
        "bitter": 5,
        "better": 6,
        "Élodie": 5,
        "élodie": 24,
    }
    counts |= {long: 25, long[:30_000] + long[30_001:]: 5}
    words_df = make_words_df(spark, [None, *Counter(counts).elements()])
    result_df = spelling.group_variants(
        corpora.with_clashing_columns(words_df, "n", "form", "root")
    )
    assert_same_rows(
        result_df,
        [
            ("colour", None, "colour", 125, 1, None),
            ("colous", "colour", "colour", 25, 2, 125),
            ("colons", "colous", "colour", 5, 1, 25),
            ("batter", None, "batter", 25, 3, None),
            ("butter", None, "butter", 25, 3, None),
            ("bitter", "batter", "batter", 5, 3, 25),
            ("better", None, "better", 6, 3, None),
            ("Élodie", None, "Élodie", 5, 1, None),
            ("élodie", None, "élodie", 24, 1, None),
            (long, None, long, 25, 1, None),
            (long[:30_000] + long[30_001:], long, long, 5, 1, 25),
        ],
    )


def test_group_variants_matches_brute_force(spark):
    rng = random.Random(2)
    texts = (
        "".join(rng.choices("abAÉ× 1ł", [9, 2, 1, 1, 1, 1, 1, 1], k=4000))
        for _ in range(60)
    )
    rows = [*enumerate(texts), *edge_case_rows()]
    tokens = (
        token
        for _, text in rows
        for token in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    )
    expected = expected_variants([token.encode().lower().decode() for token in tokens])
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    documents = corpora.with_clashing_columns(make_df(spark, rows), "word", "run")
    assert_same_rows(
        spelling.group_variants(spelling.extract_words(documents)), expected
    )


def test_handles_empty_input_and_rejects_invalid_dominance(spark):
    assert (
        spelling.group_variants(spelling.extract_words(make_df(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError, match="dominance"):
        spelling.group_variants(make_words_df(spark, []), dominance=1)
