"""Tests for source mixing: targets against exact arithmetic, and output blocks and documents."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import mixing
from tests.llm import corpora, plain
from tests.llm.corpora import make_df
from tests.support.rows import assert_same_rows

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["big"] * 40 + ["b"] * 10 + ["é"] * 5 + [None] * 4 + ["Z", "", "null"]


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(plain.words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return sizes, targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = (
        " ".join(f"{n}:{word}" for word in range(rng.randint(1, 60)))
        for n in range(300)
    )
    rows = [(n, text, rng.choice(SOURCES)) for n, text in enumerate(texts)]
    rows.append((300, "\n\t".join(f"300:{word}" for word in range(5000)), "big"))
    return (
        rows
        + [(*row, "b") for row in corpora.edge_case_rows()]
        + [(2000, None, "wordless")]
    )


@pytest.fixture(scope="module")
def documents(spark, rows):
    return corpora.with_clashing_columns(
        make_df(spark, rows, SCHEMA), "weight", "offset"
    )


def make_mix_plan(documents, **options):
    weights = mixing.assign_cyclic_weights(documents, (5, 2, 1))
    return mixing.plan_mix(
        documents, weights, block_words=16, shard_blocks=20, **options
    )


@pytest.fixture(scope="module")
def mix(documents):
    return make_mix_plan(documents)


def test_each_source_meets_capped_target(mix, rows):
    (sizes, targets), sampled_counts, actual = (
        expected_targets(rows),
        Counter(),
        mix.taken().collect(),
    )
    assert (
        sum(0 < target == 3 * sizes[source] for source, target in targets.items()) > 1
    )
    assert_same_rows(
        (row[:2] for row in actual), [(n, len(plain.words(t))) for n, t, _ in rows]
    )
    for row in actual:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_sampled_word_counts_match_per_slot_counts(mix):
    position_counts = Counter()
    for slot in mix.slots.collect():
        position_counts.update(
            (slot.stream, 16 * slot.block + i) for i in range(slot.words)
        )
    expected = [
        (
            row.doc_id,
            sum(position_counts[row.stream, row.offset + i] for i in range(row.size)),
        )
        for row in mix.layout.collect()
    ]
    assert_same_rows(mix.taken().select("doc_id", "taken"), expected)


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix, documents):
    blocks, mixed_df = mixing.pack_blocks(documents, mix), mixing.materialize_mix(
        documents, mix
    )
    assert mixed_df.schema.names == documents.schema.names
    corpora.assert_clashing_columns_kept(mixed_df)
    blocks = blocks.collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in mixed_df.collect() for word in plain.words(row.text)
    )
    counts_by_doc = Counter(
        int(word.split(":")[0]) for word in word_counts.elements() if ":" in word
    )
    sampled_df = (
        mix.taken()
        .where("doc_id BETWEEN 0 AND 300 AND taken > 0")
        .select("doc_id", "taken")
    )
    assert counts_by_doc == dict(sampled_df.collect())
    assert max(count for word, count in word_counts.items() if ":" in word) == 3
    partial_block_counts = Counter(
        block.source for block in blocks if len(block.words) != 16
    )
    assert max(partial_block_counts.values()) <= 3
    assert sorted(block.shard * 20 + block.slot for block in blocks) == list(
        range(len(blocks))
    )


def test_shard_counts_have_multinomial_variance(mix):
    slots = mix.slots.toPandas()
    counts = (
        (slots.stream == slots.stream.mode()[0])
        .groupby(slots.shard)
        .sum()
        .to_numpy()[:-1]
    )
    share = counts.mean() / 20
    assert 0.5 < counts.var() / (20 * share * (1 - share)) < 1.7


def test_mix_depends_on_seed_but_not_partitioning(mix, documents):
    assert_same_rows(make_mix_plan(documents.repartition(5)).taken(), mix.taken())
    assert not make_mix_plan(documents, seed=1).taken().exceptAll(mix.taken()).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 97, 1024])
def test_permute_is_bijective_and_uncorrelated_with_input(spark, size):
    permuted_col = mixing.permute(F.col("id"), F.lit(size), F.lit(7))
    values = [value for (value,) in spark.range(size).select(permuted_col).collect()]
    assert sorted(values) == list(range(size))
    assert size < 97 or abs(np.corrcoef(values, range(size))[0, 1]) < 0.3


def test_query_plans_contain_no_python_udfs(mix, documents, capsys):
    mixing.pack_blocks(documents, mix).explain()
    mixing.materialize_mix(documents, mix).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("wordless", [[], [(1, None, None)]])
def test_corpus_without_words_yields_empty_sample(spark, wordless):
    sampled_df = make_mix_plan(make_df(spark, wordless, SCHEMA)).taken()
    assert_same_rows(sampled_df, [(1, 0, 0, 0.0, 0, None)] * len(wordless))
