"""Tests for toxicity model training and held-out accuracy. The toxic phrases are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import queries, toxicity
from larder.llm.toxicity import Ftrl, drop_toxic, score_toxicity, train_toxicity
from tests.llm import corpora
from tests.llm.corpora import make_df, edge_case_rows
from tests.support.rows import assert_same_rows

LABEL_SCHEMA = "doc_id long, toxic int"
VOCABULARY = corpora.random_words("vocabulary", 500)


def make_labeled_example(doc_id):
    """Return (text, label). Some toxic and harmless phrases differ only in word order or distance."""
    rng = random.Random(doc_id)
    words = rng.choices(VOCABULARY, k=rng.randint(10, 80))
    filler = rng.choice(VOCABULARY)
    toxic = ["«GRÜMBOLD»", "wet sock", f"eat {filler} gravel"]
    harmless = ["sock wet", f"gravel {filler} eat", "wet", "eat", filler]
    label = int(doc_id % 4 == 0)
    words.insert(rng.randrange(len(words)), rng.choice(toxic if label else harmless))
    return " ".join(words), label


@pytest.fixture(scope="module")
def model(spark):
    documents = make_df(
        spark,
        [(n, make_labeled_example(n)[0]) for n in range(1500)] + edge_case_rows()[-5:],
    )
    labels = [(n, make_labeled_example(n)[1]) for n in range(1200)] + [
        (None, 1),
        (1201, None),
        (0, 1),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_SHARD_EXAMPLES", 400)
        clashing_df = corpora.with_clashing_columns(documents, "label", "toxic")
        return train_toxicity(clashing_df, make_df(spark, labels, LABEL_SCHEMA))


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out = make_df(
        spark, [(n, make_labeled_example(n)[0]) for n in range(2000, 2600)]
    )
    rows = score_toxicity(held_out, model).collect()
    assert (
        np.mean([row.predicted == make_labeled_example(row.doc_id)[1] for row in rows])
        >= 0.99
    )
    assert len(model.weights) < 100


def test_detects_toxic_word_at_end_of_long_document(spark, model):
    long_text = corpora.text("long", 100_000)
    documents = make_df(spark, [(1, long_text), (2, f"{long_text} grümbold")])
    assert_same_rows(drop_toxic(documents, model).select("doc_id"), [(1,)])


def test_edge_case_rows_score_low_and_preserve_columns(spark, model):
    documents = corpora.with_clashing_columns(make_df(spark, edge_case_rows()), "score")
    scored = score_toxicity(documents, model)
    assert [0 <= row.score < 0.3 for row in scored.collect()] == [True] * len(
        edge_case_rows()
    )
    corpora.assert_clashing_columns_kept(scored)
    assert_same_rows(drop_toxic(documents, model), documents)


@pytest.mark.parametrize(
    "labels", [[], [(1003, 0)], [(1000, 1), (1003, 0), (1004, 0), (1005, 0)]]
)
def test_training_handles_empty_or_uninformative_data(spark, labels):
    documents = make_df(spark, edge_case_rows())
    model = train_toxicity(
        documents, make_df(spark, labels, LABEL_SCHEMA), learner=Ftrl(epochs=1)
    )
    assert len({row.score for row in score_toxicity(documents, model).collect()}) == 1
    assert score_toxicity(make_df(spark, []), model).collect() == []


def test_single_update_matches_ftrl_formulas():
    learner, (z, n) = Ftrl(alpha=1, beta=1, l1=0.2, l2=0.5), np.zeros((2, 3))
    learner.learn(
        z, n, np.array([1, 0.2, 1]), pa.table({"label": [1], "coordinates": [[0, 1]]})
    )
    assert z == pytest.approx([-0.5, -0.1, 0]) and n == pytest.approx([0.25, 0.01, 0])
    assert learner.weights(z, n) == pytest.approx([0.3 / 2, 0, 0])


def test_repeated_updates_match_reference_ftrl():
    rng, (alpha, beta, l1, l2) = random.Random(0), (0.7, 1.3, 0.4, 0.2)
    scales = [rng.uniform(0.2, 2) for _ in range(12)]
    examples = [sorted(rng.sample(range(12), 4)) for _ in range(200)]
    labels = [int(0 in example or rng.random() < 0.1) for example in examples]
    z, n = [0.0] * 12, [0.0] * 12

    def weight(i):
        thresholded = z[i] - math.copysign(l1, z[i]) if abs(z[i]) > l1 else 0
        return -thresholded / ((beta + math.sqrt(n[i])) / alpha + l2)

    for features, label in zip(examples, labels):
        error = (
            1 / (1 + math.exp(-sum(weight(i) * scales[i] for i in features))) - label
        )
        for i in features:
            gradient = error * scales[i]
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / alpha
            z[i], n[i] = z[i] + gradient - sigma * weight(i), n[i] + gradient**2

    learner = Ftrl(alpha, beta, l1, l2, batch_size=1)
    state = np.zeros((2, 12))
    learner.learn(
        *state, np.array(scales), pa.table({"label": labels, "coordinates": examples})
    )
    assert learner.weights(*state) == pytest.approx([weight(i) for i in range(12)])


def test_word_seen_only_in_non_toxic_texts_can_lower_score(spark):
    texts = [(n, ["grumbold", "a word", "grumbold is slang"][n % 3]) for n in range(90)]
    labels = make_df(spark, [(n, int(n % 3 == 0)) for n in range(90)], LABEL_SCHEMA)
    model = train_toxicity(make_df(spark, texts), labels)
    scores = [
        row.score for row in score_toxicity(make_df(spark, texts[:3]), model).collect()
    ]
    assert scores[0] > 0.7 and scores[2] < 0.1


def test_toxicity_threshold_is_inclusive(spark, model):
    documents = make_df(spark, [(1, "wet")])
    score = score_toxicity(documents, model).first().score
    for threshold, expected_label in ((score, 1), (math.nextafter(score, 1), 0)):
        assert (
            score_toxicity(documents, model, threshold).first().predicted
            == expected_label
        )
        assert drop_toxic(documents, model, threshold).count() == 1 - expected_label


def test_held_out_labels_do_not_affect_scores(spark, sample_folder, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels = spark.read.parquet(f"{sample_folder}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        *(queries.toxicity_scores(spark, path) for path in (tmp_path, sample_folder))
    )
