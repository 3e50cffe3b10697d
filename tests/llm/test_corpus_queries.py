"""Tests for the predefined corpus queries and the pipeline, on sample data and edge cases."""

import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm import queries
from tests.conftest import CLUSTER_LIKE_CONF
from tests.llm import corpora, plain
from tests.llm.corpora import make_df, read_rows
from tests.llm.plain import sha256
from tests.llm.test_minhash_dedup import line_set, deduplicate_similar_units
from tests.llm.test_mixing import expected_targets
from tests.llm.test_neighbours import brute_force_knn
from tests.llm.test_quality import COUNT_COLUMNS, expected_counts, expected_verdict
from tests.llm.test_suffix_dedup import expected_removals
from tests.support.rows import assert_same_rows, settings

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(sample_folder):
    return read_rows(sample_folder, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
    ],
    ids=["components", "warc"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_folder}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, sample_folder).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_substring_dedup_matches_sliding_window_scan(spark, sample_folder, texts):
    expected = [(*row[:-1], sha256(row[-1])) for row in expected_removals(texts, 100)]
    assert_same_rows(queries.deduplicated_substrings(spark, sample_folder), expected)


def test_paragraph_dedup_removes_repeated_passages_and_preserves_clean_documents(
    spark, sample_folder, texts
):
    def find_ids_with_repeated_ngrams(width):
        seen, doc_ids = set(), set()
        for doc_id, text in sorted(texts):
            words = plain.words(text.lower())
            for ngram_hash in map(
                hash, zip(*(words[start:] for start in range(width)))
            ):
                if ngram_hash in seen:
                    doc_ids.add(doc_id)
                seen.add(ngram_hash)
        return doc_ids

    first_doc_by_hash, copied_ids = {}, set()
    for doc_id, text in sorted(texts):
        passage_hashes = {
            hash(passage)
            for passage in plain.word_shingles(text, 50)
            if len(passage) == 50
        }
        copied_ids |= {
            doc_id
            for h in passage_hashes
            if first_doc_by_hash.setdefault(h, doc_id) != doc_id
        }
    rows = queries.deduplicated_paragraphs(spark, sample_folder).collect()
    original_texts = dict(texts)
    assert all(
        row.has_duplicates == (row.text != original_texts[row.doc_id]) for row in rows
    )
    assert (
        set()
        < copied_ids
        <= {row.doc_id for row in rows if row.n_long_removed}
        <= find_ids_with_repeated_ngrams(10)
    )
    assert_same_rows((row[:2] for row in rows), deduplicate_similar_units(texts))


def test_line_dedup_leaves_no_duplicate_lines(spark, sample_folder, texts):
    rows = queries.deduplicated_lines(spark, sample_folder).collect()
    before = Counter(
        line for _, text in texts for line in text.split("\n") if line.strip()
    )
    after = Counter(
        line for row in rows for line in row.text.split("\n") if line.strip()
    )
    assert set(after.values()) == {1} and 0.9 * len(before) < len(after) < len(before)
    assert before.total() - after.total() == sum(row.n_removed_lines for row in rows)
    expected = plain.deduplicate_similar_lines(
        texts, line_set, 0.8, plain.links_by_rare_elements
    )
    assert_same_rows((row[:2] for row in rows), expected)


def test_nearest_neighbours_meet_recall_target(spark, data_root):
    folder = str(data_root / "sf0.1")
    ids, points = zip(*sorted(read_rows(folder, "embeddings", "vec_id", "embedding")))
    assert list(ids) == list(range(len(ids)))
    expected = {
        (n, neighbour)
        for n in ids[::100]
        for neighbour in brute_force_knn(np.array(points), n, 10)[0]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, folder).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_token_digests_match_tokenizers_library(spark, sample_folder, texts, tokenizer):
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_folder), expected)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = dict(read_rows(folder, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[0, 1])


def test_source_mix_meets_targets(spark, sample_folder):
    _, targets = expected_targets(
        read_rows(sample_folder, "documents", "doc_id", "text", "source")
    )
    sampled_counts = (
        queries.source_mix(spark, sample_folder)
        .groupBy("source")
        .sum("taken")
        .collect()
    )
    assert dict(sampled_counts) == pytest.approx(
        {s: float(t) for s, t in targets.items()}, abs=0.5
    )


def test_quality_counts_and_verdicts_match_python_reference(
    spark, sample_folder, texts
):
    result_df = queries.quality_verdicts(spark, sample_folder)
    assert result_df.columns[:8] == [*COUNT_COLUMNS, "kept"]
    expected = [(*expected_counts(*row), *expected_verdict(row[1])) for row in texts]
    assert_same_rows(
        result_df.select(*COUNT_COLUMNS, "compression_ratio", "kept"), expected
    )


def run_pipeline(spark, folder, texts, labels):
    rows = [
        (n, text, None, (None, "a", "b")[(n or 0) % 3], len(text or ""))
        for n, text in texts
    ]
    documents = corpora.with_clashing_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "score", "removed"
    )
    documents.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    stage_dfs = [
        spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    return [df.collect() for df in [*stage_dfs, result_df]]


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    texts = {
        n: f"{corpora.text(n, 400)}\nA footer that all pages have" for n in range(60)
    }
    # "grumbold" is a made-up insult that marks a document as toxic.
    texts |= {n: f"{corpora.text(n, 50)} grumbold" for n in range(60, 80)}
    texts |= {
        80: texts[1],
        81: "\n".join(corpora.random_words(2, 400)),
        82: corpora.text("long", 50_000),
    }
    labels = [(n, int(n >= 60)) for n in range(75)]
    rows = [*texts.items(), *corpora.edge_case_rows()]
    filtered, line_deduped, doc_deduped, mixed, encoded = run_pipeline(
        spark, tmp_path, rows, labels
    )

    def get_doc_ids(stage_rows):
        return {row.doc_id for row in stage_rows} & set(texts)

    assert get_doc_ids(filtered) == {*range(60), 80, 81, 82}
    assert get_doc_ids(line_deduped) == {*range(60), 81, 82}
    assert [row.doc_id for row in line_deduped if "footer" in (row.text or "")] == [0]
    assert get_doc_ids(doc_deduped) == {*range(60), 82}
    _, targets = expected_targets(
        [(row.doc_id, row.text, row.source) for row in doc_deduped]
    )
    for source, target in targets.items():
        word_count = sum(
            len(plain.words(row.text)) for row in mixed if row.source == source
        )
        assert abs(word_count - target) <= 0.5
    assert all(row.n_chars == len(row.text) for row in mixed)
    expected = [
        (r.doc_id, tokenizer.encode(r.text, add_special_tokens=False).ids)
        for r in mixed
    ]
    assert_same_rows([(row.doc_id, row.token_ids) for row in encoded], expected)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == [[]] * 5


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def make_stage(name):
        def apply(_spark, docs, _folder):
            calls.append(name)
            return docs.selectExpr(f"id + 1 + 0 / {int(calls != ['a', 'b'])} AS id")

        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(name) for name in "abc"])
    spark.range(1).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    for _ in range(2):
        assert corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect() == [(3,)]
    assert calls == ["a", "b", "b", "c"]
