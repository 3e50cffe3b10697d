"""Predefined corpus queries, each taking a SparkSession and a dataset folder."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    bpe,
    byte_bpe,
    jaccard_join,
    line_dedup,
    mixing,
    neighbours,
    paragraph_dedup,
    quality,
    suffix_dedup,
    toxicity,
    warc,
)
from larder.llm.common.frames import read_table
from larder.toolkit.relational import repartition_for_parsing
from larder.toolkit.scratch import new_temp_path

SOURCE_WEIGHTS = (5, 2, 1)
LONG_SPAN_BYTES = 128
TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# DuckDB reference implementations, used to test the queries that can be expressed in SQL.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT DISTINCT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS gram
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (gram) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id
FROM documents LEFT JOIN sizes USING (doc_id)
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM original AS revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') AS record_type,
    if(revisit, original, NULL) AS refers_to
FROM ranked
"""


def deduplicated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with duplicate paragraphs and passages removed.

    Removed spans shorter than ``LONG_SPAN_BYTES`` are mostly menus and footers, while longer ones
    are mostly copied prose, so the two are counted separately.
    """
    documents = read_table(spark, folder, "documents")
    with_sizes = documents.select(
        "doc_id", "text", F.octet_length("text").alias("before")
    )
    return paragraph_dedup.dedup_paragraphs(with_sizes).selectExpr(
        "doc_id",
        "text",
        "size(removed) > 0 AS has_duplicates",
        "bigint(coalesce(before - octet_length(text), 0)) AS removed_bytes",
        f"size(filter(removed, s -> s.end - s.start < {LONG_SPAN_BYTES})) AS n_short_removed",
        f"size(filter(removed, s -> s.end - s.start >= {LONG_SPAN_BYTES})) AS n_long_removed",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    documents = read_table(spark, folder, "documents")
    return jaccard_join.jaccard_components(documents, shingle_words=3, threshold=0.9)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes and return counts and a digest of what remains."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.dedup_substrings(documents, min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = repartition_for_parsing(read_table(spark, folder, "documents"))
    return _compute_token_digests(
        bpe.round_trip(documents, load_default_vocabulary()), " "
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level token count and digests of the ids and decoded bytes."""
    documents = repartition_for_parsing(read_table(spark, folder, "documents"))
    return _compute_token_digests(
        byte_bpe.round_trip(documents, load_default_ranks()), ","
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity(documents, load_training_labels(spark, folder))
    scored = toxicity.score_toxicity(repartition_for_parsing(documents), model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document when source weights cycle through 5, 2 and 1."""
    return plan_default_mix(read_table(spark, folder, "documents")).taken()


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated = line_dedup.dedup_lines(documents)
    return deduplicated.selectExpr(
        "doc_id", "text", "bigint(size(removed)) AS n_removed_lines"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and read them back."""
    archives = warc.write_warc(
        read_table(spark, folder, "pages"), new_temp_path(spark, "warc")
    )
    records = warc.read_warc(archives, with_payloads=False)
    error_message = F.concat_ws(": ", "path", "offset", "error")
    validated = records.filter(
        F.assert_true(F.col("error").isNull(), error_message).isNull()
    )
    return validated.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, compression ratio and quality filter result."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.evaluate_quality(repartition_for_parsing(documents)).drop("text")


def load_default_vocabulary(tokenizer_folder: str | None = None) -> bpe.Vocabulary:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return bpe.load_vocabulary(Path(folder, TOKENIZER_FILE))


def load_default_ranks(tokenizer_folder: str | None = None) -> byte_bpe.RankedTokens:
    """Load ``RANK_FILE`` from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``."""
    return byte_bpe.load_ranks(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def plan_default_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix the size of the input, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training labels, excluding a 25% holdout selected by a checksum of the id."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def _compute_token_digests(encoded: DataFrame, separator: str) -> DataFrame:
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), separator)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
