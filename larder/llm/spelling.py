"""Map the spelling variants in a corpus to their canonical forms.

Word counts are aggregated map-side, so only the vocabulary is shuffled. Neighbours at edit distance
one come from the n-gram index, and a word is a variant of a neighbour several times as frequent.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common.frames import checkpoint, prepare, text_or_empty, workspace
from larder.llm.gram_index import find_one_edit_pairs
from larder.toolkit.relational import repartition_for_parsing
from larder.toolkit.scratch import IterationCheckpointer

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"


def extract_words(
    documents: DataFrame, letter_pattern: str = LATIN_LETTER, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters.

    ``letter_pattern`` is a regex character class. Only A-Z are lowercased. Null or empty texts
    yield no words, long texts are not truncated, and duplicate rows are not removed.
    """
    prepare(documents.sparkSession)
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    tokens_df = repartition_for_parsing(documents.select("doc_id", "text")).withColumn(
        "run", F.explode(matches)
    )
    # For ASCII input, ``lower`` is equivalent to ``translate`` and many times faster.
    lowercased = F.when(
        F.octet_length("run") == F.length("run"), F.lower("run")
    ).otherwise(F.translate("run", string.ascii_uppercase, string.ascii_lowercase))
    return tokens_df.select("doc_id", lowercased.alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` rows.

    ``n`` is the word's count, and ``n_near`` is the number of qualifying words at edit distance one
    (one code point inserted, deleted or substituted). ``form`` is the most frequent neighbour, with
    ties broken by code point order, provided its count ``form_n`` is at least ``dominance`` times
    ``n``. Otherwise both are null. ``root`` is the end of the chain of forms, or the word itself.

    Null words are ignored, and there is no maximum word length. Other columns are not read, and
    empty input gives an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    with workspace(occurrences.sparkSession) as persist_result:
        counts_df = occurrences.groupBy("word").agg(F.count("*").alias("n"))
        # A single predicate is not pushed below the aggregation, which avoids evaluating an
        # expensive ``word`` expression twice.
        is_eligible = F.when(F.col("n") >= min_count, F.length("word") >= min_length)
        vocab_df = checkpoint(counts_df.filter(is_eligible))
        variants_df = checkpoint(
            _with_preferred_forms(vocab_df, find_one_edit_pairs(vocab_df), dominance)
        )
        roots_df = _resolve_root_forms(
            variants_df.filter("form IS NOT NULL").select("word", "form")
        )
        resolved_df = variants_df.join(roots_df, "word", "left").withColumn(
            "root", F.coalesce("root", "word")
        )
        return persist_result(
            resolved_df.select("word", "form", "root", "n", "n_near", "form_n")
        )


def _with_preferred_forms(
    vocab_df: DataFrame, pairs_df: DataFrame, dominance: float
) -> DataFrame:
    edges_df = pairs_df.toDF("word", "near").union(pairs_df.select("b", "a"))
    top_neighbour = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best")
    neighbours_by_word = edges_df.join(vocab_df.toDF("near", "near_n"), "near").groupBy(
        "word"
    )
    stats_df = vocab_df.join(
        neighbours_by_word.agg(F.count("*").alias("n_near"), top_neighbour),
        "word",
        "left",
    )
    form = F.when(F.col("best.near_n") >= F.col("n") * dominance, F.col("best"))
    return stats_df.fillna(0, ["n_near"]).select(
        "word",
        "n",
        "n_near",
        form["near"].alias("form"),
        form["near_n"].alias("form_n"),
    )


def _resolve_root_forms(forms_df: DataFrame) -> DataFrame:
    """Resolve each variant's ``root`` by pointer jumping.

    Chains are short because counts grow geometrically along them, and each iteration halves them.
    """
    checkpointer = IterationCheckpointer()
    roots_df = forms_df.toDF("word", "root")
    while True:
        joined_df = checkpointer.advance(
            roots_df.join(roots_df.toDF("root", "further"), "root", "left")
        )
        roots_df = joined_df.selectExpr("word", "coalesce(further, root) AS root")
        if joined_df.filter("further IS NOT NULL").isEmpty():
            return roots_df
