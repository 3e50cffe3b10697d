"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All stages
but the last preserve the input schema and keep ``n_chars`` in sync with the text. Long texts are
never truncated, and empty input produces empty output. Extra columns may have any name and may
contain nulls; all stages but the last pass them through unchanged.

Usage: ``spark-submit corpus_pipeline.py DATASET OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, jaccard_join, line_dedup, mixing, toxicity
from larder.llm.common.frames import read_table
from larder.llm.queries import (
    plan_default_mix,
    load_default_vocabulary,
    load_training_labels,
)
from larder.session import build_session
from larder.toolkit import filesystem, scratch
from larder.toolkit.relational import repartition_for_parsing

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those it predicts to be toxic.

    The threshold is inclusive. Null or empty text gets the model's base score, and duplicate rows
    get the same prediction. If there are no toxic labels, nothing is dropped.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(docs, load_training_labels(spark, sf_dir))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents that have no lines left.

    The first occurrence in the document with the smallest id is kept (null ids last). Null, empty
    and blank texts are unchanged, and duplicate rows are not deduplicated against each other.
    """
    return _recompute_n_chars(line_dedup.drop_duplicate_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each cluster keeps the document with the smallest id (null ids last), and duplicate rows are
    reduced to one. Text that is null or has no words never matches and is always kept.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a document once per epoch that samples it.

    The null source comes last when weights are assigned. Text that is null or has no words is never
    sampled. Duplicate rows and null ids get no special treatment. Ties are broken by hash, so the
    result is deterministic.
    """
    return _recompute_n_chars(mixing.materialize_mix(docs, plan_default_mix(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its id, source, token count, token ids and decoded-text hash.

    Null or empty text produces no tokens, tied merges are applied leftmost first, and duplicate
    rows are preserved. Other columns are dropped.
    """
    texts_df = repartition_for_parsing(docs.select("doc_id", "source", "text"))
    return bpe.round_trip(texts_df, load_default_vocabulary()).select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Each stage writes to its own directory under ``output``, which defaults to a temporary path.
    To resume an interrupted run, rerun with the same ``output``: completed stages are skipped, and
    an incomplete stage is retried in ``<stage>.2``, ``<stage>.3`` and so on.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or scratch.new_temp_path(spark, "pipeline")
    for stage_name, stage_fn in STAGES:
        stage_dir = _resolve_output_dir(spark, f"{output}/{stage_name}")
        if not filesystem.exists(spark, stage_dir):
            with scratch.scope(spark):
                stage_fn(spark, docs, sf_dir).write.option(_MARK_SUCCESS, True).parquet(
                    stage_dir
                )
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "dataset", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; name it again to resume"
    )
    options = parser.parse_args()
    run(build_session(), options.dataset, options.output)


def _resolve_output_dir(spark: SparkSession, first_choice: str) -> str:
    output_dir, attempt = first_choice, 1
    while filesystem.exists(spark, output_dir) and not filesystem.exists(
        spark, f"{output_dir}/_SUCCESS"
    ):
        attempt += 1
        output_dir = f"{first_choice}.{attempt}"
    return output_dir


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


if __name__ == "__main__":
    main()
