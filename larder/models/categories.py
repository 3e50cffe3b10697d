"""A naive Bayes classifier that predicts basket categories from product names."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import has_text, normalize_name
from larder.functions.times import timestamp_ntz_literal
from larder.toolkit.relational import with_column_evaluated_once, skew_join
from larder.toolkit.scratch import materialize

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_FEATURES = 2**16


def fit_category_classifier(training_data: DataFrame) -> PipelineModel:
    """Fit the classifier on rows with ``name`` and ``known_category`` columns."""
    stages = [
        StringIndexer(
            inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
    ]
    return Pipeline(stages=stages).fit(_tokenize_names(training_data))


def predict_categories(model: PipelineModel, names: DataFrame) -> DataFrame:
    """Return the ``predicted_category`` and its ``confidence`` for each distinct ``name``."""
    labels = F.lit(list(model.stages[0].labelsArray[0]))
    return model.transform(_tokenize_names(names.select("name").distinct())).select(
        "name",
        F.get(labels, F.col("prediction").cast("int")).alias("predicted_category"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def categorize_new_records(
    records: DataFrame, categories: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on labelled records scraped before the cutoff, and classify all later records."""
    labels = categories.selectExpr("category", "category AS known_category")
    named_records = records.filter(has_text("name")).join(labels, "category", "left")
    is_before_cutoff = F.col("scraped_at") < timestamp_ntz_literal(cutoff)
    new_records = (
        named_records.filter(~is_before_cutoff)
        .select("record_id", "name", "known_category")
        .distinct()
    )
    # Deduplicate names across scrapes so that large shops do not dominate the training data.
    labelled = named_records.filter(
        is_before_cutoff & F.col("known_category").isNotNull()
    )
    training_data = materialize(labelled.select("name", "known_category").distinct())
    if training_data.isEmpty():
        null_predictions = [
            "string(NULL) AS predicted_category",
            "double(NULL) AS confidence",
        ]
        return new_records.selectExpr("*", *null_predictions).limit(0)
    predictions = predict_categories(
        fit_category_classifier(training_data), new_records
    )
    return skew_join(new_records, predictions, ["name"]).select(
        *new_records.columns, *predictions.columns[1:]
    )


def _tokenize_names(names: DataFrame) -> DataFrame:
    """Add ``terms``: the tokens, token prefixes (to match abbreviations) and name prefixes.

    Names are uppercased first to fold letters such as 'ß' that have no single-character
    uppercase form.
    """
    terms_sql = """concat(
        split(key, ' '),
        transform(split(key, ' '), word -> concat(left(word, 3), '.')),
        transform(sequence(2, 5), n -> concat('^', left(key, n)))
    )"""
    return with_column_evaluated_once(
        names, "key", normalize_name(F.upper("name"))
    ).withColumn("terms", F.expr(terms_sql))
