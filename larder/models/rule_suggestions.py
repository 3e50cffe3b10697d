"""Suggest URL rules for listed URLs that look like basket goods but are currently dropped.

Portuguese product names start with the head noun: 'feijão fradinho' is beans, while 'bolo de
milho' is cake. The mapping from leading words to basket categories is learned from scraped names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import has_text, normalize_name
from larder.operators.url_rules import PRODUCT_MARKER, match_rules
from larder.toolkit.relational import first_per_key
from larder.toolkit.scratch import materialize

# Matches from the first word through the next non-preposition word, including the separators.
_LEADING_PHRASE_PATTERN = (
    r"\A[a-z]++(?:[-_+ ](?:de|do|da|em|com|para)(?=[-_+ ]))?(?:[-_+ ][a-z]++)?"
)
# Matches product IDs that shops prepend to a name, such as '123-' or 'sku45_'.
_LEADING_IDS_PATTERN = r"\A(?:[a-z]*+[0-9][a-z0-9]*+[-_+ ]++)++"


def suggest_rules(
    urls: DataFrame,
    rules: DataFrame,
    records: DataFrame,
    min_urls: int = 2,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Suggest new slugs and block-term exceptions, with the number of URLs each would recover.

    A 'slug' row suggests ``term`` for URLs that match no slug. An 'exception' row suggests that the
    slug ``term`` should override the block term ``blocked_by``. A URL that needs both is counted in
    both. ``confidence`` is the category's share of the scraped names with that leading word.
    ``known_names`` counts the names that start with the full phrase, so 0 indicates a product
    variety that is new to the basket.
    """
    phrase_counts = materialize(_count_leading_phrases(records, rules)).filter(
        has_text("head")
    )
    category_share = F.col("names") / F.sum("names").over(Window.partitionBy("head"))
    head_categories = (
        phrase_counts.groupBy("head", "category")
        .agg(F.sum("known_names").alias("names"))
        .withColumn("confidence", category_share)
        .filter(F.col("confidence") >= min_confidence)
    )
    suggestion_key = ["kind", "term", "blocked_by", "category"]
    return (
        _build_candidate_rules(
            _get_dropped_url_segments(urls, rules), materialize(head_categories)
        )
        .groupBy(*suggestion_key)
        .agg(
            F.count("*").alias("urls"),
            F.count_distinct("shop_id").alias("shops"),
            F.min("confidence").alias("confidence"),
            F.min("url").alias("example_url"),
        )
        .filter(F.col("urls") >= min_urls)
        .withColumn("phrase", _extract_leading_phrase(normalize_name("term")))
        .join(phrase_counts, ["phrase", "category"], "left")
        .fillna(0, ["known_names"])
        .select(
            *suggestion_key, "urls", "shops", "known_names", "confidence", "example_url"
        )
    )


def _count_leading_phrases(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Count distinct scraped names by category and leading phrase."""
    return (
        records.join(rules.select("category"), "category", "left_semi")
        .select("category", "name")
        .distinct()
        .groupBy(
            "category", _extract_leading_phrase(normalize_name("name")).alias("phrase")
        )
        .agg(F.count("*").alias("known_names"))
        .withColumn("head", F.substring_index("phrase", " ", 1))
    )


def _get_dropped_url_segments(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode dropped product URLs into one row per path segment, with its leading ``phrase``."""
    path = F.regexp_replace(F.lower("url"), r"\A[a-z]+://[^/]*|[?#].*", "")
    matched = match_rules(urls.filter(F.lower("url").contains(PRODUCT_MARKER)), rules)
    return (
        matched.selectExpr(
            "shop_id",
            "url",
            "filter(matches, rule -> rule.kind = 'block').term AS blocks",
            "get(filter(matches, rule -> rule.kind = 'slug'), 0).term AS slug",
        )
        .filter("slug IS NULL OR size(blocks) > 0")
        .select("*", F.posexplode(F.split(path, "/")).alias("depth", "segment"))
        .withColumn(
            "phrase",
            _extract_leading_phrase(
                F.regexp_replace("segment", _LEADING_IDS_PATTERN, "")
            ),
        )
        .withColumn("head", F.regexp_extract("phrase", "^[a-z]+", 0))
    )


def _build_candidate_rules(
    segments: DataFrame, head_categories: DataFrame
) -> DataFrame:
    """Return one row per rule change needed to recover each dropped URL.

    Uses the last path segment that names a basket good, because earlier ones name departments.
    """
    product_segments = first_per_key(
        segments.join(head_categories, "head"), ["shop_id", "url"], [F.desc("depth")]
    )
    drop_reasons_sql = "if(slug IS NULL, array_append(blocks, string(NULL)), blocks)"
    return product_segments.withColumn(
        "blocked_by", F.explode(F.expr(drop_reasons_sql))
    ).withColumns(
        {
            "kind": F.expr("if(blocked_by IS NULL, 'slug', 'exception')"),
            "term": F.coalesce("slug", "phrase"),
        }
    )


def _extract_leading_phrase(text: Column) -> Column:
    return F.regexp_extract(text, _LEADING_PHRASE_PATTERN, 0)
