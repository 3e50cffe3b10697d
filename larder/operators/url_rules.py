"""Rule-based classification of URLs as basket product pages.

All checks are literal substring matches on the lowercased URL. A URL must contain the product
marker and is rejected if it contains any block term. Otherwise, the matching slug rule with the
lowest id determines its category.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.toolkit.relational import with_column_evaluated_once, skew_join

PRODUCT_MARKER = "/p"
MAX_INLINE_RULES = 1000

_MATCHES_SCHEMA = (
    "array<struct<rank:int, rule_id:bigint, kind:string, term:string, category:string>>"
)


def match_rules(
    urls: DataFrame, rules: DataFrame, inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add ``matches``, the rules whose term occurs in ``url``, highest precedence first.

    Up to ``inline_rules`` rules are inlined as a literal to avoid a shuffle. A larger rule table
    is joined instead.
    """
    rank = F.expr("CASE kind WHEN 'block' THEN 0 WHEN 'slug' THEN 1 ELSE 2 END")
    ranked_rules = rules.select(
        rank.alias("rank"), "rule_id", "kind", "term", "category"
    )
    rule_rows = ranked_rules.orderBy("rank", "rule_id").take(inline_rules + 1)
    if len(rule_rows) > inline_rules:
        return _join_rules(urls, ranked_rules)
    rules_literal = F.from_json(
        F.lit(json.dumps([rule.asDict() for rule in rule_rows])), _MATCHES_SCHEMA
    )
    matches = F.filter(
        rules_literal, lambda rule: F.col("_lowered").contains(rule["term"])
    )
    lowercased = with_column_evaluated_once(urls, "_lowered", F.lower("url"))
    return with_column_evaluated_once(lowercased, "matches", matches).drop("_lowered")


def classify_urls(
    urls: DataFrame, rules: DataFrame, marker: str = PRODUCT_MARKER
) -> DataFrame:
    """Add the ``outcome``, the applied ``rule_id`` and, for kept URLs, the ``category``.

    The outcome is 'no_marker', 'blocked', 'kept' or 'no_slug'.
    """
    top_match = F.get("matches", 0)
    outcome = (
        F.when(~_has_marker(marker), "no_marker")
        .when(top_match["kind"] == "block", "blocked")
        .when(top_match["kind"] == "slug", "kept")
        .otherwise("no_slug")
    )
    rule_columns = {
        "rule_id": F.when(
            F.col("outcome").isin("blocked", "kept"), top_match["rule_id"]
        ),
        "category": F.when(F.col("outcome") == "kept", top_match["category"]),
    }
    matched = match_rules(urls, rules)
    return (
        matched.withColumn("outcome", outcome).withColumns(rule_columns).drop("matches")
    )


def filter_basket_urls(
    urls: DataFrame, rules: DataFrame, marker: str = PRODUCT_MARKER
) -> DataFrame:
    """Return the rows whose URL passes the rules, with ``category`` added."""
    return (
        classify_urls(urls, rules, marker)
        .filter("outcome = 'kept'")
        .drop("outcome", "rule_id")
    )


def audit_rules(
    urls: DataFrame, rules: DataFrame, marker: str = PRODUCT_MARKER
) -> DataFrame:
    """Count matches, decisions and block/slug conflicts per rule among URLs with the marker."""
    conflict_expr = (
        "array_contains(matches.kind, 'block') AND array_contains(matches.kind, 'slug')"
    )
    counts = (
        match_rules(urls.filter(_has_marker(marker)), rules)
        .selectExpr(
            f"{conflict_expr} AS conflict", "posexplode(matches) AS (place, rule)"
        )
        .groupBy("rule.rule_id")
        .agg(
            F.count("*").alias("matches"),
            F.expr("count_if(place = 0 AND rule.kind IN ('block', 'slug'))").alias(
                "decided"
            ),
            F.count_if("conflict").alias("conflicts"),
        )
    )
    return (
        rules.select("rule_id", "kind", "term")
        .join(counts, "rule_id", "left")
        .fillna(0)
    )


def _has_marker(marker: str) -> Column:
    return F.lower("url").contains(marker)


def _join_rules(urls: DataFrame, ranked_rules: DataFrame) -> DataFrame:
    """Match rules with an equi-join on each URL's character n-grams, for every term length."""
    term_lengths = ranked_rules.agg(F.collect_set(F.length("term"))).scalar()
    ngrams_expr = (
        "transform(sequence(1, length(text) - n + 1), at -> substring(text, at, n))"
    )
    matches = (
        urls.select("url")
        .distinct()
        .withColumns({"text": F.lower("url"), "lengths": term_lengths})
        .withColumn("n", F.explode("lengths"))
        .filter("n <= length(text)")
        .selectExpr("url", f"explode(array_distinct({ngrams_expr})) AS term")
        .join(ranked_rules, "term")
        .groupBy("url")
        .agg(
            F.sort_array(F.collect_list(F.struct(*ranked_rules.columns))).alias(
                "matches"
            )
        )
    )
    empty_matches = F.array().cast(_MATCHES_SCHEMA)
    return skew_join(urls, matches, ["url"], "left").select(
        *urls.columns, F.coalesce("matches", empty_matches).alias("matches")
    )
