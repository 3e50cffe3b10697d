"""Entity resolution of listings from all shops into one canonical product catalog.

Two names match if they have the same pack size and the same set of significant tokens. Matching
ignores case, accents, word order, abbreviations and stop words such as 'nova embalagem', but keeps
'tipo 1' and 'tipo 2' distinct, which a similarity threshold could not guarantee. Abbreviations and
stop words are learned from the listings, and repeated tokens are deduplicated. Names are matched
on exact keys, which avoids pairwise comparison.

A listing's brand field is used only when its name contains no brand, because shops often assign
the wrong one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import packs
from larder.functions.text import fold_accents, has_text
from larder.toolkit.relational import (
    with_column_evaluated_once,
    first_per_key,
    skew_join,
)
from larder.toolkit.scratch import materialize

# Noise to strip from names: promotional free quantities and emoji or similar symbols.
_NAME_NOISE_PATTERN = r"(?iu) ?\+ ?[0-9.,]+ ?[a-z]+ gr\S{1,2}tis| ?\p{So}"
# Formats the feed's size parser misses or misreads: '500gr', '1.000g' and the count in '2x250g'.
_GRAM_ALIAS_PATTERN = r"(?i)(?<=[0-9]) ?(?:grs?|gramas)\b"
_THOUSANDS_SEPARATOR_PATTERN = r"(?i)(?<=[1-9])\.(?=[0-9]{3} ?(?:g|ml)\b)"
_PACK_COUNT_PATTERN = r"(?i)\b([0-9]{1,3}) ?x ?(?=[0-9])"
_TOKEN_PATTERN = r"[a-z]{3,}\.|[\p{L}\p{N}]+"
_PACK_COLUMNS = ["pack_count", "pack_qty", "pack_unit"]

# A token is a stop word if it is a pure insertion or deletion in at least this fraction and this
# number of the renamed listings that contain it.
_MIN_STOP_WORD_RATIO = 0.5
_MIN_STOP_WORD_LISTINGS = 2


def build_catalog(products: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per canonical product, with the most common name and brand of its listings."""
    listings = materialize(match_listings(products, records))
    product_stats = (
        listings.groupBy("catalog_id", *_PACK_COLUMNS, "shop_id")
        .agg(F.count_distinct("listing").alias("listings"))
        .groupBy("catalog_id", *_PACK_COLUMNS)
        .agg(F.count("*").alias("shops"), F.sum("listings").alias("listings"))
    )
    return (
        product_stats.join(
            _select_canonical_spelling(listings, "name"), "catalog_id", "left"
        )
        .join(
            _select_canonical_spelling(listings, "brand").drop("spellings"),
            "catalog_id",
            "left",
        )
        .select("catalog_id", "name", "brand", *product_stats.columns[1:], "spellings")
    )


def match_listings(products: DataFrame, records: DataFrame) -> DataFrame:
    """Assign a ``catalog_id`` to each distinct (shop, URL, name, brand) in either table.

    The ID is a hash of the product's pack size and tokens, so it is stable unless those change.
    """
    columns = ["shop_id", "url", "name", "brand"]
    listings = materialize(
        products.select(columns)
        .union(records.select(columns))
        .filter(has_text("name"))
        .distinct()
        .withColumn(
            "listing", F.xxhash64("shop_id", F.expr("coalesce(nullif(url, ''), name)"))
        )
    )
    names = materialize(_parse_names(listings.select("name").distinct()))
    tokens = materialize(_expand_abbreviations(names))
    significant_tokens = (
        tokens.join(
            materialize(_infer_stop_words(listings, tokens)), "word", "left_anti"
        )
        .groupBy("name_id")
        .agg(F.sort_array(F.collect_set("word")).alias("telling"))
    )
    match_keys = names.join(significant_tokens, "name_id", "left").select(
        "name", *_PACK_COLUMNS, F.coalesce("telling", F.array("name")).alias("telling")
    )
    with_brands = _add_missing_brand_tokens(
        materialize(skew_join(listings, match_keys, ["name"]))
    )
    catalog_id = F.md5(F.concat_ws("|", F.array_join("telling", " "), *_PACK_COLUMNS))
    return with_brands.select(
        *listings.columns, *_PACK_COLUMNS, catalog_id.alias("catalog_id")
    )


def _add_missing_brand_tokens(listings: DataFrame) -> DataFrame:
    """Add brand tokens to the significant tokens (``telling``) of names that contain no brand.

    A token set contains a brand if it includes all brand tokens of any listing with that set. A
    listing with no brand inherits the brand of listings with the same token set, if they all agree.
    """
    brand_tokens = F.regexp_extract_all(
        fold_accents("brand"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    listings = with_column_evaluated_once(
        listings, "filed", F.nullif(brand_tokens, F.array())
    )
    brand_summary = listings.groupBy("telling").agg(
        F.expr("bool_or(array_size(array_except(filed, telling)) = 0) AS holds_brand"),
        F.expr("if(min(filed) = max(filed), min(filed), array()) AS only_brand"),
    )
    merged_tokens_sql = "sort_array(array_union(telling, coalesce(filed, only_brand)))"
    significant_tokens = F.expr(f"if(holds_brand, telling, {merged_tokens_sql})")
    return skew_join(listings, brand_summary, ["telling"]).withColumn(
        "telling", significant_tokens
    )


def _parse_names(names: DataFrame) -> DataFrame:
    """Parse each name into a pack size and tokens (``words``). Abbreviations keep their dot."""
    title = F.regexp_replace(_clean_text("name"), _GRAM_ALIAS_PATTERN, "g")
    with_title = with_column_evaluated_once(
        names, "title", F.regexp_replace(title, _THOUSANDS_SEPARATOR_PATTERN, "")
    )
    with_size = with_column_evaluated_once(
        with_title, "size", packs.extract_size("title")
    )
    text = fold_accents(
        F.regexp_replace(
            "title", f"{_PACK_COUNT_PATTERN}|{packs.SIZE_IN_NAME_PATTERN}", " "
        )
    )
    pack_count = F.regexp_extract("title", _PACK_COUNT_PATTERN, 1).try_cast("int")
    return with_size.select(
        "name",
        _hash_name(),
        F.coalesce(pack_count, F.lit(1)).alias("pack_count"),
        F.round(packs.parse_size_quantity("size"), 6).alias("pack_qty"),
        F.replace(packs.parse_size_unit("size"), F.lit("l"), F.lit("L")).alias(
            "pack_unit"
        ),
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0).alias("words"),
    )


def _expand_abbreviations(names: DataFrame) -> DataFrame:
    """Return each name's distinct tokens, expanding abbreviations to their most frequent match.

    The preceding token disambiguates: 'par.' expands to 'parboilizado' for rice and to 'parafuso'
    for pasta.
    """
    tokens = names.selectExpr(
        "name_id", "words", "posexplode(words) AS (place, word)"
    ).selectExpr(
        "name_id", "word", "coalesce(left(get(words, place - 1), 3), '') AS context"
    )
    is_abbreviated = F.col("word").endswith(".")
    prefix = F.left("word", F.lit(3)).alias("opening")
    abbreviations = tokens.filter(is_abbreviated)
    full_words = tokens.filter(~is_abbreviated)
    word_counts = full_words.groupBy(
        "context", prefix, F.col("word").alias("full")
    ).count()
    distinct_abbreviations = abbreviations.select("context", prefix, "word").distinct()
    is_match = "full RLIKE '^[a-z]+$' AND startswith(full, replace(word, '.', ''))"
    candidates = skew_join(
        word_counts, distinct_abbreviations, ["context", "opening"]
    ).filter(is_match)
    expansions = first_per_key(
        candidates, ["context", "word"], [F.desc("count"), "full"]
    )
    return (
        skew_join(abbreviations, expansions, ["context", "word"], "left")
        .selectExpr("name_id", "coalesce(full, replace(word, '.', '')) AS word")
        .union(full_words.select("name_id", "word"))
        .distinct()
    )


def _infer_stop_words(listings: DataFrame, tokens: DataFrame) -> DataFrame:
    """Find tokens that shops often add to or remove from an otherwise unchanged listing name.

    Only renamed listings are considered. Substitutions do not count towards a stop word, because
    they may indicate a different product.
    """
    variants = listings.select("listing", _hash_name()).distinct()
    renamed = (
        variants.groupBy("listing").agg(F.count("*").alias("names")).filter("names > 1")
    )
    with_length = tokens.withColumn(
        "length", F.count("*").over(Window.partitionBy("name_id"))
    )
    token_stats = materialize(
        skew_join(skew_join(variants, renamed, ["listing"]), with_length, ["name_id"])
        .groupBy("listing", "word")
        .agg(
            F.expr("count(*) = max(names) AS constant"),
            F.expr("min(length) AS shortest"),
        )
    )
    only_additions = F.expr("count_if(constant) = min(shortest) AS only_additions")
    return (
        skew_join(
            token_stats, token_stats.groupBy("listing").agg(only_additions), ["listing"]
        )
        .groupBy("word")
        .agg(
            F.expr("count_if(only_additions AND NOT constant) AS added"),
            F.count("*").alias("seen"),
        )
        .filter(
            f"added >= greatest({_MIN_STOP_WORD_LISTINGS}, seen * {_MIN_STOP_WORD_RATIO})"
        )
        .select("word")
    )


def _select_canonical_spelling(listings: DataFrame, column: str) -> DataFrame:
    """Return each product's canonical value of ``column`` and its number of ``spellings``.

    Picks the most frequent value, preferring those that are neither abbreviated nor all uppercase.
    """
    raw_counts = listings.groupBy("catalog_id", column).count()
    cleaned_counts = raw_counts.groupBy(
        "catalog_id", _clean_text(column).alias("text")
    ).agg(F.sum("count").alias("count"), F.count("*").alias("spellings"))
    text = F.col("text")
    order = [
        text.rlike(r"\p{L}\."),
        text == F.upper(text),
        -F.col("count"),
        F.length(text),
        text,
    ]
    canonical = F.min(F.when(has_text("text"), F.struct(*order)))["text"]
    return cleaned_counts.groupBy("catalog_id").agg(
        canonical.alias(column), F.sum("spellings").alias("spellings")
    )


def _hash_name() -> Column:
    """Hash the name to a compact join key, so token rows need not carry a very long string."""
    return F.xxhash64("name").alias("name_id")


def _clean_text(column: str) -> Column:
    single_spaced = F.regexp_replace(column, r"\p{IsWhite_Space}+", " ")
    return F.trim(F.regexp_replace(single_spaced, _NAME_NOISE_PATTERN, ""))
