"""Extract offers from product pages and compute their price per kilogram or litre.

All page body parsing is done in narrow transformations, before any shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import packs
from larder.functions.json_values import (
    as_number,
    as_string,
    get_variant_field,
    parse_json_document,
)
from larder.functions.numbers import finite_or_null, parse_decimal, round_exact
from larder.functions.page_html import (
    extract_first_json_ld,
    extract_markup_brand,
    may_contain_brand,
)
from larder.functions.text import has_text
from larder.operators import cache
from larder.operators.sitemaps import discover_pages
from larder.operators.url_rules import filter_basket_urls
from larder.toolkit.relational import with_column_evaluated_once

_FALSY_JSON_VALUES = ["null", "false", '""', "[]", "{}", "0", "0.0", "-0.0"]


def extract_offers(pages: DataFrame) -> DataFrame:
    """Add ``name``, ``brand`` and ``price`` from each page's first JSON-LD script.

    ``valid`` flags offers with a name and a positive price. ``unreadable`` flags scripts that do
    not parse as a JSON object or as an array starting with one.
    """
    scripts = with_column_evaluated_once(
        pages, "_script", extract_first_json_ld("body")
    )
    documents = with_column_evaluated_once(
        scripts, "_json", parse_json_document("_script", "variant")
    )
    products = documents.withColumn(
        "_json", F.coalesce(get_variant_field("_json", "$[0]"), "_json")
    )

    brand = F.coalesce(
        get_variant_field("_json", "$.brand.name"),
        get_variant_field("_json", "$.brand"),
    )
    is_object = F.col("_json").try_cast("struct<name: variant>").isNotNull()
    offer_struct = F.struct(
        as_string(get_variant_field("_json", "$.name")).alias("name"),
        as_string(brand).alias("brand"),
        _parse_price(F.col("_price")).alias("price"),
        (has_text("_script") & ~is_object).alias("unreadable"),
    )
    offers = with_column_evaluated_once(
        products.withColumn("_price", _extract_raw_price("_json")),
        "_offer",
        offer_struct,
    )
    is_valid = F.expr("coalesce(name != '' AND price > 0, false)")
    return offers.select(*pages.columns, "_offer.*").withColumn("valid", is_valid)


def fill_brands(offers: DataFrame) -> DataFrame:
    """Fill a blank ``brand`` from the HTML, defaulting to ''. Add ``source`` and drop ``body``."""
    has_brand = has_text("brand")
    brand_columns = {
        "brand": F.when(has_brand, F.col("brand")).otherwise(
            F.coalesce("_markup.brand", F.lit(""))
        ),
        "source": F.when(has_brand, "json").otherwise(
            F.coalesce("_markup.source", F.lit("none"))
        ),
    }
    # Spark buffers a UDF's input rows, so first null out the bodies the UDF does not need.
    body = F.col("body")
    pages = with_column_evaluated_once(
        offers, "_markup", F.when(~has_brand & may_contain_brand(body), body)
    )
    parsed_pages = pages.drop("body").withColumn(
        "_markup", extract_markup_brand("_markup")
    )
    return parsed_pages.withColumns(brand_columns).drop("_markup")


def with_unit_price(offers: DataFrame) -> DataFrame:
    """Add ``pack_qty``, ``pack_unit``, ``pack_label`` and ``unit_price`` from the size in the name.

    ``priced`` flags valid offers with a nonzero pack size. Only those should be written to a feed.
    """
    with_size = with_column_evaluated_once(offers, "_size", packs.extract_size("name"))
    return (
        with_column_evaluated_once(
            with_size, "pack_qty", packs.parse_size_quantity("_size")
        )
        .withColumns(
            {
                "pack_unit": packs.parse_size_unit("_size"),
                "unit_price": F.try_divide("price", "pack_qty"),
            }
        )
        .withColumns(
            {
                "pack_label": packs.pack_label("pack_qty", "pack_unit"),
                "unit_price": round_exact("unit_price", 2),
                "priced": F.expr("coalesce(valid AND pack_qty > 0, false)"),
            }
        )
        .drop("_size")
    )


def read_basket_pages(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse successful fetches of basket URLs, replacing the body with category and offer columns."""
    pages = filter_basket_urls(fetches.filter(cache.is_successful()), rules)
    return with_unit_price(fill_brands(extract_offers(pages)))


def scrape_offers(
    sitemap_fetches: DataFrame,
    page_fetches: DataFrame,
    rules: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Extract the offer, priced or not, from the latest fresh page of each discovered basket URL."""
    pages = read_basket_pages(cache.filter_fresh_fetches(page_fetches, as_of), rules)
    discovered_urls = discover_pages(sitemap_fetches, as_of)
    # Use a sort-merge join: Spark estimates the size of the exploded links from the compressed
    # bodies, so it might otherwise broadcast far too many rows.
    return cache.get_latest_fetches(pages).join(
        discovered_urls.hint("merge"), cache.CACHE_KEY
    )


def build_scrape_funnel(
    shops: DataFrame,
    discovered_urls: DataFrame,
    page_fetches: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Count each shop's URLs at each funnel stage: discovered, fetched, valid offer and priced."""
    offers = with_unit_price(
        extract_offers(cache.filter_fresh_fetches(page_fetches, as_of))
    )
    pages = cache.get_latest_fetches(offers).select(*cache.CACHE_KEY, "valid", "priced")
    counts = (
        discovered_urls.join(pages, cache.CACHE_KEY, "left")
        .groupBy("shop_id")
        .agg(
            F.count("*").alias("discovered"),
            F.count("valid").alias("fetched"),
            F.count_if("valid").alias("valid_offers"),
            F.count_if("priced").alias("priced"),
            F.count_distinct(F.when(F.col("priced"), F.col("category"))).alias(
                "categories"
            ),
        )
    )
    return shops.select("shop_id").join(counts, "shop_id", "left").fillna(0)


def _extract_raw_price(product_col: str) -> Column:
    """Return ``offers.lowPrice``, or ``offers.price`` if it is missing or falsy ('0' is truthy)."""
    low_price = get_variant_field(product_col, "$.offers.lowPrice")
    has_low_price = ~F.to_json(low_price).isin(_FALSY_JSON_VALUES)
    return F.when(has_low_price, low_price).otherwise(
        get_variant_field(product_col, "$.offers.price")
    )


def _parse_price(value: Column) -> Column:
    return F.coalesce(finite_or_null(as_number(value)), parse_decimal(as_string(value)))
