"""Validate product feeds and select the products to insert or update.

Within a shop, loads deduplicate on product name alone, regardless of brand or category. The first
offer to arrive for a name is kept.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.json_values import (
    as_number,
    as_string,
    is_present,
    parse_json_document,
    parse_json_lines,
)
from larder.functions.text import has_text
from larder.operators.baskets import get_eligible_records
from larder.sources.schemas import FEED_FIELDS, OFFER_COLUMNS
from larder.toolkit.relational import (
    with_column_evaluated_once,
    first_per_key,
    last_per_key,
    skew_join,
    deduplicate_by_key,
)
from larder.toolkit.scratch import materialize
from larder.toolkit.sequences import OrderedGroups, aggregate_preceding

PRODUCT_KEY = ["shop_id", "name"]
ARRIVAL_ORDER = ["landed_at", "file_id", "item_pos"]

_RAW_ITEM_SCHEMA = (
    "struct<" + ", ".join(f"{field.key}: variant" for field in FEED_FIELDS) + ">"
)
_RAW_ITEMS_SCHEMA = f"array<{_RAW_ITEM_SCHEMA}>"
_OUTCOMES_BY_SEVERITY = ["loaded", "rejected", "unreadable", "missing"]
_TYPE_CONVERTERS = {"string": as_string, "double": as_number}
_PRICE_UPDATE_COLUMNS = ["price", "pack_label", "unit_price", "url"]


def parse_feed_files(files: DataFrame) -> DataFrame:
    """Parse feed files into one row per typed ``item``, with its position in ``item_pos``.

    A file with no items yields a single row with neither. The body is replaced by the file's
    ``body_hash``, ``items`` count and ``outcome``. The outcome is 'missing', 'unreadable' (not a
    JSON array of objects, or a value has the wrong type), 'rejected' (a named item lacks the
    category key) or 'loaded', which is provisional until ``select_items_to_insert`` runs.

    Files may also be split into parts by ``read_feed_folder``, in which case a file takes the most
    severe outcome of its parts. In JSON Lines, every non-blank line must be an object and at least
    one line must contain a feed key.

    Bodies are parsed once and materialized to a scratch table, so the result is cheap to reuse.
    """
    if "part" in files.columns:
        return _with_file_totals(materialize(_parse_parts(files)))
    return materialize(_parse_whole_files(files))


def get_named_items(parsed: DataFrame) -> DataFrame:
    """Return the named items from readable files, each with its position in the file."""
    item_columns = [f"item.{field.column}" for field in FEED_FIELDS]
    return parsed.select(*ARRIVAL_ORDER, "shop_id", *item_columns).filter(
        has_text("name")
    )


def resolve_categories(
    offers: DataFrame, categories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``category_id`` by joining to the basket items on an exact ``category`` match."""
    return offers.join(categories.select("category", "category_id"), "category", how)


def find_new_products(
    offers: DataFrame, stored: DataFrame, order_by: list[str]
) -> DataFrame:
    """Return the earliest offer for each shop and name that is not already stored."""
    existing_keys = stored.select(PRODUCT_KEY).distinct()
    return first_per_key(offers, PRODUCT_KEY, order_by).join(
        existing_keys, PRODUCT_KEY, "left_anti"
    )


def select_items_to_insert(
    parsed: DataFrame, stored: DataFrame, categories: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the items a sequential load of the files would insert, and the rejected file ids.

    A file that would insert an item with a null price is rejected and excluded from deduplication.
    """
    items = resolve_categories(
        get_named_items(parsed.filter("outcome = 'loaded'")), categories
    )
    rejected_files = _find_files_inserting_null_prices(items, stored)
    return (
        find_new_products(
            items.join(rejected_files, "file_id", "left_anti"), stored, ARRIVAL_ORDER
        ),
        rejected_files,
    )


def compute_load_counts(
    parsed: DataFrame, inserted: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    """Return each file's final outcome and ``received``, ``inserted`` and ``skipped`` counts."""
    inserted_counts = inserted.groupBy("file_id").agg(F.count("*").alias("inserted"))
    return (
        parsed.filter("item_pos IS NULL OR item_pos = 0")
        .join(
            rejected_files.withColumn("verdict", F.lit("rejected")), "file_id", "left"
        )
        .withColumn("outcome", F.coalesce("verdict", "outcome"))
        .withColumn("received", F.expr("if(outcome = 'loaded', items, 0)"))
        .drop("items", "item", "item_pos", "landed_at", "verdict", "body_hash")
        .join(inserted_counts, "file_id", "left")
        .fillna(0, ["inserted"])
        .withColumn("skipped", F.expr("received - inserted"))
    )


def with_load_order(products: DataFrame) -> DataFrame:
    """Add ``load_order``, a 1-based row number within each shop, ordered by product id."""
    shop_groups = OrderedGroups(
        products, ["shop_id"], ["product_id"], F.shiftright("product_id", 16)
    )
    numbered = shop_groups.annotate(
        products, load_order=aggregate_preceding(F.sum, F.lit(1))
    )
    return numbered.withColumn("load_order", F.expr("coalesce(load_order, 0) + 1"))


def merge_latest_prices(
    products: DataFrame, records: DataFrame, categories: DataFrame
) -> DataFrame:
    """Upsert the latest scraped price for each shop and name, and record the ``action`` taken.

    Existing products keep their id, category and brand. New ones are 'inserted' with a null id.
    """
    named_records = get_eligible_records(records, categories).filter(has_text("name"))
    latest = last_per_key(named_records, PRODUCT_KEY, ["scraped_at", "record_id"])
    latest = materialize(latest.select("shop_id", "category_id", *OFFER_COLUMNS))

    price_struct = F.struct(*_PRICE_UPDATE_COLUMNS)
    existing_products = (
        products.join(
            latest.select(*PRODUCT_KEY, price_struct.alias("new")), PRODUCT_KEY, "left"
        )
        .withColumn("new", F.coalesce("new", price_struct))
        .withColumn(
            "action",
            F.when(F.col("new") == price_struct, "unchanged").otherwise("updated"),
        )
        .select(*PRODUCT_KEY, "product_id", "category_id", "brand", "new.*", "action")
    )
    new_products = latest.join(
        products.select(PRODUCT_KEY).distinct(), PRODUCT_KEY, "left_anti"
    )
    inserted = new_products.withColumn("action", F.lit("inserted"))
    return existing_products.unionByName(inserted, allowMissingColumns=True)


def _parse_bodies(files: DataFrame, raw: Column) -> DataFrame:
    """Replace each body with its hash, ``outcome`` and ``checked`` (validated ``raw`` items)."""
    items = F.zip_with("raw", F.transform("raw", _cast_item_fields), _validate_item)
    outcome = F.expr("""CASE
        WHEN body IS NULL THEN 'missing'
        WHEN checked IS NULL OR array_contains(checked.mistyped, true) THEN 'unreadable'
        WHEN exists(checked, item -> item.name != '' AND NOT item.has_category) THEN 'rejected'
        ELSE 'loaded'
    END""")
    parsed = with_column_evaluated_once(
        with_column_evaluated_once(files, "raw", raw), "checked", items
    )
    file_columns = {"body_hash": F.xxhash64("body"), "outcome": outcome}
    return parsed.withColumns(file_columns).drop("body", "raw")


def _parse_whole_files(files: DataFrame) -> DataFrame:
    parsed = _parse_bodies(files, parse_json_document("body", _RAW_ITEMS_SCHEMA))
    items = F.posexplode_outer(F.when(_has_items(), F.col("checked")))
    return (
        deduplicate_by_key(parsed, ["file_id"])
        .withColumn("items", F.array_size("checked").cast("bigint"))
        .select("*", items.alias("item_pos", "item"))
        .drop("checked")
    )


def _parse_parts(parts: DataFrame) -> DataFrame:
    """Return one row per item or empty part, with the part's hash, item count and ``outcome``.

    Items are validated after exploding, in generated code, so the outcome does not yet reflect
    item-level errors.
    """
    json_lines_items = F.when(
        F.col("line_wise"), parse_json_lines("body", _RAW_ITEM_SCHEMA)
    )
    parsed = with_column_evaluated_once(
        parts,
        "values",
        json_lines_items.otherwise(parse_json_document("body", _RAW_ITEMS_SCHEMA)),
    )
    error_outcome = F.when(F.isnull("body"), "missing").when(
        F.isnull("values"), "unreadable"
    )
    exploded = (
        parsed.withColumn("body_hash", F.xxhash64("body"))
        .withColumn("outcome", error_outcome.otherwise("loaded"))
        .withColumn("items", F.array_size("values").cast("bigint"))
        .select("*", F.posexplode_outer("values").alias("item_pos", "raw"))
        .drop("body", "values")
    )
    item = F.when(F.isnotnull("item_pos"), _validate_item(F.col("raw"), F.col("typed")))
    typed = with_column_evaluated_once(
        exploded, "typed", _cast_item_fields(F.col("raw"))
    )
    return typed.withColumn("item", item).drop("raw", "typed")


def _with_file_totals(parsed_parts: DataFrame) -> DataFrame:
    """Replace the part-level hash, count, outcome and item positions with file-level values.

    Valid single-part files already have these values, so they are left out of the joined totals.
    """
    totals = (
        _aggregate_file_totals(parsed_parts)
        .filter("parts > 1 OR file.outcome != 'loaded'")
        .drop("parts")
    )
    file_columns = {
        name: F.coalesce(f"file.{name}", name)
        for name in ("body_hash", "outcome", "items")
    }
    is_first_row = F.expr("part = 0 AND coalesce(item_pos, 0) = 0")
    position = F.expr("coalesce(file.items_before, 0) + item_pos")
    return (
        parsed_parts.join(materialize(totals), ["file_id", "part"], "left")
        .withColumns(file_columns)
        .filter(F.when(_has_items(), F.isnotnull("item_pos")).otherwise(is_first_row))
        .withColumn("item_pos", F.when(_has_items(), position))
        .withColumn("item", _mask_item_unless(_has_items()))
        .drop("part", "line_wise", "file")
    )


def _mask_item_unless(condition: Column) -> Column:
    """Null the item unless ``condition`` holds, field by field to allow nested column pruning."""
    field_names = [field.column for field in FEED_FIELDS]
    return F.struct(
        *[F.when(condition, F.col("item")[name]).alias(name) for name in field_names]
    )


def _aggregate_file_totals(parsed_parts: DataFrame) -> DataFrame:
    """Return one row per part, with its file's ``parts`` count and a ``file`` struct of totals."""
    outcome = F.expr("""CASE
        WHEN item.mistyped THEN 'unreadable'
        WHEN NOT item.has_category AND item.name != '' THEN 'rejected'
        ELSE outcome
    END""")
    part_summaries = parsed_parts.groupBy("file_id", "part").agg(
        F.any_value("body_hash").alias("body_hash"),
        F.any_value("items").alias("items"),
        F.max(F.array_position(F.lit(_OUTCOMES_BY_SEVERITY), outcome))
        .cast("int")
        .alias("harm"),
        F.expr("bool_or(NOT line_wise OR item.has_keys) AS is_feed"),
    )
    file_window = Window.partitionBy("file_id")
    worst_outcome = F.element_at(
        F.lit(_OUTCOMES_BY_SEVERITY), F.max("harm").over(file_window)
    )
    totals = F.struct(
        F.bit_xor("body_hash").over(file_window).alias("body_hash"),
        F.when(F.bool_or("is_feed").over(file_window), worst_outcome)
        .otherwise("unreadable")
        .alias("outcome"),
        F.sum("items").over(file_window).alias("items"),
        (F.sum("items").over(file_window.orderBy("part")) - F.col("items")).alias(
            "items_before"
        ),
    )
    part_count = F.count("*").over(file_window)
    return part_summaries.select(
        "file_id", "part", part_count.alias("parts"), totals.alias("file")
    )


def _has_items() -> Column:
    return F.expr("outcome IN ('loaded', 'rejected') AND items > 0")


def _cast_item_fields(raw: Column) -> Column:
    return F.struct(
        *[_TYPE_CONVERTERS[f.data_type](raw[f.key]).alias(f.key) for f in FEED_FIELDS]
    )


def _validate_item(raw: Column, typed: Column) -> Column:
    """Return a struct of the item's values and validation flags.

    Defaults apply only to missing keys; an explicit null stays null.
    """
    values, type_errors = [], [raw.isNull()]
    for field in FEED_FIELDS:
        raw_value = raw[field.key]
        typed_value = typed[field.key]
        values.append(
            F.when(raw_value.isNull(), field.if_absent)
            .otherwise(typed_value)
            .alias(field.column)
        )
        type_errors.append(typed_value.isNull() & is_present(raw_value))
    return F.struct(
        *values,
        raw["categoria"].isNotNull().alias("has_category"),
        F.coalesce(*(raw[field.key] for field in FEED_FIELDS))
        .isNotNull()
        .alias("has_keys"),
        reduce(operator.or_, type_errors).alias("mistyped"),
    )


def _find_files_inserting_null_prices(items: DataFrame, stored: DataFrame) -> DataFrame:
    """Find files with a null price for a new name that no earlier accepted file inserts.

    Rejecting a file drops its inserts, which can expose a null price in a later file, so this
    iterates to a fixed point. Only names with at least one null price are considered, and only
    cascading rejections require an extra pass.
    """
    null_price_keys = (
        items.filter("price IS NULL")
        .select(PRODUCT_KEY)
        .distinct()
        .join(stored.select(PRODUCT_KEY).distinct(), PRODUCT_KEY, "left_anti")
    )
    affected_items = items.join(materialize(null_price_keys), PRODUCT_KEY, "left_semi")
    candidates = materialize(
        first_per_key(affected_items, ["file_id", "name"], ["item_pos"]).select(
            *PRODUCT_KEY,
            "file_id",
            F.struct("landed_at", "file_id").alias("turn"),
            F.col("price").isNotNull().alias("priced"),
        )
    )
    rejected_files = candidates.select("file_id").limit(0)
    rejected_count = 0
    while True:
        first_valid_inserts = (
            candidates.filter("priced")
            .join(rejected_files, "file_id", "left_anti")
            .groupBy(*PRODUCT_KEY)
            .agg(F.min("turn").alias("claimed_in"))
        )
        null_price_inserts = skew_join(
            candidates.filter("NOT priced"), first_valid_inserts, PRODUCT_KEY, "left"
        ).filter("claimed_in IS NULL OR claimed_in > turn")
        rejected_files = materialize(null_price_inserts.select("file_id").distinct())
        rejected_count, previous_count = rejected_files.count(), rejected_count
        if rejected_count == previous_count:
            return rejected_files
