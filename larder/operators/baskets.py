"""Compute the cheapest and most expensive basket for each shop.

A basket has one line item per category, with a prorated cost of unit price times required
quantity. Products are reduced to line items before grouping by shop, so each shop's group is
bounded by the size of the basket definition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import is_positive, round_half_up, round_exact
from larder.functions.packs import extract_leading_number
from larder.toolkit.relational import first_per_key

TIERS = ("cheapest", "dearest")
BASKET_ITEM_COLUMNS = ["category", "required_qty", "is_extra"]
TOTAL_COLUMNS = ["core_total", "extra_total", "full_total"]

_REPORT_LINE_COLUMNS = """
    category required_qty unit product_id name brand price pack_label unit_price url packs line_cost
""".split()


def is_rankable() -> Column:
    """Return true for offers with a valid, positive pack price and unit price."""
    return is_positive("price", "unit_price")


def get_eligible_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Join rankable stored products to their basket items on ``category_id``."""
    return products.filter(is_rankable()).join(categories, "category_id")


def get_eligible_records(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Join rankable feed records to their basket items on the exact category name."""
    return records.filter(is_rankable()).join(categories, "category")


def core_items(categories: DataFrame) -> DataFrame:
    """Return the basket items, excluding extras."""
    return categories.filter("NOT is_extra")


def line_cost() -> Column:
    """Return the unrounded cost: required quantity times unit price, falling back to pack price."""
    return F.expr("coalesce(nullif(unit_price, 0D), price, 0D) * required_qty")


def compute_packs_needed() -> Column:
    """Return the nearest whole number of packs (possibly 0), or null if the label has no size."""
    return round_half_up(
        F.try_divide("required_qty", extract_leading_number("pack_label"))
    )


def select_best_offers(
    offers: DataFrame,
    by: Sequence[str] = ("shop_id",),
    tiers: Sequence[str] = TIERS,
    tie_break: str = "product_id",
) -> DataFrame:
    """Select the offer with the min or max unit price per group, ``tier`` and category.

    Adds ``line_cost`` to each selected offer.
    """
    scored_offers = with_tier_scores(offers, tiers)
    best_offers = first_per_key(
        scored_offers, [*by, "category_id", "tier"], ["merit", tie_break]
    )
    return best_offers.drop("merit").withColumn("line_cost", line_cost())


def with_tier_scores(offers: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """Explode offers to one row per ``tier`` and add a ``merit`` score (lowest ranks first)."""
    if unknown_tiers := set(tiers) - set(TIERS):
        raise ValueError(f"unknown tiers {sorted(unknown_tiers)}; choose from {TIERS}")
    tiered_offers = offers.withColumn("tier", F.explode(F.lit(list(tiers))))
    return tiered_offers.withColumn(
        "merit", F.expr("if(tier = 'cheapest', unit_price, -unit_price)")
    )


def compute_cost_ranges(
    offers: DataFrame, by: Sequence[Column | str] = ("shop_id",)
) -> DataFrame:
    """Aggregate the min (``cheapest``) and max (``dearest``) line cost per group and category."""
    cost = line_cost()
    return offers.groupBy(*by, "category", "is_extra").agg(
        F.min(cost).alias("cheapest"), F.max(cost).alias("dearest")
    )


def with_totals(line_items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each basket's item counts and totals, rounded to cents. Drop baskets with no core items.

    Unrounded costs are summed in category order, because floating-point summation order can change
    a total by a cent. ``full_total`` is the sum of the two rounded totals.
    """
    basket_window = (
        Window.partitionBy(*by)
        .orderBy("category")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    agg_exprs = {
        "core_items": "count(if(is_extra, NULL, 1))",
        "extra_items": "count(if(is_extra, 1, NULL))",
        "core_total": "sum(if(is_extra, 0D, line_cost))",
        "extra_total": "sum(if(is_extra, line_cost, 0D))",
    }
    return (
        line_items.withColumns(
            {name: F.expr(sql).over(basket_window) for name, sql in agg_exprs.items()}
        )
        .filter("core_items > 0")
        .withColumns(
            {name: round_exact(name, 2) for name in ("core_total", "extra_total")}
        )
        .withColumn("full_total", F.expr("core_total + extra_total"))
        .withColumn("full_total", round_exact("full_total", 2))
    )


def report_lines(
    products: DataFrame, categories: DataFrame, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Build line items per shop and ``tier``, with pack counts, rounded costs and basket totals."""
    line_items = select_best_offers(
        get_eligible_products(products, categories), tiers=tiers
    )
    return with_totals(line_items, ["shop_id", "tier"]).withColumns(
        {"packs": compute_packs_needed(), "line_cost": round_exact("line_cost", 2)}
    )


def build_core_report(line_items: DataFrame) -> DataFrame:
    """Select the core items and their total from one tier of ``report_lines`` output."""
    return line_items.filter("NOT is_extra").select(
        "shop_id", *_REPORT_LINE_COLUMNS, "core_total"
    )


def build_full_report(line_items: DataFrame) -> DataFrame:
    """Select all items and all three totals from one tier of ``report_lines`` output."""
    return line_items.select(
        "shop_id", "is_extra", *_REPORT_LINE_COLUMNS, *TOTAL_COLUMNS
    )


def extract_totals(line_items: DataFrame) -> DataFrame:
    """Deduplicate line items that already have totals to one row per shop and tier."""
    return line_items.select(
        "shop_id", "tier", "core_items", "extra_items", *TOTAL_COLUMNS
    ).distinct()


def compute_basket_totals(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute item counts and totals per shop and tier without selecting individual products."""
    cost_ranges = compute_cost_ranges(get_eligible_products(products, categories))
    line_items = cost_ranges.unpivot(
        ["shop_id", "category", "is_extra"], list(TIERS), "tier", "line_cost"
    )
    return extract_totals(with_totals(line_items, ["shop_id", "tier"]))
