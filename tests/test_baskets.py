"""Tests for basket costs and cost history, using hand-calculated results for one shop."""

import math
import re
from collections import defaultdict
from datetime import date

import pytest

from larder.defaults import standard_basket
from larder.operators import baskets, inflation, shopping
from larder.queries.baskets import cheapest_pack_mix
from larder.toolkit.sequences import HOT_GROUP_ROWS_KEY
from tests.support.rows import assert_same_rows, make_df, read_dataset, settings

# Category ID, pack price, pack label and unit price. Product IDs are assigned in order from 1.
SHELF_PRODUCTS = [
    (1, 24.90, "5.0kg", 4.98),
    (1, 17.00, "2.0kg", 8.50),
    (1, 4.98, "1.0kg", 4.98),
    (2, 6.49, "1.0kg", 6.49),
    (2, 7.25, "0.5kg", 14.50),
    (3, 7.49, "0.9L", 8.32),
    (3, 10.94, "1.0l", 10.94),
    (4, 19.90, "5.0kg", 3.98),
    (4, 7.99, "1.0kg", 7.99),
    (5, 18.90, "0.5kg", 37.80),
    (5, 25.90, "0.3kg", 86.33),
    (6, 3.79, "0.5kg", 7.58),
    (6, 9.90, "0.5kg", 19.80),
    (7, 5.35, "1.0kg", 5.35),
    (7, 6.20, "0.5kg", 12.40),
    (8, 2.29, "1.0kg", 2.29),
    (8, 0.00, "1.0kg", 0.00),
]
RATES = {
    (2015, 12): 1.0,
    (2016, 1): 1.0,
    (2016, 2): 2.0,
    (2017, 1): 0.5,
    (2017, 2): -0.2,
    (2019, 1): 10.0,
    (2020, 1): 5.0,
}


@pytest.fixture
def products(spark):
    columns = [
        "product_id",
        "shop_id",
        "category_id",
        "price",
        "pack_label",
        "unit_price",
    ]
    rows = [
        dict(zip(columns, (n, 1, *row)))
        for n, row in enumerate(SHELF_PRODUCTS, start=1)
    ]
    return make_df(spark, "stored_products", rows)


def make_rates_df(spark, rates):
    rows = [
        {"series_id": 1, "ref_date": date(*year_month, 1), "rate_pct": rate}
        for year_month, rate in rates.items()
    ]
    return make_df(spark, "stored_rates", rows)


def history(spark, products, rates, **options):
    totals_df = baskets.compute_basket_totals(products, standard_basket(spark))
    shops_df = make_df(spark, "shops", [{"shop_id": 1, "series_id": 1}])
    return inflation.build_basket_history(
        totals_df, shops_df, make_rates_df(spark, rates), **options
    )


@pytest.mark.parametrize(
    ("tier", "ids", "packs", "costs"),
    [
        (
            "cheapest",
            (1, 8, 10, 4, 6, 14, 12, 16),
            (1, 0, 1, 2, 1, 1, 2, 1),
            (24.90, 3.98, 18.90, 12.98, 7.49, 2.67, 7.58, 2.29),
        ),
        (
            "dearest",
            (2, 9, 11, 5, 7, 15, 13, 16),
            (3, 1, 2, 4, 1, 1, 2, 1),
            (42.50, 7.99, 43.16, 29.00, 9.85, 6.20, 19.80, 2.29),
        ),
    ],
)
def test_basket_lines(spark, products, tier, ids, packs, costs):
    lines_df = baskets.report_lines(products, standard_basket(spark), [tier])
    actual_df = lines_df.orderBy("is_extra", "category").select(
        "product_id", "packs", "line_cost"
    )
    assert list(zip(*actual_df.collect())) == [ids, packs, costs]


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_are_exact_regardless_of_partitioning(spark, products, partitions):
    expected = [
        (1, "cheapest", 5, 3, 68.25, 12.54, 80.79),
        (1, "dearest", 5, 3, 132.5, 28.29, 160.79),
    ]
    inputs = products.repartition(partitions), standard_basket(spark)
    assert_same_rows(baskets.compute_basket_totals(*inputs), expected, tolerance=0)
    assert_same_rows(
        baskets.extract_totals(baskets.report_lines(*inputs)), expected, tolerance=0
    )


def test_extras_are_optional_but_a_core_item_is_required(spark, products):
    core_only_df = baskets.compute_basket_totals(
        products.filter("category_id <= 5"), standard_basket(spark)
    )
    assert [row.extra_total for row in core_only_df.collect()] == [0.0, 0.0]
    assert baskets.report_lines(
        products.filter("category_id > 5"), standard_basket(spark)
    ).isEmpty()


def test_line_cost_falls_back_to_pack_price(spark):
    rows = [(3.0, 9.0, 2.0), (0.0, 9.0, 2.0), (None, None, 2.0)]
    lines_df = spark.createDataFrame(
        rows, "unit_price double, price double, required_qty double"
    )
    assert_same_rows(lines_df.select(baskets.line_cost()), [(6.0,), (18.0,), (0.0,)])


def test_history_skips_missing_years_and_years_before_2016(spark, products):
    expected = [
        (1, 2016, 3.02, 60.05, 71.08, 116.57, 141.46),
        (1, 2017, 0.299, 61.86, 73.23, 120.10, 145.74),
        (1, 2019, 10.0, 62.05, 73.45, 120.45, 146.17),
        (1, 2020, 5.0, 68.25, 80.79, 132.50, 160.79),
    ]
    assert_same_rows(history(spark, products, RATES), expected, tolerance=0)


def test_history_with_following_year_convention(spark, products):
    rows = (
        history(spark, products, RATES, convention="following_year")
        .orderBy("year")
        .collect()
    )
    assert [row.cheapest_core for row in rows] == [58.91, 59.09, 65.00, 68.25]


def test_history_is_constant_with_zero_inflation(spark, products):
    rows = history(spark, products, dict.fromkeys(RATES, 0.0)).collect()
    assert [row.dearest_full for row in rows] == [160.79] * 4


def test_deflators_support_earlier_base_year(spark):
    annual_rates_df = inflation.compute_annual_rates(make_rates_df(spark, RATES))
    deflators_df = inflation.compute_deflators(annual_rates_df, base_year=2017).select(
        "year", "own_year"
    )
    assert dict(deflators_df.collect()) == {2017: [], 2016: [1.0302]}


def test_monthly_rates_compound_to_annual_rate(spark):
    rates_df = make_rates_df(spark, {(2020, month): 1.0 for month in range(1, 13)})
    assert inflation.compute_annual_rates(rates_df).first().annual_pct == 12.6825
    assert inflation.build_inflation_report(rates_df).first().annual_pct == 12.68


def test_unknown_tiers_and_conventions_are_rejected(products):
    with pytest.raises(ValueError, match="tiers"):
        baskets.select_best_offers(products, tiers=["median"])
    with pytest.raises(ValueError, match="convention"):
        inflation.deflate("price", "last_year")


@pytest.mark.parametrize("hot_rows", ["0", "1000"])
def test_tied_shops_share_rank_and_incomplete_baskets_are_excluded(spark, hot_rows):
    price_by_shop = {1: 3.0, 2: 1.0, 3: 2.0, 4: 1.0, 5: 2.0, 6: 0.5}
    rows = [
        {
            "shop_id": shop_id,
            "category_id": category_id,
            "price": price,
            "unit_price": price,
        }
        for shop_id, price in price_by_shop.items()
        for category_id in range(1, 6)
    ]
    products_df = make_df(spark, "stored_products", rows[:-1])
    shops_df = make_df(
        spark,
        "shops",
        [{"shop_id": shop_id, "city": "Rio"} for shop_id in price_by_shop],
    )
    with settings(spark, {HOT_GROUP_ROWS_KEY: hot_rows}):
        ranked_rows = shopping.rank_shops_in_city(
            products_df, standard_basket(spark), shops_df
        ).collect()
    assert {row.shop_id: row.city_rank for row in ranked_rows} == {
        2: 1,
        4: 1,
        3: 3,
        5: 3,
        1: 5,
    }
    assert {(row.city_shops, row.city_best) for row in ranked_rows} == {(5, 9.4)}


def test_pack_mix_is_feasible_and_optimal(spark, folder):
    dataset = read_dataset(folder)
    basket_items = {item.category_id: item for item in dataset.basket_categories}
    required_quantities = {
        item.category: round(item.required_qty * 1000) for item in basket_items.values()
    }
    packs_by_shop_category = defaultdict(dict)
    for product in dataset.stored_products:
        size_match = re.match(r"\d+(\.\d+)?", product.pack_label or "")
        size = round(float(size_match[0]) * 1000) if size_match else 0
        has_valid_prices = all(
            0 < (price or 0) < math.inf for price in (product.price, product.unit_price)
        )
        if size and has_valid_prices and product.category_id in basket_items:
            category_packs = packs_by_shop_category[
                product.shop_id, basket_items[product.category_id].category
            ]
            category_packs[product.product_id] = (round(product.price * 100), size)

    rows = cheapest_pack_mix(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(packs_by_shop_category)
    for row in rows:
        packs, best_by_qty = packs_by_shop_category[row[:2]], [(0, 0)]
        for qty in range(1, required_quantities[row.category] + 1):
            candidates = (
                (best_by_qty[max(qty - size, 0)], cents, size)
                for cents, size in packs.values()
            )
            best_by_qty.append(
                min(
                    (prev[0] + cents, prev[1] + size)
                    for prev, cents, size in candidates
                )
            )
        pack_counts = (map(int, pair.split(":")) for pair in row.mix.split(","))
        selected_packs = [
            packs[product_id] for product_id, count in pack_counts for _ in range(count)
        ]
        assert (
            (row.cost_cents, row.bought)
            == best_by_qty[-1]
            == tuple(map(sum, zip(*selected_packs)))
        )
