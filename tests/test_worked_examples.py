"""Test queries against small hand-computed examples covering boundaries, ties and zero divisors."""

from datetime import date, datetime, timedelta

import pytest

from larder.queries import get_all_queries
from tests.support.rows import assert_same_rows, write_dataset

TICK = timedelta(microseconds=1)
JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))


def timestamp_at(days: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 (a Monday)."""
    return datetime(2024, 1, 1) + timedelta(days, seconds)


def date_at(days: int) -> date:
    return timestamp_at(days).date()


def rows(columns: str, *values, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def records(columns: str, *values) -> list[dict]:
    """Build feed records with IDs starting at 1, duplicating each to simulate redelivery."""
    defaults = {
        "shop_id": 1,
        "url": "a",
        "name": "n",
        "category": "Arroz",
        "scraped_at": timestamp_at(),
    }
    base_rows = rows(columns, *values, price=1.0, unit_price=1.0, **defaults)
    return [
        {"record_id": n, "landed_at": row["scraped_at"]} | row
        for n, row in enumerate(base_rows, 1)
    ] * 2


def products(columns: str, *values) -> list[dict]:
    """Build stored product rows with IDs starting at 1."""
    base_rows = rows(
        columns, *values, shop_id=1, category_id=1, price=1.0, unit_price=1.0
    )
    return [
        {"product_id": n, "name": f"p{n}"} | row for n, row in enumerate(base_rows, 1)
    ]


def rates(*values) -> list[dict]:
    base_rows = rows("series_id ref_date rate_pct", *values)
    return [{"rate_id": n} | row for n, row in enumerate(base_rows)]


def fetches(columns: str, *values) -> list[dict]:
    base_rows = rows(columns, *values, shop_id=1, url="a")
    return [{"fetch_id": n} | row for n, row in enumerate(base_rows)] * 2


BASKET = rows(
    "category_id category required_qty is_extra",
    (1, "Arroz", 5.0, False),
    (2, "Feijão", 2.0, False),
    (3, "Sal", 1.0, True),
    unit="kg",
)
SHOPS = rows(
    "shop_id city province series_id",
    (1, "X", "P", 1),
    (2, "X", "P", 2),
    (3, *[None] * 3),
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        dataset_dir = write_dataset(
            tmp_path / query_name,
            {"basket_categories": BASKET, "shops": SHOPS} | tables,
        )
        assert_same_rows(get_all_queries()[query_name](spark, dataset_dir), expected)

    return assert_query_result


def test_reverted_price_starts_new_interval(check):
    observations = [
        (timestamp_at(0), 2.0),
        (timestamp_at(1), 9.0),
        (timestamp_at(1), 2.0),
        (timestamp_at(2), 3.0),
        (timestamp_at(90), 2.0),
    ]
    expected = [
        (timestamp_at(0), timestamp_at(2), 2.0, 2),
        (timestamp_at(2), timestamp_at(90), 3.0, 1),
        (timestamp_at(90), None, 2.0, 1),
    ]
    feed = records("scraped_at price", *observations)
    check(
        "price_history_intervals",
        [(1, "a", *row) for row in expected],
        feed_records=feed,
    )


def test_promotion_price_and_duration_thresholds_are_inclusive(check):
    def make_price_dip(url, promo_price, ended_at, price_after=10.0):
        return [
            (url, timestamp_at(0), 10.0),
            (url, timestamp_at(1), promo_price),
            (url, ended_at, price_after),
        ]

    observations = (
        make_price_dip("a", 9.0, timestamp_at(61))
        + make_price_dip("long", 9.0, timestamp_at(61) + TICK)
        + make_price_dip("shallow", 9.01, timestamp_at(2))
    )
    feed = records(
        "url scraped_at price",
        *observations,
        *make_price_dip("stays low", 9.0, timestamp_at(2), 9.99),
    )
    check(
        "promotion_dips",
        [(1, "a", timestamp_at(1), timestamp_at(61), 1000, 900, 1000)],
        feed_records=feed,
    )


def test_shrinkflation_requires_same_unit_smaller_pack_and_higher_unit_price(check):
    packs = [
        ("1.0kg", 5.0),
        ("0.9KG", 5.5),
        ("0.8kg", 5.5),
        ("0.7L", 6.0),
        ("0.7l", 7.0),
    ]
    feed = records(
        "scraped_at pack_label unit_price",
        *[(timestamp_at(day), *pack) for day, pack in enumerate(packs)],
    )
    check(
        "shrinkflation_events",
        [(1, "a", timestamp_at(1), 1.0, 0.9, 5.0, 5.5)],
        feed_records=feed,
    )


def test_churn_reconciles_with_listing_count_changes(check):
    urls_by_day = {0: "ab", 3: "bcd", 9: "ad"}
    feed = records(
        "scraped_at url",
        *[
            (timestamp_at(day), url)
            for day, urls in urls_by_day.items()
            for url in urls
        ],
    )
    expected = [
        (1, date_at(0), 2, 2, 0, 0),
        (1, date_at(3), 3, 2, 0, 1),
        (1, date_at(9), 2, 0, 1, 2),
    ]
    check("catalog_churn", expected, feed_records=feed)


def test_daily_basket_requires_core_item(check):
    observations = [
        (timestamp_at(), "Arroz", 2.0),
        (timestamp_at(), "Arroz", 3.0),
        (timestamp_at(), "Sal", 1.5),
        (timestamp_at(1), "Sal", 1.0),
    ]
    feed = records(
        "scraped_at category unit_price", *observations, (timestamp_at(), "Feijão", 0.0)
    )
    check(
        "daily_basket_cost", [(1, JAN, 1, 1, 10.0, 11.5, 15.0, 16.5)], feed_records=feed
    )


def test_price_is_carried_forward_up_to_45_days(check):
    observations = [
        ("a", timestamp_at(15), 2.0),
        ("old", timestamp_at(15) - TICK, 1.0),
        ("new", timestamp_at(31), 3.0),
    ]
    expected = [(1, JAN, 2, 0, 1, 5.0), (1, FEB, 2, 1, 1, 10.0)]
    check(
        "month_end_basket_cost",
        expected,
        feed_records=records("url scraped_at unit_price", *observations),
    )


def test_basket_changes_are_classified_by_cause(check):
    rice_prices = [
        (0, "b", 2.0),
        (0, "a", 2.0),
        (1, "a", 3.0),
        (2, "b", 1.0),
        (3, "a", 1.0),
    ]
    observations = [
        (timestamp_at(day), url, price, "Arroz") for day, url, price in rice_prices
    ] + [(timestamp_at(1), "s", 4.0, "Sal")]
    expected = [
        (1, date_at(1), "Arroz", date_at(0), 10.0, 15.0, "repriced"),
        (1, date_at(1), "Sal", date_at(0), None, 4.0, "entered"),
        (1, date_at(2), "Arroz", date_at(1), 15.0, 5.0, "switched"),
        (1, date_at(2), "Sal", date_at(1), 4.0, None, "left"),
    ]
    feed = records("scraped_at url unit_price category", *observations)
    check("basket_change_by_category", expected, feed_records=feed)


def test_observed_inflation_chains_only_consecutive_months(check):
    observations = [
        ("a", timestamp_at(0), 9.0),
        ("a", timestamp_at(5), 1.0),
        ("b", timestamp_at(0), 1.0),
        ("a", timestamp_at(31), 2.0),
    ]
    feed = records(
        "url scraped_at unit_price",
        *observations,
        ("b", timestamp_at(31), 8.0),
        ("a", timestamp_at(91), 50.0),
    )
    expected = [(JAN, 0, None, 100.0), (FEB, 2, 4.0, 400.0), (APR, 0, None, 400.0)]
    check(
        "observed_category_inflation",
        [("Arroz", *row) for row in expected],
        feed_records=feed,
    )


def test_real_inflation_is_null_without_usable_official_rate(check):
    rice_prices = [
        (timestamp_at(day), "Arroz", price)
        for day, price in [(0, 2.0), (31, 3.0), (60, 6.0), (91, 3.0)]
    ]
    feed = records(
        "scraped_at category unit_price",
        *rice_prices,
        (timestamp_at(31), "Feijão", 9.0),
    )
    expected = [
        (1, FEB, 1, 1.5, 1.25, 1.2),
        (1, MAR, 1, 2.0, 0.0, None),
        (1, APR, 1, 0.5, None, None),
    ]
    official_rates = rates((1, FEB, 25.0), (1, MAR, -100.0))
    check(
        "shop_vs_official_inflation",
        expected,
        feed_records=feed,
        stored_rates=official_rates,
    )


def test_rollup_counts_every_product_at_each_level(check):
    product_rows = products(
        "shop_id unit_price", (1, 1.0), (1, 2.0), (2, 6.0), (9, 7.0)
    )
    known_region_stats = ("Arroz", 3, 2, 1.0, 3.0, 6.0)
    unknown_region_stats = ("Arroz", 1, 1, 7.0, 7.0, 7.0)
    expected = [
        ("city", "P", "X", *known_region_stats),
        ("province", "P", "", *known_region_stats),
    ]
    expected += [
        ("city", "", "", *unknown_region_stats),
        ("province", "", "", *unknown_region_stats),
    ]
    expected += [("all", "", "", "Arroz", 4, 3, 1.0, 4.0, 7.0)]
    check("regional_price_rollup", expected, stored_products=product_rows)


def test_price_spread_normalizes_names_and_uses_min_price_per_shop(check):
    listings = [
        (4, "Pão 1", 2.0),
        (2, "PAO  1", 2.0),
        (2, "pão-1", 50.0),
        (1, "Pão 1", 5.0),
    ]
    product_rows = products(
        "shop_id name price", *listings, (3, "pao 1!", 9.0), (1, "alone", 1.0)
    )
    check(
        "product_price_spread",
        [(1, "pao 1", 4, 2.0, 3.5, 9.0, 2)],
        stored_products=product_rows,
    )


def test_brand_premium_is_relative_to_all_products_in_shop_category(check):
    brand_prices = [
        (1, "A", 1.0),
        (1, "B", 1.0),
        (1, None, 8.0),
        (2, " a", 16.0),
        (2, "C", 0.25),
    ]
    product_rows = products("shop_id brand unit_price", *brand_prices, (3, "A", 99.0))
    expected = [
        (1, "a", 2, 2, 2.0, 1),
        (1, "b", 1, 1, 0.5, 0),
        (1, "c", 1, 1, 0.125, 1),
    ]
    check("brand_price_premium", expected, stored_products=product_rows)


def test_bulk_penalty_requires_strictly_smaller_pack_with_lower_unit_price(check):
    packs = [("1kg", 4.0), ("2KG", 4.0), ("5kg", 4.5), ("1kg", 5.0), ("9L", 9.0)]
    product_rows = products(
        "brand pack_label unit_price",
        *[("A", *pack) for pack in packs],
        ("B", "9kg", 9.0),
    )
    check(
        "bulk_pack_penalties",
        [(3, 1, 5.0, 4.5, 1, 1.0, 4.0)],
        stored_products=product_rows,
    )


def test_product_audit_reports_each_finding_type(check):
    product_rows = products(
        "shop_id category_id name brand pack_label unit_price",
        (1, 1, "clean", "A", "1.0kg", 1.005),
        (1, 1, "twin", "A", "1.0kg", 1.006),
        (1, 1, "twin", "", "1.0L", 1.0),
        (9, 9, "stray", "A", "1,0kg", 0.0),
    )
    expected = [
        (2, "wrong_unit_price", 1),
        (2, "shared_name", 1),
        (3, "shared_name", 1),
    ]
    expected += [(3, "no_brand", 1), (3, "wrong_unit", 1), (4, "unknown_shop", 9)]
    expected += [
        (4, "unknown_category", 9),
        (4, "bad_label", 9),
        (4, "not_rankable", 9),
    ]
    check("audit_stored_products", expected, stored_products=product_rows)


def test_name_collision_keeps_earliest_landed_record(check):
    observations = [
        ("n", "a", "A", timestamp_at(2), 2.0),
        ("n", "b", "", timestamp_at(1), 0.0),
        ("n", "c", "a", timestamp_at(1), 3.0),
    ]
    feed = records(
        "name url brand landed_at unit_price",
        *observations,
        ("N", "d", "A", timestamp_at(), 1.0),
    )
    check(
        "feed_name_collisions", [(1, JAN, "n", 3, 2, "b", 0.0, 2.0)], feed_records=feed
    )


def test_exactly_four_times_median_is_not_an_outlier(check):
    feed = records("unit_price", *zip([1.99, 2.0, 8.0, 9.0, 32.0, 32.01]))
    expected = [
        (1, 1, "Arroz", JAN, 1.99, 8.0, "low"),
        (6, 1, "Arroz", JAN, 32.01, 8.0, "high"),
    ]
    check("unit_price_outliers", expected, feed_records=feed)


def test_whole_pack_basket_rounds_up_and_breaks_ties_by_product_id(check):
    packs = [
        (1, "2kg", 4.0),
        (1, "5kg", 12.0),
        (1, "0.0004kg", 0.01),
        (3, "0.5kg", 0.75),
    ]
    expected = [(1, "Arroz", 1, 3, 1200, 1000, 1350), (1, "Sal", 4, 2, 150, 0, 1350)]
    product_rows = products("category_id pack_label price", *packs)
    check("whole_pack_basket", expected, stored_products=product_rows)


def test_median_basket_averages_two_middle_prices(check):
    prices = [
        (1, 1, 1.0),
        (1, 1, 2.0),
        (1, 1, 4.0),
        (1, 1, 4.0),
        (1, 3, 2.0),
        (2, 3, 7.0),
    ]
    expected = [
        (1, "Arroz", 4, 3.0, 15.0, 15.0, 17.0),
        (1, "Sal", 1, 2.0, 2.0, 15.0, 17.0),
    ]
    expected += [(2, "Sal", 1, 7.0, 7.0, 0.0, 7.0)]
    product_rows = products("shop_id category_id unit_price", *prices)
    check("median_basket", expected, stored_products=product_rows)


def test_cheapest_alternatives_have_three_distinct_brands(check):
    product_rows = products(
        "brand unit_price", ("A", 1.0), (" a", 1.0), (None, 3.0), ("B", 2.0), ("C", 3.0)
    )
    expected = [
        (1, 1, "p1", "a", 1.0, 5.0),
        (2, 4, "p4", "b", 2.0, 10.0),
        (3, 3, "p3", "", 3.0, 15.0),
    ]
    check(
        "cheapest_alternatives",
        [(1, "Arroz", *row) for row in expected],
        stored_products=product_rows,
    )


def test_split_basket_costs_less_than_cheapest_complete_single_shop_basket(check):
    product_rows = products(
        "shop_id category_id unit_price",
        (1, 1, 3.0),
        (1, 2, 4.0),
        (2, 1, 2.0),
        (3, 1, 1.0),
    )
    expected = [
        ("X", "Arroz", 3, 2, 2.0, 10.0, 18.0, 23.0),
        ("X", "Feijão", 2, 1, 4.0, 8.0, 18.0, 23.0),
    ]
    check("city_split_basket", expected, stored_products=product_rows)


def test_cross_shop_baskets_break_ties_by_product_id_in_both_tiers(check):
    product_rows = products("shop_id unit_price", (2, 3.0), (1, 3.0))
    line_item = ("Arroz", False, 1, 2, "p1", 1.0, 3.0, 15.0, 15.0)
    check(
        "market_extremes",
        [("cheapest", *line_item), ("dearest", *line_item)],
        stored_products=product_rows,
    )


def test_twelve_month_factor_requires_complete_window(check):
    months = [date(2023, month, 1) for month in range(1, 13)]
    monthly_rates = [100.0] + [0.0] * 11
    official_rates = rates(
        *zip([1] * 12, months, monthly_rates), (1, JAN, 50.0), (1, MAR, 10.0)
    )
    expected = [
        (1, months[n], 2023, n + 1, monthly_rates[n], 200.0, 2.0, None)
        for n in range(11)
    ]
    expected += [(1, months[11], 2023, 12, 0.0, 200.0, 2.0, 2.0)]
    expected += [
        (1, JAN, 2024, 13, 50.0, 300.0, 1.5, 1.5),
        (1, MAR, 2024, 14, 10.0, 330.0, 1.65, None),
    ]
    check("index_levels", expected, stored_rates=official_rates)


def test_index_gaps_reports_each_gap_type(check):
    first_month = date(2015, 1, 1)
    last_month = date(2024, 12, 1)
    expected = [
        (1, first_month, date(2023, 12, 1), 108, "leading", 1),
        (1, FEB, FEB, 1, "inner", 1),
        (1, APR, last_month, 9, "trailing", 1),
        (2, first_month, last_month, 120, "all", 1),
    ]
    official_rates = rates((1, JAN, 1.0), (1, MAR, 1.0), (2, date(2025, 1, 1), 1.0))
    check("index_gaps", expected, stored_rates=official_rates)


def test_both_deflation_conventions_skip_missing_years_and_stop_at_zero_divisor(check):
    rates_by_year = {2024: 100.0, 2023: 25.0, 2020: -100.0, 2016: 10.0, 2015: 10.0}
    expected = [
        (1, 2024, 10.0, 10.0),
        (1, 2023, 8.0, 5.0),
        (1, 2020, None, 4.0),
        (1, 2016, None, None),
    ]
    product_rows = products("shop_id price", (1, 10.0), (1, 0.0), (2, 10.0))
    official_rates = rates(
        *[(1, date(year, 6, 1), rate_pct) for year, rate_pct in rates_by_year.items()]
    )
    check(
        "deflate_product_prices",
        expected,
        stored_products=product_rows,
        stored_rates=official_rates,
    )


def test_real_prices_apply_only_strictly_later_rates(check):
    feed = records(
        "shop_id scraped_at",
        (1, timestamp_at(31) - TICK),
        (1, timestamp_at(31)),
        (1, timestamp_at(60)),
        (2, timestamp_at()),
    )
    expected = [
        (1, 1, 1.0, 2, 3.0),
        (2, 1, 1.0, 1, 1.5),
        (3, 1, 1.0, 0, 1.0),
        (4, 2, 1.0, None, None),
    ]
    official_rates = rates((1, FEB, 100.0), (1, MAR, 50.0))
    check("real_unit_prices", expected, feed_records=feed, stored_rates=official_rates)


def test_monthly_history_is_null_before_zero_divisor(check):
    product_rows = products("category_id unit_price", (1, 2.0), (1, 4.0), (3, 9.0))
    official_rates = rates((1, JAN, 7.0), (1, FEB, -100.0), (1, APR, 25.0))
    expected = [(1, APR, 10.0, 20.0), (1, FEB, 8.0, 16.0), (1, JAN, None, None)]
    check(
        "monthly_basket_history",
        expected,
        stored_products=product_rows,
        stored_rates=official_rates,
    )


def test_politeness_audit_at_crawl_delay_and_cache_ttl_boundaries(check):
    first_day_requests = [
        ("a", timestamp_at(), 200),
        ("b", timestamp_at(0, 1), 404),
        ("b", timestamp_at(0, 2) - TICK, 429),
    ]
    later_requests = [("a", timestamp_at(1), 200), ("a", timestamp_at(2) + TICK, 200)]
    expected = [
        (1, date_at(0), 3, 1, 0, 1),
        (1, date_at(1), 1, 0, 1, 0),
        (1, date_at(2), 1, 0, 0, 0),
    ]
    fetch_rows = fetches("url fetched_at status", *first_day_requests, *later_requests)
    check("audit_crawl_politeness", expected, page_fetches=fetch_rows)


def test_gap_of_exactly_300_seconds_does_not_split_session(check):
    last_fetched_at = timestamp_at(0, 600) + TICK
    fetch_rows = fetches(
        "fetched_at status",
        (timestamp_at(), 200),
        (timestamp_at(0, 300), 301),
        (last_fetched_at, None),
    )
    expected = [
        (1, timestamp_at(), timestamp_at(0, 300), 2, 1, 1, 0),
        (1, last_fetched_at, last_fetched_at, 1, 0, 0, 1),
    ]
    check("stream_crawl_sessions", expected, page_fetches=fetch_rows)


def test_price_change_of_exactly_20_percent_triggers_alert(check):
    feed = records(
        "scraped_at price",
        (timestamp_at(0), 10.0),
        (timestamp_at(1), 12.0),
        (timestamp_at(2), 9.6),
        (timestamp_at(3), 11.51),
    )
    expected = [
        (1, "a", timestamp_at(1), timestamp_at(0), 1000, 1200, "up"),
        (1, "a", timestamp_at(2), timestamp_at(1), 1200, 960, "down"),
    ]
    check("stream_price_alerts", expected, feed_records=feed)


def test_latest_price_is_selected_by_scrape_time_then_record_id(check):
    feed = records(
        "scraped_at price",
        (timestamp_at(5), 7.0),
        (timestamp_at(5), 8.0),
        (timestamp_at(1), 3.0),
        (timestamp_at(9), 0.0),
    )
    check(
        "stream_latest_prices",
        [(1, "a", 2, timestamp_at(5), "n", 8.0, 1.0, timestamp_at(1), 3.0)],
        feed_records=feed,
    )


def test_live_basket_excludes_withdrawn_listing(check):
    observations = [
        ("a", timestamp_at(0), 1.0),
        ("a", timestamp_at(1), 0.0),
        ("b", timestamp_at(0), 2.0),
        ("c", timestamp_at(0), 2.0),
    ]
    expected = [
        (1, "Arroz", tier, 3, "b", 2.0, 10.0, 10.0) for tier in ("cheapest", "dearest")
    ]
    check(
        "stream_live_basket",
        expected,
        feed_records=records("url scraped_at unit_price", *observations),
    )


def test_weeks_start_on_monday_and_one_day_delay_is_not_late(check):
    observations = [
        (1, timestamp_at(0), timestamp_at(1), 1.0),
        (2, timestamp_at(7) - TICK, timestamp_at(8), 4.0),
        (9, timestamp_at(7), timestamp_at(7), 3.0),
    ]
    expected = [
        (JAN, "P", "Arroz", 2, 1, 1.0, 2.5, 4.0),
        (date_at(7), "", "Arroz", 1, 0, 3.0, 3.0, 3.0),
    ]
    feed = records("shop_id scraped_at landed_at unit_price", *observations)
    check("stream_weekly_prices", expected, feed_records=feed)


def test_product_load_inserts_first_valid_record_per_new_name(check):
    observations = [
        ("n", timestamp_at(0), None),
        ("n", timestamp_at(2), 5.0),
        ("n", timestamp_at(1), -1.0),
        ("n", timestamp_at(1), 6.0),
    ]
    feed = records("name landed_at price", *observations, ("p1", timestamp_at(0), 9.0))
    expected = [(1, "n", 3, 1, None, -1.0, None, 1.0, "a")]
    check(
        "stream_product_load",
        expected,
        feed_records=feed,
        stored_products=products("price", [1.0]),
    )
