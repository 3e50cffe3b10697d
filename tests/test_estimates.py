"""Validate sketches against exact results and models against held-out data."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from larder.defaults import standard_basket
from larder.models.categories import categorize_new_records
from larder.models.fair_prices import predict_unit_prices
from larder.models.forecasts import forecast_year, project_baskets
from larder.models.imputation import impute_basket_prices
from larder.models.price_changes import predict_changes
from larder.models.price_tiers import assign_price_tiers
from larder.queries import get_all_queries
from larder.queries.estimates import CUTOFF
from larder.sources.dataset import Dataset
from tests.support.expected import expected_rows
from tests.support.rows import assert_same_rows, make_df, run_sql

VALID_PRICE_FILTER = (
    "isfinite(price) AND price > 0 AND isfinite(unit_price) AND unit_price > 0"
)
RECORDS_SQL = """(
    SELECT DISTINCT *, date_trunc('month', scraped_at)::DATE AS scrape_month,
           scraped_at >= '2025-01-01' AS is_new
    FROM feed_records JOIN basket_categories USING (category)
)"""


@pytest.fixture
def query(spark, folder):
    return lambda name: get_all_queries()[name](spark, folder).toArrow().to_pandas()


@pytest.fixture
def sql(folder):
    return lambda statement: run_sql(folder, statement).to_pandas()


@pytest.fixture
def has_signal(folder, sample_folder):
    """Check accuracy only on the sample dataset; the edge-case dataset is random by design."""
    return folder == sample_folder


def join_actual_and_expected(actual, expected, *join_keys):
    """Join the two DataFrames, asserting that their keys match one-to-one."""
    joined = actual.merge(
        expected, on=list(join_keys), suffixes=("", "_true"), validate="1:1"
    )
    assert len(joined) == len(actual) == len(expected) > 0
    return joined


def test_approx_assortment_counts_are_within_tolerance(query, sql):
    exact = sql(f"""
        WITH named AS (FROM {RECORDS_SQL} WHERE name <> '' AND url <> '')
        SELECT category, scrape_month, count(DISTINCT (shop_id, url)) AS listings,
               count(DISTINCT name) AS names, count(DISTINCT shop_id) AS shops,
               (SELECT count(DISTINCT (shop_id, url)) FROM named
                WHERE category = n.category AND scrape_month <= n.scrape_month) AS listings_to_date
        FROM named n GROUP BY category, scrape_month
    """)
    joined = join_actual_and_expected(
        query("approx_assortment_counts"), exact, "category", "scrape_month"
    )
    for column in exact.columns[2:]:
        assert list(joined[column]) == pytest.approx(
            list(joined[f"{column}_true"]), rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_one_percent(query, sql):
    exact = sql(
        f"""SELECT category, scrape_month, list(unit_price ORDER BY unit_price) AS prices
        FROM {RECORDS_SQL} WHERE {VALID_PRICE_FILTER} GROUP BY ALL"""
    )
    joined = join_actual_and_expected(
        query("approx_price_quantiles"), exact, "category", "scrape_month"
    )
    for row in joined.itertuples():
        assert row.records == len(row.prices)
        for quantile, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            lower_rank = (row.prices < value).mean()
            upper_rank = (row.prices <= value).mean()
            assert lower_rank - 0.01 <= quantile <= upper_rank + 0.01


def test_frequent_brands_include_heavy_hitters_and_omit_rare_brands(query, sql):
    exact = sql(
        f"""SELECT category, trim(lower(brand), ' ') AS brand_key, count(*) AS n,
            sum(n) OVER (PARTITION BY category)::BIGINT AS total
        FROM {RECORDS_SQL} WHERE brand_key <> '' GROUP BY category, brand_key"""
    )
    joined = exact.merge(query("frequent_brands"), how="outer", validate="1:1")
    reported = joined[joined.records.notna()]
    omitted = joined[joined.records.isna()]
    assert (omitted.n < 0.02 * omitted.total).all() and (
        reported.n >= 0.01 * reported.total
    ).all()
    assert ((reported.records - reported.n).abs() <= 0.005 * reported.total).all()
    assert (reported.category_records == reported.total).all()


def test_categories_are_predicted_from_product_names(query, sql, has_signal):
    holdout = sql("""SELECT DISTINCT record_id, b.category AS known_category
        FROM feed_records r LEFT JOIN basket_categories b ON b.category = r.category
        WHERE name <> '' AND scraped_at >= '2025-01-01'""")
    joined = join_actual_and_expected(
        query("learn_product_category"), holdout, "record_id", "known_category"
    )
    assert (
        joined.predicted_category.notna().all()
        and joined.confidence.between(0, 1).all()
    )
    assert (
        joined.groupby(joined.name.str.casefold()).predicted_category.nunique().max()
        == 1
    )
    if has_signal:
        labelled = joined.dropna()
        assert (labelled.predicted_category == labelled.known_category).mean() >= 0.99


def test_fair_prices_outperform_category_median_baseline(query, sql, has_signal):
    holdout = sql(f"""SELECT record_id, unit_price,
            median(unit_price) FILTER (NOT is_new) OVER (PARTITION BY category) AS baseline
        FROM {RECORDS_SQL} WHERE {VALID_PRICE_FILTER} QUALIFY is_new""")
    joined = join_actual_and_expected(
        query("learn_fair_unit_price"), holdout, "record_id", "unit_price"
    )
    errors = np.log(
        joined[["expected_unit_price", "baseline"]].div(joined.unit_price, axis=0)
    ).abs()
    assert np.isfinite(errors.expected_unit_price).all()
    if has_signal:
        assert errors.expected_unit_price.mean() <= 0.4 * errors.baseline.mean()


def test_price_change_predictions_meet_auc_threshold(query, sql, has_signal):
    holdout = sql("""
        SELECT record_id,
               price <> lag(price) OVER (PARTITION BY shop_id, url ORDER BY scraped_at) AS changed
        FROM (
            SELECT shop_id, url, scraped_at, max(record_id) AS record_id,
                   arg_max(price, record_id) AS price
            FROM feed_records WHERE url <> '' AND isfinite(price) AND price > 0 GROUP BY ALL
        )
        QUALIFY changed IS NOT NULL AND scraped_at >= '2025-01-01'
    """)
    joined = join_actual_and_expected(
        query("predict_price_changes"), holdout, "record_id", "changed"
    )
    assert joined.probability.between(0, 1).all()
    if has_signal:
        changed = joined.probability[joined.changed]
        unchanged = joined.probability[~joined.changed]
        assert np.greater.outer(changed.to_numpy(), unchanged.to_numpy()).mean() >= 0.7


def test_forecasts_outperform_series_mean_baseline(query, sql, has_signal):
    holdout = sql("""
        SELECT series_id, ref_date, baseline, rate_pct AS actual_pct
        FROM (
            SELECT series_id, make_date(2024, unnest(range(1, 13)), 1) AS ref_date,
                   avg(rate_pct) AS baseline
            FROM stored_rates WHERE year(ref_date) < 2024 GROUP BY series_id HAVING count(*) >= 36
        ) LEFT JOIN stored_rates USING (series_id, ref_date)
    """)
    joined = join_actual_and_expected(
        query("forecast_index_rates"), holdout, "series_id", "ref_date", "actual_pct"
    )
    assert np.isfinite(joined.forecast_pct).all()
    if has_signal:
        errors = (
            joined[["forecast_pct", "baseline"]]
            .sub(joined.actual_pct, axis=0)
            .abs()
            .mean()
        )
        assert errors.forecast_pct <= 0.6 * errors.baseline


def test_projections_apply_compounded_forecast_rates_to_totals(
    spark, folder, query, sql
):
    forecast = forecast_year(
        Dataset(spark, folder).table("stored_rates"), 2025, 1
    ).toPandas()
    assert set(forecast.series_id) == set(sql("FROM stored_rates").series_id)
    forecast = forecast.sort_values("ref_date")
    forecast["growth"] = (
        (1 + forecast.forecast_pct / 100).groupby(forecast.series_id).cumprod()
    )
    totals = expected_rows("publish_basket_reports", folder).to_pandas()
    expected = totals.merge(sql("FROM shops")).merge(forecast)
    joined = join_actual_and_expected(
        query("project_basket_costs"), expected, "shop_id", "tier", "ref_date"
    )
    for column in ("core_total", "full_total"):
        assert np.allclose(joined[column], joined[f"{column}_true"] * joined.growth)


def test_short_series_are_projected_from_available_rates(spark):
    months = [
        (1, date(2024, 12, 1), 10.0),
        (2, date(2015, 1, 1), 1.0),
        (2, date(2015, 2, 1), 4.0),
    ]
    rates = [
        dict(zip(["series_id", "ref_date", "rate_pct"], month)) for month in months
    ]
    shops = make_df(spark, "shops", [{"shop_id": n, "series_id": n} for n in (1, 2)])
    totals = shops.selectExpr(
        "shop_id", "'cheapest' tier", "100D core_total", "200D full_total"
    )
    projected = project_baskets(
        totals, shops, make_df(spark, "stored_rates", rates), 2025
    )
    assert projected.count() == 24
    expected = [(1, 10.0, 110.0), (1, 10.0, 121.0), (1, 10.0, 133.1)]
    expected += [(2, 1.5, 101.5), (2, 3.5, 105.0525), (2, 2.5, 107.6788125)]
    first_quarter = projected.where("month(ref_date) <= 3").select(
        "shop_id", "forecast_pct", "core_total"
    )
    assert_same_rows(first_quarter, expected)


def test_models_have_no_target_leakage(spark, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    records, categories, rates = dataset.tables(
        "feed_records", "basket_categories", "stored_rates"
    )

    def assert_no_leakage(predict, df, target_col, perturbed_expr):
        assert_same_rows(
            predict(df.withColumn(target_col, F.expr(perturbed_expr))),
            predict(df),
            1e-6,
        )

    assert_no_leakage(
        lambda df: categorize_new_records(df, categories, CUTOFF).drop(
            "known_category"
        ),
        records,
        "category",
        "if(year(scraped_at) = 2025, 'Sal', category)",
    )
    assert_no_leakage(
        lambda df: predict_unit_prices(df, categories, CUTOFF).drop("unit_price"),
        records,
        "unit_price",
        "unit_price * if(year(scraped_at) = 2025, 3, 1)",
    )
    assert_no_leakage(
        lambda df: predict_changes(df, CUTOFF).drop("changed"),
        records.where("scraped_at <= '2025-01-07'"),
        "price",
        "price * if(scraped_at = '2025-01-07', 3, 1)",
    )
    assert_no_leakage(
        lambda df: forecast_year(df, 2024),
        rates,
        "rate_pct",
        "if(year(ref_date) >= 2024, 99, rate_pct)",
    )


def test_models_handle_single_training_record(spark):
    offer = {"shop_id": 1, "url": "u", "name": "Sal", "category": "Sal", "price": 2.0}
    unseen_offer = {"shop_id": 2, "name": "?", "category": "Café", "price": 9.0}
    rows = [
        {
            **row,
            "record_id": n,
            "unit_price": row["price"],
            "scraped_at": CUTOFF + timedelta(n),
        }
        for n, row in enumerate([offer, offer, unseen_offer], start=-1)
    ]
    records = make_df(spark, "feed_records", rows)
    basket = standard_basket(spark)
    predicted_categories = categorize_new_records(records, basket, CUTOFF).select(
        "predicted_category"
    )
    assert_same_rows(predicted_categories, [("Sal",)] * 2)
    predicted_prices = predict_unit_prices(records, basket, CUTOFF).select(
        "expected_unit_price"
    )
    assert_same_rows(predicted_prices, [(2.0,)] * 2)
    assert_same_rows(predict_changes(records, CUTOFF), [(0, 1, False, 1 / 3)])


def test_price_levels_converge_to_least_squares_solution(query, sql):
    observed = sql(
        f"""SELECT shop_id, category_id || name AS good, ln(min(unit_price)) AS y
        FROM stored_products WHERE {VALID_PRICE_FILTER} GROUP BY shop_id, good
        QUALIFY count(*) OVER (PARTITION BY good) >= 2"""
    )
    shops = pd.get_dummies(observed.shop_id)
    products = pd.get_dummies(observed.good)
    design = np.hstack([shops, products]).astype(float)
    penalty = np.diag([1.0] * shops.shape[1] + [0.0] * products.shape[1])
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ observed.y)[
        : shops.shape[1]
    ]
    exact = pd.DataFrame(
        {"shop_id": shops.columns, "goods": shops.sum(), "level": np.exp(effects)}
    )
    joined = join_actual_and_expected(
        query("shop_price_levels"), exact, "shop_id", "goods"
    )
    assert np.allclose(joined.price_level, joined.level, rtol=0.005, atol=0)


def test_tiers_are_ordered_and_nearly_optimal(query, sql):
    inliers = sql(
        f"""SELECT product_id,
            quantile_disc(unit_price, 0.5) OVER (PARTITION BY category_id) AS middle
        FROM stored_products WHERE {VALID_PRICE_FILTER} QUALIFY unit_price BETWEEN middle / 4 AND middle * 4"""
    )
    joined = join_actual_and_expected(
        query("cluster_price_tiers"), inliers, "product_id"
    )
    for _, group in joined.sort_values("unit_price").groupby("category_id"):
        assert group.tier.is_monotonic_increasing and set(group.tier) == {1, 2, 3}
        assert group.groupby("unit_price").tier.nunique().max() == 1
        log_prices = np.log(group.unit_price)
        assert np.allclose(
            np.log(group.tier_price), log_prices.groupby(group.tier).transform("mean")
        )
        splits = combinations(np.flatnonzero(np.diff(log_prices)) + 1, 2)
        min_sse = min(
            sum(p.var() * len(p) for p in np.split(log_prices.to_numpy(), split))
            for split in splits
        )
        assert (
            (log_prices - np.log(group.tier_price)) ** 2
        ).sum() <= min_sse * 1.001 + 1e-9


def test_tiers_require_three_distinct_prices(spark):
    prices = [(1, 5.0), (1, 5.0000001), (1, 9.0), (2, 5.0), (2, 6.0), (2, 6.0)]
    rows = [
        {"category_id": c, "price": 1.0, "unit_price": price} for c, price in prices
    ]
    tiers = assign_price_tiers(make_df(spark, "stored_products", rows)).select(
        "unit_price", "tier"
    )
    assert_same_rows(tiers, [(5.0, 1), (5.0000001, 2), (9.0, 3)])


def test_imputation_fills_all_basket_lines_and_preserves_stored_prices(query, sql):
    basket_lines = sql(f"""SELECT shop_id, category, (
            SELECT min(unit_price) FROM stored_products
            WHERE shop_id = s.shop_id AND category_id = c.category_id AND {VALID_PRICE_FILTER}
        ) AS stored FROM shops s, basket_categories c""")
    joined = join_actual_and_expected(
        query("impute_basket_gaps"), basket_lines, "shop_id", "category"
    )
    assert (joined.unit_price > 0).all() and joined.imputed_share.between(0, 1).all()
    assert ((joined.source == "stored") == (joined.unit_price == joined.stored)).all()
    assert np.allclose(
        joined.full_total, joined.groupby("shop_id").line_cost.transform("sum")
    )


@pytest.mark.parametrize(("source", "gain"), [("scraped", 0.6), ("modelled", 1.0)])
def test_imputation_outperforms_median_baseline_on_held_out_basket_lines(
    spark, data_root, source, gain
):
    dataset = Dataset(spark, data_root / "sf0.1")
    products, records, *lookups = dataset.tables(
        "stored_products", "feed_records", "basket_categories", "shops"
    )
    ground_truth = (
        impute_basket_prices(products, records, *lookups)
        .where("source = 'stored'")
        .toPandas()
    )
    ground_truth["baseline"] = ground_truth.groupby("category").unit_price.transform(
        "median"
    )
    train_products = products.where("(shop_id + category_id) % 8 != 0")
    scraped_records = records if source == "scraped" else records.limit(0)
    imputed = impute_basket_prices(train_products, scraped_records, *lookups).where(
        F.col("source") == source
    )

    joined = ground_truth.merge(
        imputed.toPandas(), on=["shop_id", "category"], suffixes=("_true", "")
    )
    errors = (
        np.log(joined[["unit_price", "baseline"]].div(joined.unit_price_true, axis=0))
        .abs()
        .mean()
    )
    assert len(joined) > 500 and errors.unit_price < gain * errors.baseline
