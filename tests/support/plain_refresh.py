"""Reference implementation of the refresh: diff the full history before and after the loads."""

from collections import Counter

import duckdb

from larder.queries import get_sql_definitions
from tests.support import plain_loads
from tests.support.rows import make_arrow_table

_LOADED_COLUMNS = (
    "shop_id name file_id category_id brand price pack_label unit_price url".split()
)


def _history(data, new_products=(), new_rates=()):
    new_rows_by_table = {"stored_products": new_products, "stored_rates": new_rates}
    with duckdb.connect() as connection:
        for name in ("basket_categories", "shops", *new_rows_by_table):
            rows = [*map(vars, getattr(data, name)), *new_rows_by_table.get(name, ())]
            connection.register(name, make_arrow_table(name, rows))
        rows = connection.sql(get_sql_definitions()["report_basket_history"]).fetchall()
    return {row[:2]: row[2:] for row in rows}


def refresh_basket_reports(data):
    products = [
        dict(zip(_LOADED_COLUMNS, row)) for row in plain_loads.load_product_feed(data)
    ]
    rates = [
        {"series_id": series_id, "ref_date": ref_date, "rate_pct": rate}
        for series_id, ref_date, rate, payload_id in plain_loads.stream_index_load(data)
        if payload_id is not None
    ]
    products_per_shop = Counter(product["shop_id"] for product in products)
    rates_per_series = Counter(rate["series_id"] for rate in rates)
    series_by_shop = {shop.shop_id: shop.series_id for shop in data.shops}
    before = _history(data)
    after = _history(data, products, rates)
    absent = (None,) * 5
    for shop, year in before.keys() | after.keys():
        old = before.get((shop, year), absent)
        new = after.get((shop, year), absent)
        if old != new:
            change = (
                "added" if old is absent else "removed" if new is absent else "restated"
            )
            counts = products_per_shop[shop], rates_per_series[series_by_shop[shop]]
            yield shop, year, change, *new, old[1], old[3], *counts
