"""Tests for reconciling stored products with their latest page fetches, using synthetic markup."""

import json
from datetime import datetime

from larder.operators.reconciliation import reconcile_products
from tests.support.rows import make_df

EARLY = datetime(2020, 1, 1)
LATE = datetime(2020, 1, 2)


def make_page_fetch(url, name="Arroz", price=5, **overrides):
    offer = json.dumps({"name": name, "offers": {"price": price}})
    return {
        "url": url,
        "body": f'<script type="application/ld+json">{offer}</script>',
        **overrides,
    }


def make_redirect_fetch(url, target):
    return make_page_fetch(url, status=301, redirect_to=target)


def run_reconciliation(spark, urls, pages):
    """Return the result per URL for a product 'Arroz' priced at 5.0. Every fetch is duplicated."""
    defaults = {"shop_id": 1, "status": 200, "fetched_at": EARLY}
    fetches = [{"fetch_id": i, **defaults, **row} for i, row in enumerate(pages)] * 2
    base_product = {"shop_id": 1, "name": "Arroz", "price": 5.0}
    products = [
        {"product_id": i, **base_product, "url": url} for i, url in enumerate(urls)
    ]
    result_df = reconcile_products(
        make_df(spark, "stored_products", products),
        make_df(spark, "page_fetches", fetches),
    )
    return dict(
        zip(urls, (row[3:] for row in sorted(result_df.collect())), strict=True)
    )


def test_assigns_expected_reconciliation_status(spark):
    pages = [
        make_page_fetch(""),
        make_page_fetch("same"),
        make_page_fetch("dearer", price=5.01),
        make_page_fetch("both", name="arroz", price=6),
        make_page_fetch("free", price=0),
        make_page_fetch("404", status=404),
        make_page_fetch("410", status=410),
        make_page_fetch("500", status=500),
        make_page_fetch("timeout", status=None),
        make_page_fetch("elsewhere", shop_id=2),
        make_redirect_fetch("nowhere", ""),
    ]
    expected = {
        None: (None, "no_url", None, None),
        "": (None, "no_url", None, None),
        "same": ("same", "confirmed", "Arroz", 5.0),
        "dearer": ("dearer", "repriced", "Arroz", 5.01),
        "both": ("both", "renamed", "arroz", 6.0),
        "free": ("free", "no_offer", None, None),
        "404": ("404", "gone", None, None),
        "410": ("410", "gone", None, None),
        "500": ("500", "failed", None, None),
        "timeout": ("timeout", "failed", None, None),
        "elsewhere": ("elsewhere", "unchecked", None, None),
        "nowhere": ("nowhere", "failed", None, None),
    }
    assert run_reconciliation(spark, expected, pages) == expected


def test_uses_latest_fetch_and_follows_up_to_twenty_redirects(spark):
    pages = [
        *(make_redirect_fetch(f"hop{i + 1}", f"hop{i}") for i in range(21)),
        make_page_fetch("hop0"),
        make_redirect_fetch("loop", "loop"),
        make_redirect_fetch("lost", "unseen"),
        make_page_fetch("withdrawn", status=404, fetched_at=LATE),
        make_page_fetch("withdrawn"),
        make_redirect_fetch("tied", "hop0"),
        make_page_fetch("tied", price=7),
    ]
    expected = {
        "hop20": ("hop0", "confirmed", "Arroz", 5.0),
        "hop21": (None, "too_many", None, None),
        "loop": (None, "too_many", None, None),
        "lost": ("unseen", "unchecked", None, None),
        "withdrawn": ("withdrawn", "gone", None, None),
        "tied": ("tied", "repriced", "Arroz", 7.0),
    }
    assert run_reconciliation(spark, expected, pages) == expected
