"""Schemas of the input tables. Timestamps are in UTC and stored without a time zone."""

from typing import NamedTuple

CATEGORIES = "category_id bigint, category string, required_qty double, unit string, is_extra boolean"
URL_RULES = "rule_id bigint, kind string, term string, category string"
SHOPS = (
    "shop_id bigint, shop_name string, city string, province string, series_id bigint"
)
SITEMAP_FETCHES = "fetch_id bigint, shop_id bigint, url string, status int, fetched_at timestamp_ntz, body string"
PAGE_FETCHES = (
    "fetch_id bigint, shop_id bigint, url string, status int, fetched_at timestamp_ntz, "
    "redirect_to string, body string"
)
FEED_FILES = "file_id bigint, shop_id bigint, landed_at timestamp_ntz, body string"

# Columns shared by all offer tables. ``price`` is per pack, and ``unit_price`` is per kilogram
# or litre.
OFFER = "name string, brand string, price double, pack_label string, unit_price double, url string"
OFFER_DETAILS = ["brand", "price", "pack_label", "unit_price", "url"]
OFFER_COLUMNS = ["name", *OFFER_DETAILS]

FEED_RECORDS = (
    "record_id bigint, shop_id bigint, scraped_at timestamp_ntz, landed_at timestamp_ntz, "
    f"category string, {OFFER}"
)
PRODUCTS = f"product_id bigint, shop_id bigint, category_id bigint, {OFFER}"
INDEX_PAYLOADS = "payload_id bigint, series_id bigint, status int, fetched_at timestamp_ntz, body string"
RATES = "rate_id bigint, series_id bigint, ref_date date, rate_pct double"

SCHEMAS_BY_TABLE = {
    "basket_categories": CATEGORIES,
    "url_rules": URL_RULES,
    "shops": SHOPS,
    "sitemap_fetches": SITEMAP_FETCHES,
    "page_fetches": PAGE_FETCHES,
    "feed_files": FEED_FILES,
    "feed_records": FEED_RECORDS,
    "stored_products": PRODUCTS,
    "index_payloads": INDEX_PAYLOADS,
    "stored_rates": RATES,
}


class FeedField(NamedTuple):
    """Mapping from a JSON feed key to a column, with the default to use if the key is missing."""

    key: str
    column: str
    data_type: str
    if_absent: str | float | None = None


# The seven keys of the feed format.
FEED_FIELDS = [
    FeedField("categoria", "category", "string"),
    FeedField("nome", "name", "string"),
    FeedField("marca", "brand", "string", ""),
    FeedField("preco", "price", "double", 0.0),
    FeedField("volume", "pack_label", "string"),
    FeedField("preco_por_kg", "unit_price", "double", 0.0),
    FeedField("url", "url", "string"),
]
