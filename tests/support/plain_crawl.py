"""Brute-force reference implementations of the crawl queries, in pure Python on in-memory tables."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser
from itertools import pairwise
from types import SimpleNamespace
from xml.etree import ElementTree

AS_OF = datetime(2025, 3, 4)
CACHE_CUTOFF = datetime(2025, 3, 3)
UNITS = {"kg": (1, "kg"), "g": (1000, "kg"), "ml": (1000, "L"), "l": (1, "l")}
UNITS |= {"litro": (1, "L"), "litros": (1, "L")}


def is_ok(row):
    return row.status is not None and 200 <= row.status <= 299


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def parse_finite_number(value):
    try:
        return float(value) if math.isfinite(float(value)) else None
    except ValueError:
        return None


def _sorted_distinct_fetches(fetches):
    unique = {fetch.fetch_id: fetch for fetch in fetches}.values()
    return sorted(unique, key=lambda fetch: (fetch.fetched_at, fetch.fetch_id))


def _successful_fetches(fetches):
    return list(filter(is_ok, _sorted_distinct_fetches(fetches)))


def _latest_fresh_fetches(fetches):
    return {
        (f.shop_id, f.url): f
        for f in _successful_fetches(fetches)
        if CACHE_CUTOFF <= f.fetched_at <= AS_OF
    }


def _parse_xml(fetch):
    try:
        return ElementTree.fromstring(fetch.body or "")
    except ElementTree.ParseError:
        return None


def _extract_links(fetch, parent_tag):
    root = fetch and _parse_xml(fetch)
    loc_elements = (
        [] if root is None else root.findall(f".//{{*}}{parent_tag}/{{*}}loc")
    )
    return [link for loc in loc_elements if (link := (loc.text or "").strip())]


def _matching_rules(data, url, kind):
    rules = [
        rule
        for rule in data.url_rules
        if rule.kind == kind and rule.term in url.lower()
    ]
    return sorted(rules, key=lambda rule: rule.rule_id)


def _classify_url(data, url):
    block_rules = _matching_rules(data, url, "block")
    slug_rules = _matching_rules(data, url, "slug")
    outcomes = [("blocked", rule.rule_id, None) for rule in block_rules]
    outcomes += [("kept", rule.rule_id, rule.category) for rule in slug_rules]
    outcomes += [("no_slug", None, None)]
    return outcomes[0] if "/p" in url.lower() else ("no_marker", None, None)


def _listed_urls(data):
    return {
        (f.shop_id, url)
        for f in _successful_fetches(data.sitemap_fetches)
        for url in _extract_links(f, "url")
    }


class _PageParser(HTMLParser):
    """Collect a page's elements, and each text node with its parent and ancestor itemprops."""

    def __init__(self, body):
        super().__init__()
        self.path, self.elements, self.texts = [], [], []
        self.feed(body or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "hr", "img", "meta"):
            self.elements.append({**dict(attrs), "tag": tag, "text": ""})
            self.path.append(self.elements[-1])

    def handle_endtag(self, tag):
        while any(element["tag"] == tag for element in self.path):
            if self.path.pop()["tag"] == tag:
                break

    def handle_data(self, data):
        if self.path:
            self.path[-1]["text"] += data
            self.texts.append(
                (data, self.path[-1], [e.get("itemprop") for e in self.path[:-1]])
            )


def _extract_markup_brand(page):
    predicates = {
        "class": lambda parent, _: "brandName" in parent.get("class", "").split(),
        "class_part": lambda parent, _: "brand" in parent.get("class", ""),
        "itemprop": lambda parent, ancestor_props: parent.get("itemprop") == "name"
        and "brand" in ancestor_props,
    }
    matches = (
        (text.strip(), source)
        for source, predicate in predicates.items()
        for text, *context in page.texts
        if predicate(*context)
    )
    return next(matches, ("", "none"))


def _parse_pack(name, price):
    for start in range(len(name)):
        match = re.match(r"([0-9]+(?:[.,][0-9]*)?)\s*(\w+)", name[start:])
        if match and match[2].lower() in UNITS:
            divisor, unit = UNITS[match[2].lower()]
            size = float(match[1].replace(",", ".")) / divisor
            return size and (
                size,
                unit,
                f"{Decimal(repr(size)):f}{unit}",
                round(price / size, 2),
            )
    return None


def _typed_or_none(value, *types):
    return value if type(value) in types else None


@cache
def _offer(body):
    page = _PageParser(body)
    json_ld_selector = ("script", "application/ld+json")
    scripts = [
        e for e in page.elements if (e["tag"], e.get("type")) == json_ld_selector
    ]
    root = parse_strict_json(scripts[0]["text"]) if scripts else None
    product = (
        _typed_or_none(root[0] if _typed_or_none(root, list) else root, dict) or {}
    )
    brand = product.get("brand")
    prices = _typed_or_none(product.get("offers"), dict) or {}
    amount = _typed_or_none(
        prices.get("lowPrice" if prices.get("lowPrice") else "price"), int, float, str
    )

    offer = SimpleNamespace(name=_typed_or_none(product.get("name"), str))
    offer.brand = _typed_or_none(
        brand.get("name") if _typed_or_none(brand, dict) else brand, str
    )
    offer.price = None if amount is None else parse_finite_number(amount)
    offer.valid = bool(offer.name and (offer.price or 0) > 0)
    offer.filled = (offer.brand, "json") if offer.brand else _extract_markup_brand(page)
    offer.pack = offer.valid and _parse_pack(offer.name, offer.price)
    offer.record = offer.pack and (
        offer.name,
        offer.filled[0],
        offer.price,
        *offer.pack[2:],
    )
    return offer


def _extract_all_offers(data):
    return [
        (fetch, _offer(fetch.body)) for fetch in _successful_fetches(data.page_fetches)
    ]


def _count_sitemap_links(data, parent_tag):
    return [
        (fetch.fetch_id, link, fetch.shop_id, count)
        for fetch in _successful_fetches(data.sitemap_fetches)
        for link, count in Counter(_extract_links(fetch, parent_tag)).items()
    ]


def expand_sitemap_index(data):
    return [row for row in _count_sitemap_links(data, "sitemap") if "product" in row[1]]


def expand_urlsets(data):
    return _count_sitemap_links(data, "url")


def classify_sitemap_urls(data):
    return [(shop, url, *_classify_url(data, url)) for shop, url in _listed_urls(data)]


def url_rule_audit(data):
    urls = [url for _, url in _listed_urls(data) if "/p" in url.lower()]
    for rule in data.url_rules:
        matched = [url for url in urls if rule.term in url.lower()]
        decided = [
            url for url in matched if _classify_url(data, url)[1] == rule.rule_id
        ]
        conflicts = [
            u
            for u in matched
            if _matching_rules(data, u, "block") and _matching_rules(data, u, "slug")
        ]
        yield rule.rule_id, rule.kind, rule.term, len(matched), len(decided), len(
            conflicts
        )


def discover_product_urls(data):
    sitemaps = _latest_fresh_fetches(data.sitemap_fetches)
    return {
        (shop, url, _classify_url(data, url)[2])
        for (shop, root_url), sitemap in sitemaps.items()
        if root_url.endswith("/sitemap.xml")
        for child in _extract_links(sitemap, "sitemap")
        if "product" in child
        for url in _extract_links(sitemaps.get((shop, child)), "url")
        if _classify_url(data, url)[0] == "kept"
    }


def walk_nested_sitemaps(data):
    sitemaps = _latest_fresh_fetches(data.sitemap_fetches)
    queue = [key for key in sitemaps if key[1].endswith("/sitemap.xml")]
    depths = dict.fromkeys(queue, 0)
    for shop, url in queue:
        sitemap = sitemaps.get((shop, url))
        yield shop, url, depths[shop, url], bool(sitemap), len(
            set(_extract_links(sitemap, "url"))
        )
        for child in _extract_links(sitemap, "sitemap"):
            if (shop, child) not in depths:
                depths[shop, child] = depths[shop, url] + 1
                queue.append((shop, child))


def sitemap_changes(data):
    snapshots = defaultdict(list)
    for fetch in _successful_fetches(data.sitemap_fetches):
        if _parse_xml(fetch) is not None:
            snapshots[fetch.shop_id, fetch.url].append(
                (fetch.fetch_id, set(_extract_links(fetch, "url")))
            )
    for (shop, _), history in snapshots.items():
        for (old_id, old_urls), (new_id, new_urls) in pairwise(history):
            for url in old_urls ^ new_urls:
                yield new_id, url, shop, old_id, (
                    "added" if url in new_urls else "removed"
                )


def extract_page_offers(data):
    return [
        (f.fetch_id, o.name, o.brand, o.price, o.valid)
        for f, o in _extract_all_offers(data)
    ]


def fill_page_brands(data):
    return [
        (fetch.fetch_id, *offer.filled) for fetch, offer in _extract_all_offers(data)
    ]


def price_page_offers(data):
    return [
        (f.fetch_id, o.name, o.price, *o.pack)
        for f, o in _extract_all_offers(data)
        if o.pack
    ]


def scrape_product_feed(data):
    pages = _latest_fresh_fetches(data.page_fetches)
    for shop, url, category in discover_product_urls(data):
        if (shop, url) in pages and (record := _offer(pages[shop, url].body).record):
            yield shop, url, category, *record


def resume_crawl_frontier(data):
    attempts_by_page = defaultdict(list)
    for fetch in _sorted_distinct_fetches(data.page_fetches):
        if fetch.fetched_at <= AS_OF:
            attempts_by_page[fetch.shop_id, fetch.url].append(fetch)
    for shop, url, category in discover_product_urls(data):
        attempts = attempts_by_page[shop, url]
        cached = [f for f in attempts if f.status not in (None, 404, 500, 502, 503)]
        if not any(fetch.fetched_at >= CACHE_CUTOFF for fetch in cached):
            reason = "expired" if cached else "failed" if attempts else "never"
            yield shop, url, category, reason, len(attempts), (
                attempts[-1].fetched_at if attempts else None
            )


def crawl_yield(data):
    pages = _latest_fresh_fetches(data.page_fetches)
    discovered = discover_product_urls(data)
    for shop in data.shops:
        urls = [row for row in discovered if row[0] == shop.shop_id]
        offers = [
            (row[2], _offer(pages[row[:2]].body)) for row in urls if row[:2] in pages
        ]
        valid_count = sum(offer.valid for _, offer in offers)
        priced = [category for category, offer in offers if offer.pack]
        yield shop.shop_id, len(urls), len(offers), valid_count, len(priced), len(
            set(priced) - {None}
        )


def _resolve_redirects(pages, shop, url):
    for _ in range(21):
        page = pages.get((shop, url))
        if not (page and page.status in (301, 302, 303, 307, 308) and page.redirect_to):
            return url
        url = page.redirect_to
    return None


def _reconcile_product(product, page):
    if page is None:
        return "unchecked", None, None
    if not is_ok(page):
        return "gone" if page.status in (404, 410) else "failed", None, None
    offer = _offer(page.body)
    if not offer.valid:
        return "no_offer", None, None
    if offer.name != product.name:
        return "renamed", offer.name, offer.price
    return (
        "confirmed" if offer.price == product.price else "repriced",
        offer.name,
        offer.price,
    )


def reconcile_store_with_crawl(data):
    pages = {
        (fetch.shop_id, fetch.url): fetch
        for fetch in _sorted_distinct_fetches(data.page_fetches)
    }
    for product in data.stored_products:
        stored_fields = product.product_id, product.shop_id, product.price
        if url := product.url and _resolve_redirects(
            pages, product.shop_id, product.url
        ):
            yield *stored_fields, url, *_reconcile_product(
                product, pages.get((product.shop_id, url))
            )
        else:
            yield *stored_fields, None, (
                "too_many" if product.url else "no_url"
            ), None, None


def stream_page_offers(data):
    for fetch, offer in _extract_all_offers(data):
        outcome, _, category = _classify_url(data, fetch.url)
        if outcome == "kept" and offer.record:
            fetch_fields = (fetch.fetch_id, fetch.shop_id, fetch.url, fetch.fetched_at)
            yield *fetch_fields, category, *offer.record


def stream_listing_fetch_lag(data):
    pages = defaultdict(list)
    for fetch in _successful_fetches(data.page_fetches):
        pages[fetch.shop_id, fetch.url].append(fetch)
    for sitemap in _successful_fetches(data.sitemap_fetches):
        for url in set(_extract_links(sitemap, "url")):
            if _classify_url(data, url)[0] == "kept":
                matches = (
                    (page.fetch_id, delay // timedelta(milliseconds=1))
                    for page in pages[sitemap.shop_id, url]
                    if 0
                    <= (delay := page.fetched_at - sitemap.fetched_at).total_seconds()
                    <= 3600
                )
                yield sitemap.fetch_id, url, sitemap.shop_id, *next(
                    matches, (None, None)
                )
