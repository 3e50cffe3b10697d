"""Reference implementations of the loads that process payloads and files sequentially."""

import re
from collections import defaultdict
from datetime import date

from tests.support.plain_crawl import parse_finite_number, is_ok, parse_strict_json

# Default value for each feed key, used when the key is missing.
FEED_DEFAULTS = {
    "categoria": None,
    "nome": None,
    "marca": "",
    "preco": 0.0,
    "volume": None,
    "preco_por_kg": 0.0,
    "url": None,
}


def _parse_rate_entry(value):
    fields = value if isinstance(value, dict) else {}
    ref_date = fields.get("data")
    rate = fields.get("valor")
    date_match = isinstance(ref_date, str) and re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})", ref_date
    )
    try:
        ref_date = date(*map(int, date_match.groups()[::-1])) if date_match else None
    except ValueError:
        ref_date = None
    return ref_date, (
        parse_finite_number(rate.replace(",", ".")) if isinstance(rate, str) else None
    )


def _parse_payloads(data):
    unique = {payload.payload_id: payload for payload in data.index_payloads}.values()
    for payload in sorted(unique, key=lambda p: (p.fetched_at, p.payload_id)):
        body = parse_strict_json(payload.body)
        if not is_ok(payload):
            yield payload, "http_error", []
        elif not isinstance(body, list):
            yield payload, "unreadable", []
        else:
            entries = list(map(_parse_rate_entry, body))
            yield payload, (
                "rejected" if any(None in e for e in entries) else "loaded"
            ), entries


def load_rates(data, stored):
    """Return the post-load {(series_id, ref_date): (rate, payload_id)} and per-payload counts."""
    table = {(rate.series_id, rate.ref_date): (rate.rate_pct, None) for rate in stored}
    load_counts = []
    for payload, outcome, entries in _parse_payloads(data):
        received = [
            e for e in entries if outcome == "loaded" and 2015 <= e[0].year <= 2024
        ]
        size_before = len(table)
        for ref_date, rate in received:
            table.setdefault((payload.series_id, ref_date), (rate, payload.payload_id))
        counts = (
            len(received),
            len(table) - size_before,
            len(received) - len(table) + size_before,
        )
        load_counts.append((payload.payload_id, payload.series_id, outcome, *counts))
    return table, load_counts


def parse_index_payloads(data):
    for payload, _, entries in _parse_payloads(data):
        for position, (ref_date, rate) in enumerate(entries):
            in_period = ref_date is not None and 2015 <= ref_date.year <= 2024
            state = (
                "bad" if None in (ref_date, rate) else "ok" if in_period else "outside"
            )
            yield payload.payload_id, position, payload.series_id, ref_date, rate, state


def index_load_counts(data):
    return load_rates(data, data.stored_rates)[1]


def stream_index_load(data):
    return [
        (*key, *value) for key, value in load_rates(data, data.stored_rates)[0].items()
    ]


def collect_price_index(data):
    annual = defaultdict(lambda: (0, 1.0))
    for series_id, ref_date, rate, _ in sorted(stream_index_load(data)):
        month_count, factor = annual[series_id, ref_date.year]
        annual[series_id, ref_date.year] = (month_count + 1, factor * (1 + rate / 100))
    return [
        (*key, n, round(round((f - 1) * 100, 4), 2)) for key, (n, f) in annual.items()
    ]


def index_revisions(data):
    versions = defaultdict(list)
    for payload, outcome, entries in _parse_payloads(data):
        for ref_date, rate in entries if outcome == "loaded" else []:
            versions[payload.series_id, ref_date].append((rate, payload.payload_id))
    for stored in data.stored_rates:
        history = versions[stored.series_id, stored.ref_date]
        if history and history[-1][0] != stored.rate_pct:
            distinct_count = len({rate for rate, _ in history})
            yield stored.series_id, stored.ref_date, stored.rate_pct, *history[
                -1
            ], distinct_count


def _has_valid_types(item):
    return isinstance(item, dict) and all(
        item.get(key) is None
        or type(item[key]) in ((int, float) if default == 0 else (str,))
        for key, default in FEED_DEFAULTS.items()
    )


def _feed_item_values(item):
    values = [item.get(key, default) for key, default in FEED_DEFAULTS.items()]
    return [float(value) if isinstance(value, int) else value for value in values]


def _parse_feed_files(data):
    unique = {file.file_id: file for file in data.feed_files}.values()
    for file in sorted(unique, key=lambda f: (f.landed_at, f.file_id)):
        body = parse_strict_json(file.body)
        yield file, (
            body
            if isinstance(body, list) and all(map(_has_valid_types, body))
            else None
        )


def read_feed_files(data):
    category_ids = {row.category: row.category_id for row in data.basket_categories}
    for file, items in _parse_feed_files(data):
        for position, (category, *offer) in enumerate(
            map(_feed_item_values, items or [])
        ):
            if offer[0]:
                yield file.file_id, position, file.shop_id, category, category_ids.get(
                    category
                ), *offer


def _load_files(data):
    candidates = defaultdict(list)
    for file_id, _, shop, _, category_id, name, *details in read_feed_files(data):
        if category_id is not None:
            candidates[file_id].append((shop, name, file_id, category_id, *details))

    existing_keys = {
        (product.shop_id, product.name) for product in data.stored_products
    }
    for file, items in _parse_feed_files(data):
        new_rows = {
            row[:2]: row
            for row in reversed(candidates[file.file_id])
            if row[:2] not in existing_keys
        }
        has_uncategorized = any(
            i.get("nome") and "categoria" not in i for i in items or []
        )
        if items is None:
            yield file, "missing" if file.body is None else "unreadable", 0, []
        elif has_uncategorized or any(row[5] is None for row in new_rows.values()):
            yield file, "rejected", 0, []
        else:
            existing_keys.update(new_rows)
            yield file, "loaded", len(items), list(new_rows.values())


def load_product_feed(data):
    return [row for *_, new_rows in _load_files(data) for row in new_rows]


def product_load_counts(data):
    for file, outcome, received, new_rows in _load_files(data):
        yield file.file_id, file.shop_id, outcome, received, len(
            new_rows
        ), received - len(new_rows)
