"""Synthetic input tables with ties, nulls, duplicates and deliberately malformed text.

Values are drawn from small pools to force key collisions. The data is skewed: a single shop,
listing, city and page each account for about a third of their table.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from larder import defaults

SHOP_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 99]
CATEGORIES = [item[0] for item in defaults.BASKET]
RAW_CATEGORIES = CATEGORIES * 3 + ["arroz", "Sal ", "Cafe\u0301", "", None]
PRICES = [
    1.0,
    2.675,
    4.0,
    4.5,
    4.98,
    5.0,
    5.35,
    6.0,
    8.32,
    9.0,
    10.0,
    20.0,
    86.33,
    0.004,
] * 3
PRICES += [0.0, -3.0, 900.0, math.nan, math.inf]
PACK_LABELS = [
    "1.0kg",
    "0.5kg",
    "2.0kg",
    "5.0KG",
    "0.4kg",
    "0.9L",
    "1.0l",
    "0.25L",
    "3kg",
] * 2
PACK_LABELS += ["0.0kg", "0.0004kg", "1.5 kg", "2.0kg\n", "1,5kg", "pacote", "", None]
BRANDS = [
    "Alfa",
    "ALFA",
    " alfa ",
    "Beta",
    "Ômega",
    "ÔMEGA",
    "Gama & Cia",
    "",
    " ",
    None,
]
NAMES = [
    f"{product} {brand} {size}"
    for product in [
        "Açúcar Cristal",
        "ACUCAR  CRISTAL",
        "Ac\u0327u\u0301car Cristal",
        'Sal "Fino" 🧂',
    ]
    for brand in ["Alfa", "Beta Extra"]
    for size in [
        "1kg",
        "500\u00a0g",
        "1,5 L",
        "3x200g",
        "1.000g",
        "500gr",
        "2 litros",
        "0g",
    ]
]
NAMES += ["!!!", "ab", "linha\nnova\\ 900ML", "Sachê 0,5g"]
PATHS = [
    "arroz_branco_{}/p",
    "ARROZ_POLIDO_{}/P",
    "sal_refinado_e_cafe_moido_{}/p?a=1&b=2",
    "feijao_preto_{}/p",
    "feijao_carioca_{}/p",
    "oleo_de_soja_pet_{}/p",
    "arroz-branco-{}/p",
    "sal_iodado_{}",
]
PAGE_URLS = [
    f"https://shop.example/{path.format(n)}" for path in PATHS for n in range(3)
]
SITEMAP_NAMES = (
    "sitemap a/sitemap product-0 product-1 Product-2 index-1 index-2".split()
)
SITEMAP_URLS = [f"https://shop.example/{name}.xml" for name in SITEMAP_NAMES]
STATUSES = [200] * 14 + [204, 299, 300, 301, 302, 308, 403, 404, 503, None]
ABSENT = object()

SCRIPT_TAGS = [
    '<script type="application/ld+json">{}</script>',
    "<SCRIPT id=x TYPE='application/ld+json' async>{}</SCRIPT >",
    '<script data-note="a > b"\n type = application/ld+json>{}</script>',
]
DECOY_MARKUP = [""] * 9 + [
    '<!-- <script type="application/ld+json">{"name": "Old 1kg"}</script> -->',
    "<script>let tag = '<!-- <b class=\"brandName\">no</b>';</script>",
    '<script data-type="application/ld+json">{"name": "Wrong 1kg"}</script>',
    '<script type="application/LD+JSON">{"name": "Wrong 1kg"}</script>',
    "<meta content='<script type=\"application/ld+json\">'>",
    '<script type="application/ld+json">{"@type": "BreadcrumbList"}</script>',
]
BRAND_MARKUP = [
    "",
    '<i class="x-brand">C</i><b class="big brandName"> B&nbsp;</b>',
    '<i class="x-brand">C &amp; D</i>',
    '<p itemprop="name">N</p><div itemprop="brand"><span><b itemprop="name">E</b></span></div>',
    '<b class="brandName"> </b><div itemprop="brand"><b itemprop="name">E</b></div>',
    "<p class=brandName><small>by</small><br>F<!-- note -->G</p>",
    '<b class="BrandName">no</b><img class="brand">no',
    '<div itemprop="brand"></div><b itemprop="name">no</b>',
    '<span class="brandName">Unclosed',
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, keyed by table name."""
    rng = random.Random(seed)
    basket_columns = ["category", "required_qty", "unit", "is_extra"]
    return {
        "basket_categories": _with_ids(
            "category_id", [dict(zip(basket_columns, item)) for item in defaults.BASKET]
        ),
        "url_rules": _with_ids("rule_id", _make_url_rules())[::-1],
        "shops": _with_ids(
            "shop_id", [_random_shop(rng, index) for index in range(10)]
        ),
        "stored_products": _with_ids(
            "product_id", [_random_product(rng) for _ in range(400)]
        ),
        "stored_rates": _with_ids("rate_id", _random_rates(rng)),
        "feed_records": _with_duplicates(
            rng, "record_id", [_random_feed_record(rng) for _ in range(2500)]
        ),
        "feed_files": _with_duplicates(
            rng, "file_id", [_random_feed_file(rng) for _ in range(200)]
        ),
        "index_payloads": _with_duplicates(
            rng, "payload_id", [_random_index_payload(rng) for _ in range(150)]
        ),
        "sitemap_fetches": _with_duplicates(
            rng, "fetch_id", [_random_sitemap_fetch(rng) for _ in range(600)]
        ),
        "page_fetches": _with_duplicates(
            rng, "fetch_id", [_random_page_fetch(rng) for _ in range(2500)]
        ),
    }


def _with_ids(id_column, rows):
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def _with_duplicates(rng, id_column, rows):
    rows = _with_ids(id_column, rows)
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _drop_absent(**values):
    return {key: value for key, value in values.items() if value is not ABSENT}


def _maybe_corrupt_json(rng, text):
    """Return the JSON text, or occasionally a padded, empty, malformed or non-array variant."""
    invalid = [
        text[:-1],
        text + " x",
        text + ",[]",
        text.replace('"', "'"),
        "{}",
        "null",
        "",
        None,
    ]
    return rng.choice([text] * 40 + [f" {text}\n", "[]"] + invalid)


def _make_url_rules():
    rules = [{"kind": "block", "term": term} for term in defaults.BLOCK_TERMS]
    for category, slugs in defaults.SLUGS.items():
        for slug in slugs:
            rule_category = None if slug == "feijao_carioca" else category
            rules.insert(
                len(rules) // 2,
                {"kind": "slug", "term": slug, "category": rule_category},
            )
    return rules


def _random_shop(rng, index):
    return {
        "city": rng.choice(["Rio", "Rio", "Rio", "rio", "", None]),
        "province": rng.choice(["Sul", "Norte", "", None]),
        "series_id": [1, 1, 2, 3, 4, 5, 77, None][index % 8],
    }


def _random_offer(rng):
    return {
        "shop_id": rng.choice(SHOP_IDS),
        "name": rng.choice(NAMES),
        "brand": rng.choice(BRANDS),
        "price": rng.choice(PRICES),
        "pack_label": rng.choice(PACK_LABELS),
        "unit_price": rng.choice(PRICES + [None]),
        "url": rng.choice(PAGE_URLS + ["", None]),
    }


def _random_product(rng):
    product = {
        **_random_offer(rng),
        "category_id": rng.choice([*range(1, 9), 1, 2, 3, 4, 5, 42]),
    }
    if rng.random() < 0.3:
        product.update(
            shop_id=1, category_id=1, brand="Alfa", name=rng.choice(NAMES[:9])
        )
    elif product["shop_id"] == 8:
        product["category_id"] = rng.choice([6, 7, 8])
    return product


def _random_rates(rng):
    """Generate rate series: complete, with gaps, ending in 2015, with a -100% rate, and mid-month."""
    months = [
        date(year, month, 1) for year in range(2014, 2026) for month in range(1, 13)
    ]
    dates_by_series = {
        1: months[12:132],
        2: [month for month in months if month.year != 2020 and rng.random() < 0.9],
        3: months[13:20],
        4: months[60:128],
        5: months[110:132] + [month.replace(day=15) for month in months[105:130:2]],
        6: months[:3],
    }
    rates = [
        {
            "series_id": series_id,
            "ref_date": ref_date,
            "rate_pct": rng.randint(-50, 150) / 100,
        }
        for series_id, ref_dates in dates_by_series.items()
        for ref_date in ref_dates
    ]
    for rate in rates:
        if (rate["series_id"], rate["ref_date"]) == (4, date(2021, 5, 1)):
            rate["rate_pct"] = -100.0
    rng.shuffle(rates)
    return rates


def _random_feed_record(rng):
    day = rng.choice(
        [0, 5, 15, 16, 17, 18, 30, 31, 45, 75, 76, 123, 125, 140, 183, 184, 190, 200]
    )
    scraped_at = datetime(2024, 7, 1) + timedelta(
        days=day, microseconds=rng.choice([0, 0, -1])
    )
    record = {
        **_random_offer(rng),
        "name": rng.choice(NAMES + ["", None]),
        "price": rng.choice(PRICES + [None]),
        "category": rng.choice(RAW_CATEGORIES),
    }
    if rng.random() < 0.33:
        record.update(
            shop_id=1, url=PAGE_URLS[0], price=rng.choice([9.0, 10.0, 10.0, 10.0, 12.0])
        )
        scraped_at += timedelta(minutes=10 * rng.randrange(30))
    delay = timedelta(hours=rng.choice([0, 1, 24, 25, 900]))
    return {**record, "scraped_at": scraped_at, "landed_at": scraped_at + delay}


def _random_feed_file(rng):
    def make_item():
        return _drop_absent(
            categoria=rng.choice(RAW_CATEGORIES * 2 + [ABSENT]),
            nome=rng.choice(
                NAMES[:3] + list("ABCDEFGHIJKLMN") + ["a", " ", "", None, ABSENT]
            ),
            marca=rng.choice(BRANDS + [ABSENT]),
            preco=rng.choice(
                [1, 2.5, 0, -1.0, 1e-7, None, None, ABSENT] * 10 + ["2.5"]
            ),
            volume=rng.choice(PACK_LABELS * 4 + [ABSENT, 5]),
            preco_por_kg=rng.choice([3.25, 10**20, None, ABSENT] * 30 + [True]),
            url=rng.choice([PAGE_URLS[0], None, ABSENT]),
            estoque=rng.choice([{"nome": [1]}, ABSENT]),
        )

    items = [make_item() for _ in range(rng.randrange(7))] + rng.choice(
        [[]] * 40 + [[None], [3], [[]]]
    )
    return {
        "shop_id": rng.choice(SHOP_IDS),
        "landed_at": datetime(2025, 2, rng.randint(1, 9)),
        "body": _maybe_corrupt_json(
            rng, json.dumps(items, ensure_ascii=rng.random() < 0.5)
        ),
    }


def _random_index_payload(rng):
    def make_entry():
        month = rng.randint(1, 4)
        year = rng.choice([2014, 2015, 2020, 2020, 2024, 2025])
        valid_dates = [
            f"01/{month:02d}/{year}",
            f"1/{month}/{year}",
            f"31/12/{year}",
            "29/02/2020",
        ]
        bad_dates = [
            "31/04/2021",
            "29/02/1500",
            "1/1/20",
            "2020-01-01",
            "01/01/2020\n",
            5,
            ABSENT,
        ]
        bad_rates = ["", "1.204,5", "0,5%", "NaN", "1e999", "5d", 0.5, None, ABSENT]
        return _drop_absent(
            data=rng.choice(valid_dates * 50 + bad_dates),
            valor=rng.choice(
                ["0.5", "0,50", "-0,2", "1", "0.00", "-0.00"] * 40 + bad_rates
            ),
        )

    entries = [make_entry() for _ in range(rng.randrange(8))] + rng.choice(
        [[]] * 30 + [[None], ["x"]]
    )
    return {
        "series_id": rng.choice([1, 1, 2, 3, 4, 77]),
        "status": rng.choice(STATUSES),
        "fetched_at": datetime(2025, 3, rng.randint(1, 3)),
        "body": _maybe_corrupt_json(rng, json.dumps(entries)),
    }


def _random_fetch(rng, urls):
    """Generate a fetch at or near a cache TTL, session gap or hour boundary."""
    seconds = rng.choice([-86400, 0, 0, 40000, 82800, 86100]) + 300 * rng.randint(-1, 3)
    fetch = {
        "shop_id": rng.choice(SHOP_IDS),
        "url": rng.choice(urls),
        "status": rng.choice(STATUSES),
        "fetched_at": datetime(2025, 3, 3)
        + timedelta(0, seconds, rng.choice([0, 0, 0, 1, -1])),
    }
    return {**fetch, "shop_id": 1, "url": urls[2]} if rng.random() < 0.3 else fetch


def _random_sitemap_fetch(rng):
    prefix = rng.choice(["", "", "sm:"])

    def make_link(parent, url):
        escaped = url.replace("&", "&amp;")
        with_comment = escaped[:9] + "<!-- x -->" + escaped[9:]
        text = rng.choice(
            [escaped] * 4 + [f"\n {escaped}\t", f"<![CDATA[{url}]]>", with_comment, " "]
        )
        image = rng.choice(
            ["", f"<im:image><im:loc>{PAGE_URLS[1]}.jpg</im:loc></im:image>"]
        )
        element = f"<{prefix}{parent}><{prefix}loc>{text}</{prefix}loc>{image}</{prefix}{parent}>"
        return rng.choice([element] * 8 + [f"<group>{element}</group>"])

    links = [
        make_link("sitemap", url)
        for url in rng.choices(SITEMAP_URLS, k=rng.choice([1, 3, 9]))
    ]
    links += [
        make_link("url", url)
        for url in rng.choices(PAGE_URLS, k=rng.choice([0, 9, 30, 60]))
    ]
    namespaces = 'xmlns="urn:s" xmlns:sm="urn:s" xmlns:im="urn:i"'
    body = f'<?xml version="1.0"?><{prefix}urlset {namespaces}>{"".join(links)}</{prefix}urlset>'
    bodies = [body] * 25 + [body[:-5], body + "<", "<html><hr></html>", "", None]
    return {**_random_fetch(rng, SITEMAP_URLS), "body": rng.choice(bodies)}


def _random_page_fetch(rng):
    amounts = [4, 5.35, "5.5", 10.7] * 7 + [
        0,
        "0",
        "",
        "4,99",
        "NaN",
        -1,
        None,
        False,
        True,
        [],
    ]
    prices = _drop_absent(
        lowPrice=rng.choice(amounts + [0.0, ABSENT] * 5), price=rng.choice(amounts)
    )
    product = _drop_absent(
        name=rng.choice(NAMES + ["", 7, ABSENT]),
        brand=rng.choice(
            [" Alfa ", {"name": "Beta"}, {"name": 3}, {}, "", 5, None, ABSENT]
        ),
        offers=rng.choice([prices] * 15 + [[prices], None, ABSENT]),
    )
    text = json.dumps(
        rng.choice([product] * 12 + [[product, 1], [[product]], [], "text"])
    )
    script = rng.choice(SCRIPT_TAGS).format(
        rng.choice([text] * 20 + [text[:-2], text + ";", ""])
    )
    body = f"<html><head>{rng.choice(DECOY_MARKUP)}{script}</head><body>1 < 2{rng.choice(BRAND_MARKUP)}"
    return {
        **_random_fetch(rng, PAGE_URLS),
        "redirect_to": rng.choice(PAGE_URLS + ["https://shop.example/gone", "", None]),
        "body": rng.choice([body] * 30 + ["", None]),
    }
