"""Tests for sitemaps, URL rules, redirects and product pages, using synthetic markup."""

from datetime import timedelta

import pytest

from larder import defaults
from larder.functions.page_html import parse_brand
from larder.functions.sitemap_xml import parse_links
from larder.operators import cache, offers, sitemaps, url_rules
from larder.queries.crawl import AS_OF
from larder.sources.dataset import Dataset
from tests.support.expected import expected_rows
from tests.support.rows import assert_same_rows, make_df

PRODUCT_JSON = '{"name": "A 1kg", "offers": {"price": 5}}'


def script(text):
    return f'<script type="application/ld+json">{text}</script>'


def fetches(spark, rows):
    default_fields = {"shop_id": 1, "url": "u", "status": 200, "fetched_at": AS_OF}
    fetch_rows = [
        {"fetch_id": fetch_id, **default_fields, **row}
        for fetch_id, row in enumerate(rows)
    ]
    return make_df(spark, "page_fetches", fetch_rows)


def extract_page_columns(spark, bodies, *columns):
    offers_df = offers.extract_offers(
        fetches(spark, [{"body": body} for body in bodies])
    )
    return [
        tuple(row) for row in offers_df.orderBy("fetch_id").select(*columns).collect()
    ]


@pytest.mark.parametrize(
    ("body", "pages"),
    [
        ("<s:set xmlns:s='x'><s:url><s:loc> a&amp;b </s:loc></s:url></s:set>", ["a&b"]),
        ("<set><url><loc>a<!-- b --><![CDATA[&c]]></loc><loc/></url></set>", ["a&c"]),
        ("<set><url><image><loc>a</loc></image></url><loc>b</loc></set>", []),
        (
            "\ufeff<?xml version='1.0' encoding='ISO-8859-1'?><url><loc>pão</loc></url>",
            ["pão"],
        ),
        ("<set><url><loc>a</loc></url><url>", None),
        ("<set><url><loc>a</loc></url></set>junk", None),
        (
            "<!DOCTYPE url [<!ENTITY e SYSTEM 'file:///etc/hosts'>]><url><loc>&e;</loc></url>",
            [],
        ),
    ],
)
def test_parses_sitemap_links(body, pages):
    assert parse_links(body) == (
        None if pages is None else {"sitemaps": [], "pages": pages}
    )


@pytest.mark.parametrize(
    ("markup", "brand", "source"),
    [
        ('<i class="x-brand">C</i><b class="big brandName"> B </b>', "B", "class"),
        ('<i class="x-brand">C &amp; D < E</i>', "C & D < E", "class_part"),
        (
            '<p itemprop=name>N</p><div itemprop=brand><b itemprop="name">E</b>',
            "E",
            "itemprop",
        ),
        ('<b class="brandName"> </b><i class="brand">E</i>', "", "class"),
        (
            "<ul><li class=brandName><li>no</li>no</ul><i class=brand>E",
            "E",
            "class_part",
        ),
    ],
)
def test_parses_brand_from_markup(markup, brand, source):
    assert parse_brand(markup) == {"brand": brand, "source": source}


def test_classifies_urls_with_standard_rules(spark):
    cases = {
        "/ARROZ_BRANCO_alfa_5kg/P": ("kept", "Arroz"),
        "/sal_refinado_e_arroz_polido/p": ("kept", "Arroz"),
        "/promo/cafe_moido": ("kept", "Café"),
        "/arroz_branco_5kg": ("no_marker", None),
        "/oleo_de_soja_pet_900ml/p": ("blocked", None),
        "/macarrao_com_ovos_rigatoni/p": ("blocked", None),
        "/arroz-branco-5kg/p": ("no_slug", None),
    }
    urls_df = make_df(spark, "url string", [{"url": url} for url in cases])
    rows = url_rules.classify_urls(
        urls_df, defaults.standard_url_rules(spark)
    ).collect()
    assert {row.url: (row.outcome, row.category) for row in rows} == cases


def test_joined_and_inlined_rules_produce_same_matches(spark, folder):
    sitemap_fetches_df, rules_df = Dataset(spark, folder).tables(
        "sitemap_fetches", "url_rules"
    )
    urls_df = sitemaps.get_listed_urls(sitemap_fetches_df)
    joined_df = url_rules.match_rules(urls_df, rules_df, inline_rules=3)
    assert_same_rows(joined_df, url_rules.match_rules(urls_df, rules_df))


def test_dataset_falls_back_to_standard_basket_and_rules(
    spark, sample_folder, tmp_path
):
    for name in ("basket_categories", "url_rules"):
        fallback_df = Dataset(spark, tmp_path).table(name)
        assert_same_rows(fallback_df, Dataset(spark, sample_folder).table(name))


def test_later_fetch_error_does_not_invalidate_fresh_cached_page(spark):
    fetch_history = [(200, 30), (200, 5), (503, 1), (200, -1)]
    rows = [
        {"status": status, "fetched_at": AS_OF - timedelta(hours=age)}
        for status, age in fetch_history
    ]
    fresh_df = cache.get_latest_fetches(
        cache.filter_fresh_fetches(fetches(spark, rows), AS_OF)
    )
    assert [row.fetch_id for row in fresh_df.collect()] == [1]


def test_extracts_json_ld_fields(spark):
    cases = {
        '{"brand": {"name": "B"}, "offers": {"lowPrice": 4, "price": 5}}': (
            "B",
            4.0,
            False,
        ),
        '[{"brand": "B", "offers": {"price": "5.5"}}]': ("B", 5.5, False),
        '{"offers": {"lowPrice": 0.00, "price": 5}}': (None, 5.0, False),
        '{"offers": {"lowPrice": -0e3, "price": 5}}': (None, 5.0, False),
        '{"offers": {"lowPrice": "0", "price": 5}}': (None, 0.0, False),
        '{"offers": {"price": 4, "price": 5}}': (None, 5.0, False),
        '{"offers": {"price": 1e999}}': (None, None, False),
        '{"offers": [{"price": 5}], "brand": 7}': (None, None, False),
        '{"offers": {"price": "4,99"}}': (None, None, False),
        "{broken": (None, None, True),
        "[]": (None, None, True),
    }
    actual = extract_page_columns(
        spark, map(script, cases), "brand", "price", "unreadable"
    )
    assert dict(zip(cases, actual)) == cases


def test_parses_only_first_json_ld_script_element(spark):
    product_script = script(PRODUCT_JSON)
    decoy_script = script('{"name": "decoy"}')
    bodies = [
        f"<!-- {decoy_script} -->{product_script}{decoy_script}",
        f"<!-->{product_script}",
        f"<title>never closed{product_script}",
        f"<textarea>{decoy_script}</textarea>{product_script}",
        f"<p title='{decoy_script}'>it's{product_script}",
        f"<script type=module type='application/ld+json'>1</script>{product_script}",
        product_script.removesuffix("</script>"),
    ]
    assert extract_page_columns(spark, bodies, "name") == [("A 1kg",)] * len(bodies)
    assert (
        extract_page_columns(
            spark, [f"<!-- {product_script}", "", None], "name", "unreadable"
        )
        == [(None, False)] * 3
    )


def test_finds_script_at_end_of_large_page(spark):
    fillers = ['<p class="a">text</p>', "<!-- x -->", "< ", "<script>a<b</script>"]
    bodies = [filler * 100_000 + script(PRODUCT_JSON) for filler in fillers]
    assert extract_page_columns(spark, bodies, "valid") == [(True,)] * len(bodies)


def test_follows_redirects_up_to_twenty_hops(spark):
    chain = [
        {"url": f"{n}", "status": 301, "redirect_to": f"{n - 1}"} for n in range(1, 40)
    ]
    redirects_df = cache.follow_redirects(fetches(spark, [{"url": "0"}, *chain]))
    expected_resolved = [(1, f"{n}", "0", n, "resolved") for n in range(1, 21)]
    assert_same_rows(
        redirects_df,
        expected_resolved
        + [(1, f"{n}", None, None, "too_many") for n in range(21, 40)],
    )


def test_join_based_sitemap_traversal_for_large_shops_matches_expected(spark, folder):
    sitemap_fetches_df = Dataset(spark, folder).table("sitemap_fetches")
    visited_df = sitemaps.walk_sitemaps(sitemap_fetches_df, AS_OF, links_per_task=5)
    assert_same_rows(visited_df, expected_rows("walk_nested_sitemaps", folder))


@pytest.mark.parametrize("links_per_task", [0, 100])
def test_sitemaps_in_deep_cycle_are_visited_once(spark, links_per_task):
    urls = ["x/sitemap.xml", *map(str, range(1, 11))]
    links = zip(urls, urls[1:] + urls[:1])
    rows = [
        {"url": url, "body": f"<sitemap><loc>{target}</loc></sitemap>"}
        for url, target in links
    ]
    visited_df = sitemaps.walk_sitemaps(fetches(spark, rows), AS_OF, links_per_task)
    assert_same_rows(
        visited_df, [(1, url, depth, True, 0) for depth, url in enumerate(urls)]
    )
