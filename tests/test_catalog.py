"""Tests for the master catalog and URL rule suggestions, using synthetic products and shops."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder.defaults import standard_url_rules
from larder.models.catalog import build_catalog, match_listings
from larder.models.rule_suggestions import suggest_rules
from larder.queries import estimates
from larder.sources.dataset import read_tables
from tests.support.rows import assert_same_rows, make_df

RICE = "Arroz Parboilizado Alfa Tipo 1 1kg"

# Each list holds the name variants of a single product.
PRODUCT_NAME_GROUPS = [
    [
        RICE,
        "ARROZ PARBOILIZADO ALFA TIPO 1 1KG",
        "Arr. Par. Alfa Tipo 1 1.000g",
        "Arroz Parboilizado Tipo 1  Alfa 1000 gr 🌾",
        "Arroz Parboilizado Alfa Tipo 1 Nova Embalagem 1kg",
        "Arroz Parboilizado Alfa Tipo 1 1kg + 100g Grátis",
        "Arroz Parboilizado Alfa Tipo 1 1kg - " + "muito bom " * 200,
    ],
    ["Arroz Parboilizado Alfa Tipo 2 1kg"],
    ["Arroz Parboilizado Alfa Tipo 1 5kg"],
    ["Arroz Parboilizado Alfa Tipo 1 2x1kg"],
    ["Arroz Parboilizado Beta Tipo 1 1kg"],
    [
        "Macarrão Parafuso Alfa 500g",
        "Mac. Par. Alfa 0,5kg",
        "Macarrao Parafuso Alfa 500G",
    ],
    [
        "Óleo de Soja Alfa 1L",
        "Óleo de Soja Alfa Nova Embalagem 1 litro - Muito Bom",
        "Oleo de Soja Alfa 1000ml",
    ],
    ["Sal Beta 1kg", "Sal Muito Bom Beta Nova Embalagem 1kg"],
    ["???"],
]


@pytest.fixture
def listings(spark):
    """List each name variant in its own shop, plus oil and salt renames that keep the same URL."""
    names = [name for variants in PRODUCT_NAME_GROUPS for name in variants] + [
        RICE,
        "",
        None,
    ]
    rows = [
        {
            "shop_id": shop_id,
            "url": "p",
            "name": name,
            "brand": ["Alfa", "ALFA", None][shop_id % 3],
        }
        for shop_id, name in enumerate(names)
    ]
    renames = [
        {"shop_id": 99, "url": variants[0], "name": name}
        for variants in PRODUCT_NAME_GROUPS[6:8]
        for name in variants[:2]
    ]
    return make_df(spark, "stored_products", rows), make_df(
        spark, "feed_records", renames * 2
    )


def test_only_name_variants_of_same_product_share_catalog_id(listings):
    groups = defaultdict(set)
    for row in match_listings(*listings).collect():
        groups[row.catalog_id].add(row.name)
    assert sorted(map(sorted, groups.values())) == sorted(
        map(sorted, PRODUCT_NAME_GROUPS)
    )


def test_sizes_and_brands_anywhere_in_listing_distinguish_products(spark):
    description = "colhido à mão nas várzeas do sul, seco ao sol e escolhido grão por grão para sua mesa"
    products = [
        [(f"Arroz Branco Alfa - {description} 1kg", "Alfa")],
        [(f"Arroz Branco Alfa - {description} 5kg", "Alfa")],
        [('Café "Alfa" 500g', None), ("Café Alfa 500g", None)],
        [('Café "Beta" 500g', None)],
        [("Café Beta 500g - " + "bom demais " * 20 + "descafeinado", None)],
        [("Feijão Preto 1kg", "Alfa"), ("Feijão Preto Alfa 1kg", "Alfa")],
        [("Feijão Preto 1kg", "Beta"), ("Feijão Preto 1kg", " BETA")],
        [("Feijão Preto 1kg", "")],
        [
            ("Feijão Gama 1kg - Preto (feijão preto)", None),
            ("Feijão Preto Gama 1kg", None),
        ],
        [("Feijão Gama 1kg - Carioca (feijão carioca)", None)],
        [("Sal Grosso 1kg", "Gama"), ("Sal Grosso 1kg", None)],
        [(RICE, "Alfa"), (RICE, "Beta"), ("Arroz Parboiliz. Alfa Tipo 1 1kg", "Gama")],
    ]
    rows = [
        {"shop_id": 1, "name": name, "brand": brand}
        for product in products
        for name, brand in product
    ]
    groups = defaultdict(set)
    tables = make_df(spark, "stored_products", rows), make_df(spark, "feed_records", [])
    for row in match_listings(*tables).collect():
        groups[row.catalog_id].add((row.name, row.brand))
        assert row.pack_qty is not None
    assert set(map(frozenset, groups.values())) == set(map(frozenset, products))


def test_catalog_prefers_most_common_name_variant(listings):
    rice = build_catalog(*listings).orderBy("shops", ascending=False).first()
    assert rice[1:] == (RICE, "Alfa", 1, 1.0, "kg", 8, 8, 7)


def test_catalog_counts_match_listing_mapping(spark, folder):
    mapping_pdf = estimates.map_listings_to_catalog(spark, folder).toPandas()
    assert not mapping_pdf.duplicated(["shop_id", "url", "name", "brand"]).any()
    counts_pdf = mapping_pdf.groupby("catalog_id")[["shop_id", "name"]].nunique()
    catalog_df = estimates.build_master_catalog(spark, folder)
    assert_same_rows(
        catalog_df.select("catalog_id", "shops", "spellings"), counts_pdf.itertuples()
    )


def test_most_name_variants_merge_when_brand_column_is_blank(spark, folder):
    tables = read_tables(spark, folder, "stored_products", "feed_records")
    mapping_pdf = match_listings(
        *(table.withColumn("brand", F.lit("")) for table in tables)
    ).toPandas()
    assert mapping_pdf.catalog_id.nunique() < 0.6 * mapping_pdf.name.nunique()


def test_rules_are_suggested_only_for_basket_categories(spark):
    slugs = """
        arroz_branco arroz-branco feijao_fradinho oleo_de_soja_pet bolo_de_arroz_branco
        racao_pet leite_integral
    """.split()
    urls = [
        {"shop_id": shop_id, "url": f"https://shop.example/{slug}_alfa_1kg/p"}
        for slug in slugs
        for shop_id in (1, 2)
    ]
    urls.append({"shop_id": 1, "url": "https://shop.example/arroz_negro_alfa/p"})
    category_by_name = {
        "Arroz Branco": "Arroz",
        "Feijão Preto": "Feijão",
        "Óleo de Soja": "Óleo de Soja",
    }
    records = [
        {"name": name, "category": category}
        for name, category in category_by_name.items()
    ]
    records += [
        {"name": "Leite Integral", "category": "Mercearia"},
        {"category": "Sal"},
    ]

    suggestions_df = suggest_rules(
        make_df(spark, "shop_id bigint, url string", urls),
        standard_url_rules(spark),
        make_df(spark, "feed_records", records),
    )
    expected = [
        ("slug", "arroz-branco", None, "Arroz", 2, 2, 1, 1.0),
        ("slug", "feijao_fradinho", None, "Feijão", 2, 2, 0, 1.0),
        ("exception", "oleo_de_soja", "pet", "Óleo de Soja", 2, 2, 1, 1.0),
    ]
    assert_same_rows(suggestions_df.drop("example_url"), expected)


def test_rules_are_suggested_from_any_part_of_url_path(spark):
    paths = ["oleo-de-soja-alfa-pet-900ml", "123-feijao-fradinho-1kg"]
    paths += [
        "mercearia-e-alimentos-basicos/arroz-negro-1kg",
        "arroz-e-feijao/feijao-rajado",
    ]
    urls = [
        {"shop_id": n, "url": f"https://{n}.example/{path}/p"}
        for path in paths
        for n in (1, 2)
    ]
    category_by_name = {
        "Arroz Branco": "Arroz",
        "Feijão Preto": "Feijão",
        "Óleo de Soja": "Óleo de Soja",
    }
    records = [
        {"name": name, "category": category}
        for name, category in category_by_name.items()
    ]
    suggestions_df = suggest_rules(
        make_df(spark, "shop_id bigint, url string", urls),
        standard_url_rules(spark),
        make_df(spark, "feed_records", records),
    )
    expected = [
        ("slug", "oleo-de-soja", None, "Óleo de Soja", 2),
        ("exception", "oleo-de-soja", "pet", "Óleo de Soja", 2),
        ("slug", "feijao-fradinho", None, "Feijão", 2),
        ("slug", "arroz-negro", None, "Arroz", 2),
        ("slug", "feijao-rajado", None, "Feijão", 2),
    ]
    assert_same_rows(suggestions_df.select(suggestions_df.columns[:5]), expected)


def test_sample_data_suggestions_match_their_example_urls(spark, sample_folder):
    rows = estimates.suggest_url_rules(spark, sample_folder).collect()
    assert {row.kind for row in rows} == {"slug", "exception"}
    assert ("oleo_de_soja", "pet") in {(row.term, row.blocked_by) for row in rows}
    for row in rows:
        assert row.term in row.example_url.lower() and row.urls >= 2
        assert (row.blocked_by or "") in row.example_url.lower()
