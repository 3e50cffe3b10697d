"""The standard Brazilian staple basket and the URL rules that match its products."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.sources import schemas

# Basket items: category, required quantity, unit, and whether the item is an extra.
BASKET = [
    ("Arroz", 5.0, "kg", False),
    ("Feijão", 2.0, "kg", False),
    ("Óleo de Soja", 0.9, "L", False),
    ("Açúcar", 1.0, "kg", False),
    ("Café", 0.5, "kg", False),
    ("Macarrão", 1.0, "kg", True),
    ("Farinha", 0.5, "kg", True),
    ("Sal", 1.0, "kg", True),
]

# Blocklist of URL terms that identify non-staple products.
BLOCK_TERMS = [
    "zero_acucar",
    "biscoito",
    "bolacha",
    "bebida",
    "energetico",
    "refrigerante",
    "esmalte",
    "pet",
    "cachorro",
    "gato",
    "bala",
    "goma",
    "pastilha",
    "gelatina",
    "mistura_para",
    "bolo",
    "achocolatado",
]

# URL slugs that identify each category's products, in priority order.
SLUGS = {
    "Arroz": ["arroz_polido", "arroz_parboilizado", "arroz_branco", "arroz_integral"],
    "Feijão": ["feijao_preto", "feijao_carioca", "feijao_vermelho"],
    "Óleo de Soja": ["oleo_de_soja"],
    "Açúcar": ["acucar_refinado", "acucar_cristal", "acucar_demerara"],
    "Café": ["cafe_torrado", "cafe_moido", "cafe_em_po", "cafe_vacuo"],
    "Macarrão": [
        "macarrao_de_semola",
        "macarrao_com_ovos",
        "macarrao_espaguete",
        "macarrao_parafuso",
        "macarrao_penne",
    ],
    "Farinha": ["farinha_de_trigo", "farinha_de_milho", "farinha_de_mandioca"],
    "Sal": ["sal_refinado", "sal_iodado"],
}


def standard_basket(spark: SparkSession) -> DataFrame:
    """Return the standard basket with the ``basket_categories`` schema."""
    return _create_df_with_ids(spark, BASKET, schemas.CATEGORIES)


def standard_url_rules(spark: SparkSession) -> DataFrame:
    """Return the standard block terms and slugs with the ``url_rules`` schema."""
    rules = [("block", term, None) for term in BLOCK_TERMS]
    rules += [
        ("slug", slug, category) for category, slugs in SLUGS.items() for slug in slugs
    ]
    return _create_df_with_ids(spark, rules, schemas.URL_RULES)


def _create_df_with_ids(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with sequential ids from 1, via Arrow so the planner knows it is small."""
    columns = [range(1, len(rows) + 1), *zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, StructType.fromDDL(schema).names), schema
    )
