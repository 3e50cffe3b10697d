"""Entity resolution for products that appear under multiple names or URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import normalize_brand, has_text, normalize_name
from larder.toolkit.components import connected_components
from larder.toolkit.relational import skew_join
from larder.toolkit.scratch import materialize
from larder.toolkit.similarity import find_similar_names


def resolve_product_identities(records: DataFrame) -> DataFrame:
    """Assign each shop, name and URL a ``product_key`` that is stable across name and URL changes.

    Records with the same name are aggregated into one node. Edges only connect names that share a
    URL, so the graph passed to connected components is much smaller than the input.
    """
    variants = materialize(
        records.filter(has_text("name", "url"))
        .groupBy("shop_id", "name", "url")
        .agg(
            F.min("record_id").alias("record_id"), F.min("scraped_at").alias("seen_at")
        )
    )
    name_nodes = variants.groupBy("shop_id", "name").agg(
        F.min("record_id").alias("node")
    )
    variants = materialize(skew_join(variants, name_nodes, ["shop_id", "name"]))
    urls = variants.groupBy("shop_id", "url").agg(
        F.min("node").alias("b"), F.expr("min(node) < max(node) AS shared")
    )
    edges = skew_join(variants, urls.filter("shared"), ["shop_id", "url"]).selectExpr(
        "node AS a", "b"
    )

    keyed_variants = variants.join(
        connected_components(edges), "node", "left"
    ).withColumn("product_key", F.coalesce("root", "node"))
    product_stats = keyed_variants.groupBy("product_key").agg(
        F.count("*").alias("variants"), F.min("seen_at").alias("first_seen_at")
    )
    return skew_join(keyed_variants, product_stats, ["product_key"]).select(
        "shop_id", "name", "url", "product_key", "variants", "first_seen_at"
    )


def find_similar_product_names(
    products: DataFrame, min_similarity_pct: int = 70
) -> DataFrame:
    """Find pairs of near-duplicate product names within the same category and brand."""
    names = (
        products.select(
            "category_id", normalize_brand("brand").alias("brand_key"), "name"
        )
        .filter(has_text("brand_key"))
        .distinct()
        .withColumn("name", normalize_name("name"))
    )
    return find_similar_names(names, ["category_id", "brand_key"], min_similarity_pct)
