"""Extract sitemap links, traverse them from each shop's root sitemap and detect changes.

Bodies are parsed in the scan stage, so only the links, grouped per document, are shuffled.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.link_depths import link_depths
from larder.functions.sitemap_xml import extract_sitemap_links
from larder.functions.times import time_bucket
from larder.operators import cache
from larder.operators.cache import CACHE_KEY, FETCH_ORDER
from larder.operators.url_rules import filter_basket_urls
from larder.toolkit.relational import with_column_evaluated_once
from larder.toolkit.scratch import materialize
from larder.toolkit.sequences import OrderedGroups, lag_struct

ROOT_SITEMAP_SUFFIX = "/sitemap.xml"
PRODUCT_SITEMAP_TERM = "product"

_LINKS_PER_TASK = 20_000
_LEVELS_PER_TABLE = 8


def parse_sitemaps(fetches: DataFrame) -> DataFrame:
    """Parse the bodies of successful fetches into ``sitemaps`` and ``pages`` link arrays.

    Both are null if the body is not well-formed XML.
    """
    parsed = with_column_evaluated_once(
        fetches.filter(cache.is_successful()), "links", extract_sitemap_links("body")
    )
    return parsed.select("fetch_id", *CACHE_KEY, "fetched_at", "links.*")


def extract_product_sitemap_links(
    fetches: DataFrame, term: str = PRODUCT_SITEMAP_TERM
) -> DataFrame:
    """Return each listed ``sitemap_url`` containing ``term``, with its count per fetch."""
    links = _count_links(fetches, "sitemaps", "sitemap_url")
    return links.filter(F.col("sitemap_url").contains(term))


def extract_page_links(fetches: DataFrame) -> DataFrame:
    """Return each listed ``page_url``, with its count per fetch."""
    return _count_links(fetches, "pages", "page_url")


def get_listed_urls(fetches: DataFrame) -> DataFrame:
    """Return each distinct page ``url`` ever listed in a shop's sitemaps."""
    return _explode_distinct_urls(parse_sitemaps(fetches), "pages")


def discover_pages(
    fetches: DataFrame, as_of: datetime, term: str = PRODUCT_SITEMAP_TERM
) -> DataFrame:
    """Return the page URLs in product sitemaps directly linked by a shop's fresh root sitemaps."""
    fresh_fetches = cache.filter_fresh_fetches(fetches, as_of)
    root_sitemaps = _get_latest_sitemaps(
        fresh_fetches.filter(F.col("url").endswith(ROOT_SITEMAP_SUFFIX))
    )
    candidates = _get_latest_sitemaps(fresh_fetches.filter(F.col("url").contains(term)))
    linked_sitemaps = candidates.join(
        _explode_distinct_urls(root_sitemaps, "sitemaps").hint("merge"),
        CACHE_KEY,
        "left_semi",
    )
    return _explode_distinct_urls(linked_sitemaps, "pages")


def discover_basket_urls(
    fetches: DataFrame, rules: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the discovered URLs that pass the rules, with their ``category``."""
    return filter_basket_urls(discover_pages(fetches, as_of), rules)


def walk_sitemaps(
    fetches: DataFrame, as_of: datetime, links_per_task: int = _LINKS_PER_TASK
) -> DataFrame:
    """Return every sitemap reachable from a root sitemap, with its minimum ``depth``.

    Cycles are handled safely. A shop with at most ``links_per_task`` links between its sitemaps is
    traversed in a single task, so a long chain of paginated indexes cannot stall the job. Larger
    shops are traversed with iterative joins.
    """
    documents = materialize(
        _get_latest_sitemaps(cache.filter_fresh_fetches(fetches, as_of)).select(
            *CACHE_KEY,
            "sitemaps",
            F.col("url").endswith(ROOT_SITEMAP_SUFFIX).alias("is_start"),
            F.expr("coalesce(array_size(array_distinct(pages)), 0L)").alias(
                "page_links"
            ),
        )
    )
    indexes = documents.filter("is_start OR size(sitemaps) > 0")
    link_count = F.expr("sum(greatest(1, size(sitemaps)))")
    shop_link_counts = indexes.groupBy("shop_id").agg(link_count.alias("links"))
    large_shops = materialize(shop_link_counts.filter(F.col("links") > links_per_task))
    reachable = (
        indexes.join(large_shops, "shop_id", "left_anti")
        .groupBy("shop_id")
        .agg(F.collect_list(F.struct("url", "is_start", "sitemaps")).alias("graph"))
        .select("shop_id", F.inline(link_depths("graph")))
        .unionByName(
            _walk_breadth_first(indexes.join(large_shops, "shop_id", "left_semi"))
        )
    )
    return reachable.join(documents, CACHE_KEY, "left").selectExpr(
        *CACHE_KEY,
        "depth",
        "page_links IS NOT NULL AS fetched",
        "coalesce(page_links, 0) AS page_links",
    )


def diff_page_links(fetches: DataFrame) -> DataFrame:
    """Return page links added or removed between consecutive well-formed fetches of a sitemap."""
    url_groups = OrderedGroups(
        fetches, CACHE_KEY, FETCH_ORDER, time_bucket("fetched_at", 600)
    )
    snapshots = (
        parse_sitemaps(fetches)
        .filter("pages IS NOT NULL")
        .select(*CACHE_KEY, *FETCH_ORDER, "pages")
        .transform(url_groups.gather)
        .dropDuplicates([*CACHE_KEY, *FETCH_ORDER])
    )
    diff_expr = """explode(map(
        'added', array_except(pages, before.pages),
        'removed', array_except(before.pages, pages)
    )) AS (change, links)"""
    return (
        url_groups.annotate(snapshots, before=lag_struct("fetch_id", "pages"))
        .selectExpr(
            "fetch_id", "shop_id", "before.fetch_id AS previous_fetch_id", diff_expr
        )
        .withColumn("page_url", F.explode("links"))
        .select("fetch_id", "page_url", "shop_id", "previous_fetch_id", "change")
    )


def _walk_breadth_first(indexes: DataFrame) -> DataFrame:
    """Run a breadth-first search with one pass per level, expanding each URL on its first visit."""
    frontier = visited = indexes.filter("is_start").select(
        *CACHE_KEY, F.lit(0).alias("depth")
    )
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        neighbors = _explode_distinct_urls(
            indexes.join(frontier, CACHE_KEY, "left_semi"), "sitemaps"
        )
        unvisited = neighbors.join(visited, CACHE_KEY, "left_anti")
        frontier = materialize(unvisited.withColumn("depth", F.lit(depth)))
        visited = visited.unionByName(frontier)
        if depth % _LEVELS_PER_TABLE == 0:
            visited = materialize(visited)
    return visited


def _get_latest_sitemaps(fetches: DataFrame) -> DataFrame:
    return cache.get_latest_fetches(parse_sitemaps(fetches))


def _explode_distinct_urls(documents: DataFrame, links_column: str) -> DataFrame:
    return documents.select("shop_id", F.explode(links_column).alias("url")).distinct()


def _count_links(
    fetches: DataFrame, links_column: str, output_column: str
) -> DataFrame:
    return (
        parse_sitemaps(fetches)
        .dropDuplicates(["fetch_id"])
        .select("fetch_id", F.explode(links_column).alias(output_column), "shop_id")
        .groupBy("fetch_id", output_column, "shop_id")
        .agg(F.count("*").alias("mentions"))
    )
