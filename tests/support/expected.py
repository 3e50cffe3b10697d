"""Expected rows for queries with exact results, from SQL or brute-force reference implementations."""

from collections import defaultdict

from larder.queries import get_all_queries, get_sql_definitions
from tests.support import plain_crawl, plain_loads, plain_refresh
from tests.support.rows import read_dataset, run_sql


def link_product_identities(data):
    records = [record for record in data.feed_records if record.name and record.url]
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for record in records:
        name_node = (record.shop_id, "name", record.name)
        url_node = (record.shop_id, "url", record.url)
        parents[find_root(name_node)] = find_root(url_node)
    components = defaultdict(list)
    for record in records:
        components[find_root((record.shop_id, "url", record.url))].append(record)
    for members in components.values():
        variants = {(record.shop_id, record.name, record.url) for record in members}
        key, first_seen = min(r.record_id for r in members), min(
            r.scraped_at for r in members
        )
        yield from ((*variant, key, len(variants), first_seen) for variant in variants)


REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (plain_crawl, plain_loads, plain_refresh)
    for name in get_all_queries()
    if hasattr(module, name)
} | {"link_product_identities": link_product_identities}


def expected_rows(query_name: str, folder: str):
    """Return the query's expected rows for the dataset in `folder`."""
    if query_name in REFERENCE_IMPLEMENTATIONS:
        return list(REFERENCE_IMPLEMENTATIONS[query_name](read_dataset(folder)))
    return run_sql(folder, get_sql_definitions()[query_name])
