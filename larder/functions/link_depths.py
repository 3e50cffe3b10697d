"""Breadth-first search over a single shop's sitemap graph."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_DEPTHS_TYPE = pa.list_(pa.struct([("url", pa.string()), ("depth", pa.int32())]))


def link_depths(graph: Column | str) -> Column:
    """Return (url, depth) for each reachable URL in an array of (url, is_start, sitemaps) structs."""
    return F.arrow_udf(_compute_depths_batch, "array<struct<url: string, depth: int>>")(
        graph
    )


def search(graph: list[dict]) -> list[tuple[str, int]]:
    """Return each reachable URL with its shortest distance from any start node."""
    adjacency = {node["url"]: node["sitemaps"] for node in graph}
    queue = [node["url"] for node in graph if node["is_start"]]
    depths = dict.fromkeys(queue, 0)
    for url in queue:
        for neighbor in adjacency.get(url) or ():
            if neighbor not in depths:
                depths[neighbor] = depths[url] + 1
                queue.append(neighbor)
    return list(depths.items())


def _compute_depths_batch(graphs: pa.Array) -> pa.Array:
    return pa.array(list(map(search, graphs.to_pylist())), _DEPTHS_TYPE)
