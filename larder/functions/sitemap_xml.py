"""Extract links from sitemap XML.

Implemented as a UDF because neither built-in is safe on fetched XML: ``xpath`` fails the job on a
single malformed document, and ``from_xml`` accepts trailing garbage and only reads a fixed depth.
"""

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_LINKS_TYPE = pa.struct(
    [("sitemaps", pa.list_(pa.string())), ("pages", pa.list_(pa.string()))]
)


def extract_sitemap_links(body: Column | str) -> Column:
    """Return a struct of the listed ``sitemaps`` and ``pages``; null for a null or malformed body."""
    return F.arrow_udf(
        _parse_links_batch, "sitemaps array<string>, pages array<string>"
    )(body)


def parse_links(body: str) -> dict[str, list[str]] | None:
    """Return a document's non-empty sitemap/loc and url/loc values, ignoring namespace prefixes."""
    links = {"sitemap": [], "url": []}
    open_elements = [("", 0)]
    text_chunks = []

    def handle_start_element(name, _attributes):
        open_elements.append((name, len(text_chunks)))

    def handle_end_element(name):
        _, start_index = open_elements.pop()
        if name == "loc" or name.endswith(":loc"):
            parent_tag = open_elements[-1][0].rpartition(":")[2]
            link = "".join(text_chunks[start_index:]).strip()
            if link and parent_tag in links:
                links[parent_tag].append(link)

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = handle_end_element
    parser.CharacterDataHandler = text_chunks.append
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return None
    return {"sitemaps": links["sitemap"], "pages": links["url"]}


def _parse_links_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [parse_links(body) if body else None for body in bodies.to_pylist()],
        _LINKS_TYPE,
    )
