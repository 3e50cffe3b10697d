"""Extract the JSON-LD script and the brand from product page HTML."""

from contextlib import suppress
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The pattern consumes the page token by token to avoid matching a script tag inside a comment, an
# attribute or another script. Possessive quantifiers keep matching linear in the page size.
_QUOTED = r""" "[^"]*+" | '[^']*+' """
_REST_OF_TAG = rf"(?: [^>=]++ | =\s*+(?:{_QUOTED})? )*+ (?: > | \z )"
_OTHER_ATTRIBUTE = (
    rf"(?!type[\s/>=]) [^\s/>=]++ (?: \s*+=\s*+ (?:{_QUOTED} | [^\s>]*+) )? [\s/]*+"
)
_LD_TYPE = r"(?-i:application/ld\+json)"
_LD_START_TAG = rf"""
    <script [\s/]++ (?:{_OTHER_ATTRIBUTE})*+
    type \s*+=\s*+ (?: "{_LD_TYPE}" | '{_LD_TYPE}' | {_LD_TYPE}(?=[\s>]) ) {_REST_OF_TAG}
"""
_FIRST_LD_SCRIPT = rf"""(?isx)
    \A (?:
        [^<]++
      | <!(?=--) .*? (?: --> | \z )
      | (?!{_LD_START_TAG}) (?:
            <(script|style|textarea)(?=[\s/>]) {_REST_OF_TAG} (?: [^<]++ | <(?!/\1[\s/>]) )*+
          | <[a-z] {_REST_OF_TAG}
          | <
        )
    )*+
    {_LD_START_TAG} ( (?: [^<]++ | <(?!/script[\s/>]) )*+ )
"""

# Markup locations that may contain a brand, in priority order.
_BRAND_SOURCES = ("class", "class_part", "itemprop")
_BRAND_TYPE = pa.struct([("brand", pa.string()), ("source", pa.string())])

# HTML void elements, and elements that are implicitly closed by the given start tags.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = """
    address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr li
    main nav ol p pre section table ul
"""
_IMPLICITLY_CLOSED_BY = {
    "p": set(_BLOCK_TAGS.split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}


def extract_first_json_ld(body: Column | str) -> Column:
    """Extract the text of the page's first JSON-LD script, or '' if there is none."""
    return F.regexp_extract(body, _FIRST_LD_SCRIPT, 2)


def may_contain_brand(body: Column) -> Column:
    """Return true if the page contains 'brand' or character references that could encode it."""
    return body.contains("brand") | body.contains("&#")


def extract_markup_brand(body: Column | str) -> Column:
    """Return a struct of the markup's ``brand`` and its ``source``, or null if there is none.

    Implemented as a UDF because nested elements require an HTML parser.
    """
    return F.arrow_udf(_parse_brand_batch, "brand string, source string")(body)


def parse_brand(body: str) -> dict[str, str] | None:
    """Return the first direct text node of the highest-priority brand source that has one."""
    parser = _BrandParser()
    # Some Python versions fail an assertion on a malformed '<![' section. Keep the text found so far.
    with suppress(_StopParsing, AssertionError):
        parser.feed(body)
        parser.close()
        parser.end_text()
    for source in _BRAND_SOURCES:
        if source in parser.first_text:
            return {"brand": parser.first_text[source].strip(), "source": source}
    return None


def _parse_brand_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [parse_brand(body) if body else None for body in bodies.to_pylist()],
        _BRAND_TYPE,
    )


class _StopParsing(Exception):
    """Raised to stop parsing early once the remaining input cannot change the result."""


class _Element(NamedTuple):
    tag: str
    sources: list[str]
    in_brand_item: bool


class _BrandParser(HTMLParser):
    """Records, for each brand source, the first text node directly inside a matching element."""

    def __init__(self):
        super().__init__()
        self.first_text = {}
        self._open = [_Element("", [], False)]
        self._text = []

    def handle_starttag(self, tag, attrs):
        self.end_text()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._open.pop()
        if tag in _VOID_TAGS:
            return
        attributes = dict(reversed(attrs))
        classes = attributes.get("class") or ""
        itemprop = attributes.get("itemprop")
        in_brand_item = self._open[-1].in_brand_item
        matches = (
            "brandName" in classes.split(),
            "brand" in classes,
            in_brand_item and itemprop == "name",
        )
        sources = [
            source for source, is_match in zip(_BRAND_SOURCES, matches) if is_match
        ]
        self._open.append(_Element(tag, sources, in_brand_item or itemprop == "brand"))

    def handle_endtag(self, tag):
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                self.end_text()
                del self._open[depth:]
                return

    def handle_comment(self, data):
        self.end_text()

    def handle_data(self, data):
        if data and self._open[-1].sources:
            self._text.append(data)

    def end_text(self):
        """Flush the buffered text node, which may have arrived in multiple chunks."""
        if self._text:
            for source in self._open[-1].sources:
                self.first_text.setdefault(source, "".join(self._text))
            self._text.clear()
            if _BRAND_SOURCES[0] in self.first_text:
                raise _StopParsing
