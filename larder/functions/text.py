"""Text normalization for building match keys from product names and brands."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_LATIN_BLOCKS = range(0x80, 0x1F00)


def has_text(*columns: str) -> Column:
    """Return true if all columns are non-null and non-empty."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL AND {name} != ''" for name in columns)
    )


def normalize_brand(brand: Column | str) -> Column:
    """Lowercase and trim the brand, replacing null with ''."""
    return F.coalesce(F.trim(F.lower(brand)), F.lit(""))


def fold_accents(text: Column | str) -> Column:
    """Lowercase the text and strip both precomposed and combining accents."""
    return F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_table()), r"\p{Mn}+", ""
    )


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to lowercase, unaccented alphanumeric tokens separated by single spaces."""
    return F.trim(F.regexp_replace(fold_accents(name), "[^a-z0-9]+", " "))


def shingles(text: Column | str, width: int) -> Column:
    """Return the distinct character n-grams of length ``width``; empty if the text is shorter."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{width}}}))"))
    )


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map accented lowercase letters to their a-z bases."""
    base_by_letter = {}
    for letter in map(chr, _LATIN_BLOCKS):
        base = unicodedata.normalize("NFD", letter)[0]
        if "a" <= base <= "z":
            base_by_letter[letter] = base
    return "".join(base_by_letter), "".join(base_by_letter.values())
