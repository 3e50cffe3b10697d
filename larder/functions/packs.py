"""Parse and format pack sizes in product names ('500 g') and pack labels ('0.5kg')."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a number with a dot or comma decimal separator, followed by a whole-word unit.
SIZE_IN_NAME_PATTERN = (
    r"(?iu)(?<![0-9])([0-9]++(?:[.,][0-9]*+)?)\p{IsWhite_Space}*+"
    r"(kg|g|ml|l|litros?)(?![\p{L}\p{N}_])"
)
_LABEL_NUMBER_PATTERN = r"\A([0-9]++(?:\.[0-9]++)?)"
_FULL_LABEL_PATTERN = _LABEL_NUMBER_PATTERN + r"(?i:kg|l)\z"

# Enough decimal places for any double, so small sizes are never formatted in scientific notation.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def extract_size(name: Column | str) -> Column:
    """Extract the first size in a product name, lowercased, or '' if there is none."""
    return F.lower(F.regexp_extract(name, SIZE_IN_NAME_PATTERN, 0))


def parse_size_quantity(size_col: str) -> Column:
    """Convert a size from ``extract_size`` to kilograms or litres, or null if it is ''."""
    amount = F.translate(
        F.regexp_extract(size_col, SIZE_IN_NAME_PATTERN, 1), ",", "."
    ).try_cast("double")
    is_small_unit = F.regexp_extract(size_col, SIZE_IN_NAME_PATTERN, 2).isin("g", "ml")
    return amount / F.when(is_small_unit, 1000.0).otherwise(1.0)


def parse_size_unit(size_col: str) -> Column:
    """Return the unit for ``parse_size_quantity``: 'kg', 'l' for a bare l, or 'L' for other volumes."""
    size_text = F.col(size_col)
    return (
        F.when(size_text.endswith("g"), "kg")
        .when(size_text.endswith("ml") | size_text.contains("litro"), "L")
        .when(size_text.endswith("l"), "l")
    )


def pack_label(quantity_col: str, unit_col: str) -> Column:
    """Format a quantity as a plain decimal followed by its unit, such as '5.0kg' or '0.0005L'."""
    return F.concat(
        F.call_function(
            "format_number", F.col(quantity_col), F.lit(_PLAIN_DECIMAL_FORMAT)
        ),
        unit_col,
    )


def extract_leading_number(label_col: str) -> Column:
    """Extract a label's leading dot-decimal number, ignoring any suffix; null if there is none."""
    return _extract_number(label_col, _LABEL_NUMBER_PATTERN)


def parse_label_size(label_col: str) -> Column:
    """Return the size of a valid label (a positive number followed by kg or l), else null."""
    return F.nullif(_extract_number(label_col, _FULL_LABEL_PATTERN), F.lit(0.0))


def parse_label_unit(label_col: str) -> Column:
    """Return the lowercase unit of a valid label: 'kg' or 'l'."""
    return F.when(F.substring(label_col, -1, 1).isin("g", "G"), "kg").otherwise("l")


def _extract_number(text_col: str, pattern: str) -> Column:
    return F.regexp_extract(text_col, pattern, 1).try_cast("double")
