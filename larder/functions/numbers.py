"""Predicates, parsing and rounding for prices and rates, which are stored as doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is infinite or NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_positive(*columns: str) -> Column:
    """Return true if all columns are finite and positive. Supports Parquet predicate pushdown."""
    return F.expr(
        " AND ".join(f"{name} > 0 AND {name} < double('inf')" for name in columns)
    )


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN with null, evaluating the input expression only once."""
    return F.get(F.filter(F.array(value), is_finite), 0)


def parse_decimal(text: Column) -> Column:
    """Parse a dot-decimal string as a finite double, else null. A plain cast would accept '5d'."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def clip(value: Column, limit: Column | float) -> Column:
    """Clip the value to [-limit, limit], preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def round_half_up(value: Column) -> Column:
    """Round to the nearest bigint, with ties toward positive infinity."""
    return F.floor(value + 0.5)


def to_cents(price_col: str) -> Column:
    """Convert a price to integer cents."""
    return round_half_up(F.col(price_col) * 100)


def growth_factor(percent_col: str) -> Column:
    """Convert a percentage change to a multiplier, e.g. 0.5 to 1.005."""
    return 1 + F.col(percent_col) / 100


def round_exact(column: str, digits: int) -> Column:
    """Round a double by its exact binary value, ties to even, so that 2.675 gives 2.67.

    Spark's ``round`` and ``bround`` use the decimal string representation, which would shift about
    one amount in ten by a cent. Scaling and applying ``rint`` is correct unless the scaled value
    rounds to an exact half, in which case the sign of the scaling error breaks the false tie. The
    error is computed exactly by splitting the value into a single-precision high part and a
    remainder, both of which can be scaled without losing precision.
    """
    if not 0 <= digits <= 9:
        raise ValueError(f"digits must be from 0 to 9, not {digits}")
    scale = f"1E{digits}"
    scaled = f"({column} * {scale})"
    high_part = f"double(float({column}))"
    error = f"({high_part} * {scale} - {scaled}) + ({column} - {high_part}) * {scale}"
    tie_correction = (
        f"if(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) / 2, 0D)"
    )
    rounded = f"rint({scaled} + {tie_correction}) / {scale} + 0D"
    return F.expr(f"if(abs({scaled}) < pow(2, 53), {rounded}, {column})")
