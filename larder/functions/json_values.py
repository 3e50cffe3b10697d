"""Strict JSON parsing that distinguishes missing keys, explicit nulls and type mismatches."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def parse_json_document(text: Column | str, data_type: str) -> Column:
    """Parse the text as exactly one JSON value of ``data_type``, or return null if it is not.

    Spark's parsers ignore content after the first value, return partial results for malformed
    input and coerce an object to a single-element array. Wrapping the text in an envelope makes all
    three detectable. The sentinel key is random, so input cannot close the envelope and inject
    another.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_KEY}":{{"values":['),
            text,
            F.lit(f'],"{_SENTINEL_KEY}":[]}}}}'),
        ),
        f"{_SENTINEL_KEY} map<string, array<{data_type}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed[_SENTINEL_KEY]) == F.lit(
            ["values", _SENTINEL_KEY]
        )
        return (
            has_expected_keys
            & parsed["corrupt"].isNull()
            & (F.size(parsed[_SENTINEL_KEY]["values"]) == 1)
        )

    return F.get(
        F.get(F.filter(F.array(envelope), is_valid), 0)[_SENTINEL_KEY]["values"], 0
    )


def parse_json_lines(text: Column | str, data_type: str) -> Column:
    """Parse JSON Lines into an array; null unless every line is blank or one ``data_type`` value.

    All lines are parsed in a single call, each wrapped in its own array under the sentinel key.
    A value spanning two lines fails the key count check, and multiple values on one line fail the
    array size check.
    """
    delimited_lines = F.replace(text, F.lit("\n"), F.lit(f'],"{_SENTINEL_KEY}":['))
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), delimited_lines, F.lit("]}")
    )
    line_arrays = parse_json_document(wrapped_json, f"map<string, array<{data_type}>>")
    line_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1

    def is_valid(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed) == F.array_repeat(
            F.lit(_SENTINEL_KEY), line_count
        )
        return has_expected_keys & F.forall(
            F.map_values(parsed), lambda values: F.size(values) <= 1
        )

    return F.flatten(F.map_values(F.get(F.filter(F.array(line_arrays), is_valid), 0)))


def get_variant_field(value: Column | str, path: str) -> Column:
    """Return the variant at a path such as '$.offers.price', or SQL null if it is missing."""
    return F.try_variant_get(value, path, "variant")


def is_present(value: Column) -> Column:
    """Return true if the variant is neither SQL null nor an explicit JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the variant's text if it is a JSON string, else null. Only strings cast to binary."""
    return value.try_cast("binary").cast("string")


def as_number(value: Column) -> Column:
    """Return the variant as a double if it is a JSON number, else null."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )
