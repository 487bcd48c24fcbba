"""Strict JSON parsing.

By default, `from_json` ignores trailing content after the first value and treats a syntax error inside
a field as a type mismatch, so a corrupt message could be accepted as an event. It also converts a
number in a string field via a double, which can lose precision and make distinct ids collide.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    explode_outer,
    from_json,
    get,
    isnotnull,
    lit,
    octet_length,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_fault"

# Matches a numeric value that would not round-trip through the parser unchanged.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][-+]?\d++)?+|-0)(?=\s*+[,}\]])"
)
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object.

    The text is parsed with a minimal schema as the first of two array elements. The second is a sentinel
    containing the text's hash; reading it back proves that the parser consumed the entire input.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))

    def is_valid_pair(items: Column) -> Column:
        return (
            isnotnull(get(items, 0))
            & (size(items) == 2)
            & get(items, 1)["_seal"].eqNullSafe(sentinel)
        )

    return exists(
        array(from_json(wrapped, "array<struct<_seal string>>", _STRICT_JSON_OPTIONS)),
        is_valid_pair,
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Return a single-row generator that parses `text` into a struct, or null if it is not a JSON object.

    A type mismatch nulls only the affected field. Revalidation is skipped if the text parses without errors
    and its only closing brace is the last character. Using a generator blocks predicate pushdown, which
    would rerun the parser for each filter.

    In the rare text with numbers that would not round-trip, they are parsed as marker-prefixed strings.
    """
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    marker = concat(lit("#"), F.hex(xxhash64(text)), lit("#"))

    def parse(is_lossy: Column) -> Column:
        source = when(is_lossy, _mark_numbers(text, marker, schema)).otherwise(text)
        parsed = array(
            from_json(
                source,
                parse_schema,
                {
                    **_STRICT_JSON_OPTIONS,
                    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
                },
            )
        )
        return transform(
            parsed,
            lambda row: when(
                is_lossy, _unmark_numbers(row, marker, parse_schema)
            ).otherwise(row),
        )[0]

    def is_well_formed(fields: Column) -> Column:
        ends_at_first_brace = (
            octet_length(substring_index(text, "}", 1)) == octet_length(text) - 1
        )
        return (
            fields[_CORRUPT_RECORD_COLUMN].isNull() & ends_at_first_brace
        ) | is_json_object(text)

    parsed = transform(array(text.rlike(rf"[:,\[]\s*+{_LOSSY_NUMBER_PATTERN}")), parse)
    return explode_outer(F.filter(parsed, is_well_formed))


def _mark_numbers(text: Column, marker: Column, schema: StructType) -> Column:
    """Rewrite lossy numbers as JSON strings prefixed with `marker`.

    Each match starts where the previous one ended and skips string literals, so digits inside them are unchanged.
    """
    number_keys = "|".join(
        field.name for field in schema if field.dataType != StringType()
    )
    zero_in_number_field = rf'"(?:{number_keys})"\s*+:\s*+-0(?![.eE])'
    skip_pattern = rf'(?:{zero_in_number_field}|{_STRING_PATTERN}|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+'
    replacement = concat(lit('$1"'), marker, lit('$2"'))
    return regexp_replace(
        text, lit(rf"\G({skip_pattern})({_LOSSY_NUMBER_PATTERN})"), replacement
    )


def _unmark_numbers(row: Column, marker: Column, schema: StructType) -> Column:
    marked_pattern = concat(lit('"?'), marker, lit(r'([-+.\deE]+)"?'))

    def restore_field(field: StructField) -> Column:
        value = row[field.name]
        return (
            regexp_replace(value, marked_pattern, lit("$1"))
            if field.dataType == StringType()
            else value
        )

    return struct(*(restore_field(field).alias(field.name) for field in schema))
