"""Schema drift detection: compare the JSON keys and value types sent by sensors with the event schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    element_at,
    explode,
    from_json,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import MapType

from lakewarden.functions.json_text import is_json_object
from lakewarden.functions.rows import with_column_no_pushdown
from lakewarden.schemas import PAYLOAD, STRING

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# These patterns strip content that does not affect JSON validity: the leading plain characters of a
# string value, and all digits of a number except the first.
_STRING_VALUE_PATTERN = rf'(")[^"\\\x00-\x1f]*+({_STRING_BODY}")'
_DIGITS_PATTERN = r"([1-9])\d*+"
# Match every JSON string so that an embedded quote is never mistaken for the start of a key.
_MEMBER_PATTERN = (
    rf'("{_STRING_BODY}"(?:\s*+:\s*+)?+)(?:{_STRING_VALUE_PATTERN}|{_DIGITS_PATTERN})?'
)


def detect_schema_drift(raw: DataFrame) -> DataFrame:
    """Report each observed top-level JSON key and value type, and whether it matches the event schema.

    With values stripped, most messages share a template, so they are grouped by template and each is parsed once.
    """
    templates = raw.groupBy(
        regexp_replace("raw_json", _MEMBER_PATTERN, "$1$2$3$4").alias("outline")
    ).agg(
        count("*").alias("messages"),
        F.min("kafka_ts").alias("first_seen"),
        F.max("kafka_ts").alias("last_seen"),
    )
    # A map of strings cannot distinguish "22" from 22, so prefix every JSON string with "s" before parsing.
    tagged_json = regexp_replace("outline", f'"({_STRING_BODY})"', '"s$1"')
    members = when(
        is_json_object(col("outline")), from_json(tagged_json, MapType(STRING, STRING))
    )
    return (
        with_column_no_pushdown(templates, "members", members)
        .select("*", explode(_last_value_per_key(col("members"))).alias("key", "value"))
        .groupBy(
            substr("key", lit(2)).alias("json_key"),
            _json_type(col("value")).alias("json_type"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("status", _drift_status(col("json_key"), col("json_type")))
    )


def _last_value_per_key(members: Column) -> Column:
    """Deduplicate the keys of a parsed JSON object, keeping the last value as JSON readers do."""
    keys = array_distinct(map_keys(members))

    def get_last_value(key: Column) -> Column:
        return element_at(
            F.filter(map_entries(members), lambda entry: entry.key == key), -1
        ).value

    deduplicated = map_from_arrays(keys, transform(keys, get_last_value))
    return when(size(keys) == size(members), members).otherwise(deduplicated)


def _json_type(tagged_value: Column) -> Column:
    return (
        when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith("s"), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(tagged_value.rlike(r"^-?\d+\z"), "integer")
        .otherwise("decimal")
    )


def _drift_status(key: Column, json_type: Column) -> Column:
    numeric_keys = [field.name for field in PAYLOAD if field.dataType != STRING]
    expected_type = when(key.isin(numeric_keys), "integer").otherwise("string")
    return (
        when(~key.isin(PAYLOAD.names), "unknown_key")
        .when(json_type.isin("null", expected_type), "expected")
        .otherwise("wrong_type")
    )
