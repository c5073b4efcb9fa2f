"""Strict parsing of untrusted JSON using Spark's variant type.

A typed ``from_json`` rejects an entire array when one element does not match the schema, and cannot
distinguish a missing field from a null one. A variant preserves each value's JSON type, so payloads
are cast to a declared schema with variant leaf fields, and each field is validated separately.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    greatest,
    is_variant_null,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

PARSER_LIMITS_EXCEEDED = "beyond_parser_limits"

# Spark's parser rejects longer numbers, longer keys and deeper nesting, and may reject larger input.
_MAX_DIGITS = 1000
_MAX_NAME_LENGTH = 50_000
_MAX_DEPTH = 999
_MAX_BYTES = 16_000_000

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
# Past this many digits, an integer overflows a double and extra fractional digits have no effect.
_EXCESS_DIGITS_PATTERN = r"(?<![\deE+])(?<![eE]-)(\d{400})\d++(?![\d.]*+[eE])"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate key instead of rejecting the JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_document(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON value of the DDL type ``schema``, or return null.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel, which is the second
    element only if the text holds exactly one value. The parser also rejects very long numbers, so
    a failed parse is retried after removing digits that a double cannot represent.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    truncated = regexp_replace(
        wrapped, f"({_JSON_STRING_PATTERN})|{_EXCESS_DIGITS_PATTERN}", "$1$2"
    )

    def unwrap(parsed: Column) -> Column:
        sentinel_matches = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(sentinel_matches, try_variant_get(parsed, "$[0]", schema))

    # The single-element array binds the result to a lambda variable so it is parsed only once.
    return transform(
        array(coalesce(*map(try_parse_json, (wrapped, truncated)))), unwrap
    )[0]


def exceeds_parser_limits(text: Column) -> Column:
    """Check whether ``text`` has balanced brackets and hits one of the JSON parser's limits.

    Such input fails to parse even if it is well-formed.
    """
    without_strings = regexp_replace(text, _JSON_STRING_PATTERN, "")

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    def check_limits(acc: Column) -> Column:
        return (acc[0] == 0) & (
            (acc[1] > _MAX_DEPTH)
            | without_strings.rlike(
                rf"(?<![\d.])(?=[\d.]++[eE])[\d.eE+-]{{{_MAX_DIGITS}}}"
            )
            | text.rlike(rf'"[^"]{{{_MAX_NAME_LENGTH},}}+"\s*:')
            | (octet_length(text) >= _MAX_BYTES)
        )

    brackets = regexp_extract_all(without_strings, lit(r"[\[\]{}]"), 0)
    return aggregate(brackets, lit([0, 0]), track_depth, check_limits)


def json_to_double(value: Column) -> Column:
    """Cast a JSON number to double. Other values, even numeric strings and booleans, yield null."""
    return to_json(value).try_cast("double")


def json_to_long(value: Column) -> Column:
    """Cast a JSON integer to long, returning null on overflow or for any other type."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_to_truncated_long(value: Column) -> Column:
    """Truncate a JSON number to long, returning null on overflow or for any other type."""
    # Spark's cast accepts the out-of-range double 2^63 and returns the maximum bigint.
    in_range = (schema_of_variant(value) != "DOUBLE") | (
        json_to_double(value) < 2.0**63
    )
    return when(json_to_double(value).isNotNull() & in_range, value.try_cast("bigint"))


def is_json_non_null(value: Column) -> Column:
    """Check whether a field is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)
