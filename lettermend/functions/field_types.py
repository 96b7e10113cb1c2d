"""Validation and conversion of JSON values for the scalar types of a target table.

A value *fits* a type if it can be stored as is. A string that does not fit may still be
*coerced*: parsed leniently and rewritten in the type's canonical format.
"""

from lettermend.functions import json_values, numeric, temporal
from lettermend.functions.sql import Sql, is_in_word_set, typed_literal, let
from lettermend.functions.text import is_full_match, replaced, trim_whitespace

DECIMAL_TYPES = tuple(numeric.DECIMAL_LIMITS)
NUMBER_TYPES = ("INT64", "FLOAT64", *DECIMAL_TYPES)
TEMPORAL_TYPES = ("TIMESTAMP", "DATE", "DATETIME", "TIME")
# All other types accept any value.
CHECKED_TYPES = (*NUMBER_TYPES, "BOOL", *TEMPORAL_TYPES)

# Accepted boolean strings, in lowercase.
_BOOLEANS = {
    **dict.fromkeys(("true", "t", "yes", "y", "1"), True),
    **dict.fromkeys(("false", "f", "no", "n", "0"), False),
}

_PLAIN_DECIMAL_PATTERN = r"[1-9]\d{0,28}(?:\.\d{1,9})?"
# Matches "<type>:<text>" when the text is already in that type's canonical format.
_CANONICAL_TYPED_TEXT_PATTERN = (
    f"TIMESTAMP:{temporal.CANONICAL_TIMESTAMP_PATTERN}|DATE:{temporal.CANONICAL_DATE_PATTERN}"
    f"|DATETIME:{temporal.CANONICAL_DATE_PATTERN}T{temporal.CANONICAL_TIME_PATTERN}|TIME:{temporal.CANONICAL_TIME_PATTERN}"
    r"|INT64:-?[1-9]\d{0,17}"
)


def fits(field_type: Sql, value: Sql) -> Sql:
    """Check whether a non-null value can be stored as is in a scalar field of the given type."""
    number = f"IF({is_full_match('bare', numeric.NUMBER_PATTERN)}, bare, NULL)"
    is_valid = f"""CASE
        WHEN {field_type} = 'INT64' THEN isnotnull({_parse_int64("bare", value)})
        WHEN {field_type} = 'FLOAT64' THEN isnotnull({numeric.parse_finite_double(number)})
        WHEN {is_in_word_set(field_type, DECIMAL_TYPES)}
            THEN isnotnull({numeric.normalize_decimal(number, field_type)})
        WHEN {json_values.get_json_type(value)} = 'number' THEN false
        WHEN {field_type} = 'BOOL' THEN isnotnull({_parse_boolean("bare")})
        WHEN {field_type} = 'DATE' THEN isnotnull({temporal.parse_date("bare")})
        WHEN {field_type} = 'TIME' THEN {temporal.is_time_of_day("bare")}
        ELSE isnotnull({temporal.parse_iso_datetime("bare")}) END"""
    return f"IF({is_in_word_set(field_type, CHECKED_TYPES)}, {let('bare', _to_trimmed_text(value), is_valid)}, true)"


def parse_integer(value: Sql) -> Sql:
    """Parse a JSON number (truncated) or an integer string as a bigint; null otherwise."""
    return let("bare", _to_trimmed_text(value), _parse_int64("bare", value))


def parse_utc_datetime(value: Sql) -> Sql:
    """Parse an ISO timestamp string as a UTC datetime; null for any other value."""
    utc_datetime = let(
        "bare", _to_trimmed_text(value), temporal.parse_iso_datetime("bare")
    )
    return f"IF({json_values.is_string(value)}, {utc_datetime}, NULL)"


def stored(field_type: str, value: Sql) -> Sql:
    """Convert a non-null value that is known to fit the field type to its Spark storage type."""
    trimmed = _to_trimmed_text(value)
    conversions = {
        "INT64": f"coalesce(try_cast({value} AS BIGINT), {parse_integer(value)})",
        "FLOAT64": f"double({trimmed})",
        # Zero with a huge exponent is the only valid number that Spark fails to cast.
        "NUMERIC": f"coalesce(try_cast({trimmed} AS DECIMAL(38, 9)), 0)",
        "BIGNUMERIC": trimmed,
        "BOOL": _parse_boolean(trimmed),
        "TIMESTAMP": temporal.utc_datetime_to_timestamp(parse_utc_datetime(value)),
        "DATE": f"date({trimmed})",
        "DATETIME": parse_utc_datetime(value),
        "TIME": temporal.normalize_time_of_day(trimmed),
        "JSON": value,
    }
    return conversions.get(field_type, json_values.to_text(value))


def coerce_text(field_type: Sql, text: Sql) -> Sql:
    """Coerce noisy text to the type's canonical format; null if it cannot be parsed."""
    decimal_text = numeric.normalize_decimal(
        "found", f"IF({field_type} = 'NUMERIC', 'NUMERIC', 'BIGNUMERIC')"
    )
    double_fallback = f"IF({field_type} = 'FLOAT64', string({numeric.parse_finite_double('found')}), NULL)"
    number_text = f"""IF({field_type} = 'INT64',
        string({numeric.parse_leading_integer("found")}), coalesce({decimal_text}, {double_fallback}))"""
    temporal_text = f"""CASE
        WHEN {field_type} = 'TIMESTAMP' THEN concat(clock, 'Z')
        WHEN {field_type} = 'DATETIME' THEN clock
        ELSE coalesce(string({temporal.parse_date("bare")}), left(clock, 10)) END"""
    without_trailing_zeros = replaced("bare", r"\.0+$|(\..*?)0+$", "$1")
    # The first two branches are fast paths for the most common inputs.
    coerced = f"""CASE
        WHEN {is_in_word_set(field_type, ("FLOAT64", *DECIMAL_TYPES))}
            AND {is_full_match("bare", _PLAIN_DECIMAL_PATTERN)} THEN {without_trailing_zeros}
        WHEN {is_full_match(f"concat({field_type}, ':', bare)", _CANONICAL_TYPED_TEXT_PATTERN)} THEN bare
        WHEN {is_in_word_set(field_type, NUMBER_TYPES)}
            THEN {let("found", numeric.find_number("bare"), number_text)}
        WHEN {field_type} = 'BOOL' THEN string({_parse_boolean("bare")})
        WHEN {field_type} = 'TIME'
            THEN IF({temporal.is_time_of_day("bare")}, {temporal.normalize_time_of_day("bare")}, NULL)
        WHEN {is_in_word_set(field_type, TEMPORAL_TYPES)}
            THEN {let("clock", temporal.clock_text(temporal.parse_iso_datetime("bare")), temporal_text)} END"""
    return let("bare", trim_whitespace(text), coerced)


def to_typed_json(field_type: Sql, canonical_text: Sql) -> Sql:
    """Convert canonically formatted text to a JSON value; null if the text is null.

    Decimals stay strings so that downstream readers do not parse them as doubles.
    """
    quote = (
        f"""IF({is_in_word_set(field_type, ("INT64", "FLOAT64", "BOOL"))}, '', '"')"""
    )
    return f"concat({quote}, {canonical_text}, {quote})"


def _to_trimmed_text(value: Sql) -> Sql:
    return trim_whitespace(json_values.to_text(value))


def _parse_boolean(trimmed: Sql) -> Sql:
    return f"{typed_literal(_BOOLEANS, 'map<string,boolean>')}[lower({trimmed})]"


def _parse_int64(trimmed: Sql, value: Sql) -> Sql:
    return f"""CASE
        WHEN {is_full_match(trimmed, numeric.INTEGER_PATTERN)} THEN try_cast({trimmed} AS BIGINT)
        WHEN {json_values.get_json_type(value)} = 'number' THEN {numeric.truncate_to_bigint(trimmed)} END"""
