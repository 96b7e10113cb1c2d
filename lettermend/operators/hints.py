"""Expressions that extract hints from a letter's error type, message and details."""

from pyspark.sql import DataFrame

from lettermend.functions import json_values
from lettermend.functions.sql import Sql, compact, typed_literal, let, is_in
from lettermend.functions.text import (
    WHITESPACE_PATTERN,
    first_match,
    is_blank,
    label,
    literal_pattern,
    matches,
    contains_any_phrase,
    trim_whitespace,
)
from lettermend.operators.frames import with_columns_once, spread
from lettermend.sources.terms import ErrorTerms

# Error types that ingest jobs report for rejected rows and schema violations.
INSERT_FAILED = "BIGQUERY_INSERT_FAILED"
SCHEMA_ERROR = "BIGQUERY_SCHEMA_ERROR"

RETRY_COUNT = "coalesce(try_cast(retry_count AS BIGINT), 0)"
NEXT_RETRY_COUNT = f"coalesce(try_add({RETRY_COUNT}, 1), {RETRY_COUNT})"

# Patterns for warehouse error messages that name a field or quote a value.
_ARRAY_ERROR_PATTERN = (
    rf"Array specified for non-repeated field:{WHITESPACE_PATTERN}*(\w+)"
)
_RECORD_ERROR_PATTERN = (
    rf"This field:{WHITESPACE_PATTERN}*(\w+){WHITESPACE_PATTERN}+is not a record"
)
_BAD_VALUE_PREFIXES = (
    r"bad value\):",
    "Invalid (?:INT64|FLOAT64|NUMERIC|BIGNUMERIC|BOOL|BOOLEAN|TIMESTAMP|DATE|DATETIME) value:",
)
_DAY_DECORATOR = r"\$[0-9]{8}(?![\p{L}0-9_])"

_DETAIL_TEXT = let(
    "worded",
    f"IF({json_values.is_string('detail')}, {json_values.to_text('detail')}, NULL)",
    f"IF({is_blank('worded')}, NULL, worded)",
)

ARRAY_FIELD = first_match("error_message", _ARRAY_ERROR_PATTERN, 1)
RECORD_FIELD = first_match("error_message", _RECORD_ERROR_PATTERN, 1)


def error_type_in(*error_types: str) -> Sql:
    """Check whether the upper-cased error type is in ``error_types``. Whitespace is not trimmed."""
    return is_in("upper(error_type)", error_types)


def error_message_contains(*phrases: str) -> Sql:
    """Check whether the error message contains any of the given lower-case phrases."""
    return contains_any_phrase("error_message", phrases)


def error_class(terms: ErrorTerms) -> Sql:
    """Look up the error type's class, or null. Case and surrounding whitespace are ignored."""
    return f"{typed_literal(terms.class_by_type, 'map<string,string>')}[{label('error_type')}]"


def is_operational(terms: ErrorTerms) -> Sql:
    """Check whether an insert failed because of a warehouse outage rather than a bad message."""
    reports_outage = error_message_contains(*terms.phrases_of("outage"))
    return f"coalesce({error_type_in(INSERT_FAILED)} AND {reports_outage}, false)"


def has_partition_decorator(terms: ErrorTerms) -> Sql:
    """Check for a write to a partition decorator (``table$20240101``), which is not repairable."""
    error_text = (
        "lower(concat(coalesce(error_message, ''), ' ', coalesce(error_details, '')))"
    )
    pattern = "|".join(
        [*map(literal_pattern, terms.phrases_of("decorator")), _DAY_DECORATOR]
    )
    return f"""({matches(error_text, pattern)}
        OR {label("error_type")} = 'PARTITION_ERROR' AND contains({error_text}, 'decorator'))"""


def detail_text(name: str) -> Sql:
    """Extract a field from the error details if it is a non-blank string, otherwise null."""
    return let("detail", json_values.canonical("error_details", name), _DETAIL_TEXT)


def attempted_table() -> Sql:
    """Extract the table that the ingest job actually tried to write to."""
    return detail_text("attempted_table")


def partition_column() -> Sql:
    """Extract the name of the partition column whose value the warehouse rejected."""
    return trim_whitespace(detail_text("partition_column"))


def missing_fields() -> Sql:
    """Extract the field names that the error details report as missing, in order."""
    field_names = json_values.items(
        json_values.canonical("error_details", "missing_fields"), is_value=True
    )
    return f"coalesce({compact(f'transform({field_names}, detail -> {_DETAIL_TEXT})')}, array())"


def bad_value() -> Sql:
    """Extract the rejected value from the last line of the error message, unquoted, or null."""
    candidates = ", ".join(
        first_match(
            trim_whitespace("error_message"),
            rf"(?i){prefix}{WHITESPACE_PATTERN}*+([^\n]++)\z",
            1,
        )
        for prefix in _BAD_VALUE_PREFIXES
    )
    unquoted = trim_whitespace(f"""btrim(coalesce({candidates}), '"\\'')""")
    return let("cited", unquoted, "IF(cited = '', NULL, cited)")


def describe(letters: DataFrame, terms: ErrorTerms) -> DataFrame:
    """Return the error class, flags and field hints used to route and repair each letter."""
    hint_columns = {
        "error_class": error_class(terms),
        "operational": is_operational(terms),
        "decorated": has_partition_decorator(terms),
        "missing_fields": missing_fields(),
        "partition_column": partition_column(),
        "attempted_table": attempted_table(),
        "array_field": ARRAY_FIELD,
        "record_field": RECORD_FIELD,
    }
    return with_columns_once(spread(letters), **hint_columns).select(
        "dlq_id", *hint_columns
    )
