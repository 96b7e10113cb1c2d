"""Repair rules for scalar values with the wrong type or format."""

from dataclasses import replace

from pyspark.sql import DataFrame

from lettermend.functions import field_types, json_values, temporal
from lettermend.functions.field_types import CHECKED_TYPES, NUMBER_TYPES, TEMPORAL_TYPES
from lettermend.functions.json_values import NULL, is_container, is_string
from lettermend.functions.sql import Sql, is_in_word_set, is_in
from lettermend.functions.text import trim_whitespace
from lettermend.operators import hints, targets
from lettermend.operators.cells import (
    FIELD_VALUE,
    IS_SCALAR,
    explode_cells,
    fields_where,
)
from lettermend.operators.repair.defaults import FAILURE_TIME
from lettermend.operators.repair.rule import Rule, edit, note, review_note
from lettermend.sources.catalog import Catalog

CONVERSION_ERRORS = ("TYPE_CONVERSION_ERROR", "INVALID_SCALAR_VALUE")

_IS_TEMPORAL = is_in_word_set("field.type", TEMPORAL_TYPES)
_IS_AMBIGUOUS = (
    f"{_IS_TEMPORAL} AND cell.kind = 'string' AND {temporal.is_ambiguous('cell.text')}"
)
_AMBIGUOUS_REVIEW_EDIT = edit("manual", review_note("ambiguous_temporal_{field}"))
_CONVERSION_NULL_EDIT = edit(
    "nulled", note("set_{field}_null_for_type_conversion_error"), to=NULL
)
_EVENT_TYPE_IS_CONVERSION_ERROR = is_in_word_set(
    "upper(payload['event_type'])", [f'"{error}"' for error in CONVERSION_ERRORS]
)


def _coerce_edit(note_suffix: str, **params: Sql) -> Sql:
    new_value = "IF(cell.coerced = value, NULL, cell.coerced)"
    return edit(
        "coerced", note("coerced_{field}_" + note_suffix, **params), to=new_value
    )


# After a conversion error, coerce every value that may have caused it. Values that fail coercion are
# nulled or sent to manual review. Some producers report the error in the payload's `event_type`.
REPAIR_CONVERSION = Rule(
    applies=f"""{hints.error_type_in(*CONVERSION_ERRORS, hints.INSERT_FAILED)}
        OR {_EVENT_TYPE_IS_CONVERSION_ERROR}""",
    visits=fields_where(
        f"""{is_in_word_set("field.type", CHECKED_TYPES)} AND NOT field.repeated AND IF(
            {_IS_TEMPORAL},
            {FIELD_VALUE} <> 'null' AND NOT (field.type = 'TIMESTAMP' AND {is_container(FIELD_VALUE)}),
            {is_string(FIELD_VALUE)})"""
    ),
    edit=f"""CASE
        WHEN isnotnull(cell.coerced) THEN {_coerce_edit("for_type_conversion_error")}
        WHEN {_IS_AMBIGUOUS} THEN {_AMBIGUOUS_REVIEW_EDIT}
        WHEN field.required THEN {edit("manual", review_note("type_conversion_{field}"))}
        ELSE {_CONVERSION_NULL_EDIT} END""",
    reads=("coerced",),
)

_HAS_BAD_VALUE = f"""{IS_SCALAR} AND NOT {is_container(FIELD_VALUE)}
    AND bad_value = {trim_whitespace(json_values.to_text(FIELD_VALUE))}"""

# Repair only the fields whose value matches the one quoted in the warehouse error message.
REPAIR_BAD_VALUE = Rule(
    applies=f"""{hints.error_type_in(hints.INSERT_FAILED, hints.SCHEMA_ERROR)}
        AND {hints.error_message_contains("value:", "value):")}""",
    given={"bad_value": hints.bad_value()},
    visits=fields_where(_HAS_BAD_VALUE),
    edit=f"""CASE
        WHEN isnotnull(cell.coerced) THEN {_coerce_edit("from_bq_conversion_error")}
        WHEN {_IS_AMBIGUOUS} THEN {_AMBIGUOUS_REVIEW_EDIT}
        WHEN field.required THEN {edit("kept")}
        ELSE {edit("nulled", note("set_{field}_null_from_bq_conversion_error"), to=NULL)} END""",
    reads=("coerced",),
)

_IS_NUMERIC_OR_BOOL = is_in_word_set("field.type", (*NUMBER_TYPES, "BOOL"))

# Coerce strings in numeric and boolean fields for any error type; leave the rest to validation.
COERCE_STRINGS = Rule(
    visits=fields_where(
        f"{_IS_NUMERIC_OR_BOOL} AND NOT field.repeated AND {is_string(FIELD_VALUE)}"
    ),
    edit=f"""IF({_IS_NUMERIC_OR_BOOL} AND isnotnull(cell.coerced),
        {_coerce_edit("to_{type}", type="lower(replace(field.type, '64', ''))")}, NULL)""",
    reads=("coerced",),
)

# Same as COERCE_STRINGS, but unparseable strings are set to null.
COERCE_OR_NULL_STRINGS = replace(
    COERCE_STRINGS, edit=f"coalesce({COERCE_STRINGS.edit}, {_CONVERSION_NULL_EDIT})"
)


def _timestamp_edit() -> Sql:
    reason = """CASE WHEN cell.kind = 'boolean' THEN 'bool'
        WHEN cell.kind = 'string' THEN 'invalid' ELSE 'non_string' END"""
    replaced_note = note("replaced_{flaw}_{field}_with_failed_timestamp", flaw=reason)
    normalized_note = note("normalized_{field}_timestamp")
    return f"""CASE
        WHEN field.type <> 'TIMESTAMP' OR {is_in_word_set("cell.kind", ("null", "object", "array"))}
            THEN NULL
        WHEN cell.coerced = value THEN {edit("kept")}
        WHEN isnotnull(cell.coerced) THEN {edit("normalized", normalized_note, to="cell.coerced")}
        WHEN isnull(failed_at) AND cell.kind = 'boolean'
            THEN {edit("dropped", note("dropped_bool_{field}_timestamp"), to=NULL)}
        WHEN isnull(failed_at) THEN {edit("kept")}
        WHEN {_IS_AMBIGUOUS} THEN {_AMBIGUOUS_REVIEW_EDIT}
        ELSE {edit("replaced", replaced_note, to=FAILURE_TIME)} END"""


# Normalize timestamps to UTC. Invalid values fall back to the failure time, except for ambiguous
# natural-language values, which go to manual review.
NORMALIZE_TIMESTAMPS = Rule(
    visits=fields_where(
        f"field.type = 'TIMESTAMP' AND NOT field.repeated AND isnotnull({FIELD_VALUE})"
    ),
    edit=_timestamp_edit(),
    reads=("coerced",),
)


def parse_string_fields(df: DataFrame, catalog: Catalog, *types: str) -> DataFrame:
    """Return ``raw_value`` and ``standard_text`` for each string in a scalar field of these types."""
    field_filter = f"{is_in('field.type', types)} AND {IS_SCALAR}"
    resolved_df = targets.addressed(
        df, catalog, targets.IS_SELECTED_FIELD, field_filter
    )
    return explode_cells(
        resolved_df, fields_where(f"{field_filter} AND {is_string(FIELD_VALUE)}")
    ).selectExpr(
        "dlq_id",
        "field.name AS field_name",
        f"{json_values.to_text('value')} AS raw_value",
        f"{field_types.coerce_text('field.type', 'raw_value')} AS standard_text",
    )
