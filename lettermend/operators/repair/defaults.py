"""Rules that fill missing or invalid values, mostly from the record's failure timestamp."""

from lettermend.functions import field_types, temporal
from lettermend.functions.json_values import NULL, wrap_in_quotes, is_missing
from lettermend.functions.sql import Sql, is_in_word_set, has_item, lit
from lettermend.functions.text import trim_whitespace
from lettermend.operators import hints
from lettermend.operators.cells import FIELD_VALUE, fields_where
from lettermend.operators.repair.rule import (
    Rule,
    edit,
    field_named,
    coalesce_rules,
    note,
)

FAILURE_TIME = wrap_in_quotes("failed_at")

_CAN_USE_FAILURE_TIME = "field.type = 'TIMESTAMP' AND isnotnull(failed_at)"
_FILLED_TIMESTAMP_NOTE = note("filled_missing_{field}_from_failed_timestamp")
_FILLED_STRING_NOTE = note("filled_missing_{field}_with_default_empty_string")

# Default the absent fields listed in the error details. Of required fields, only fill timestamps.
FILL_REPORTED = Rule(
    applies="contains(error_details, '[')",
    given={"reported_missing": hints.missing_fields()},
    visits=fields_where(
        f"{has_item('reported_missing', 'field.name')} AND isnull({FIELD_VALUE})"
    ),
    edit=f"""CASE
        WHEN {_CAN_USE_FAILURE_TIME} THEN {edit("reported", _FILLED_TIMESTAMP_NOTE, to=FAILURE_TIME)}
        WHEN field.required THEN NULL
        WHEN field.type = 'STRING' THEN {edit("reported", _FILLED_STRING_NOTE, to=lit('""'))}
        ELSE {edit("reported", note("filled_missing_{field}_with_null"), to=NULL)} END""",
)

# After a schema failure, fill required timestamps that are absent, null or empty.
FILL_REQUIRED = Rule(
    applies=hints.error_type_in(
        "REQUIRED_FIELD_MISSING", "SCHEMA_MISMATCH", hints.SCHEMA_ERROR
    ),
    visits=fields_where(
        f"field.required AND {_CAN_USE_FAILURE_TIME} AND {is_missing(FIELD_VALUE)}"
    ),
    edit=edit("required", _FILLED_TIMESTAMP_NOTE, to=FAILURE_TIME),
)

# After a partition failure, backfill required timestamps that are absent.
BACKFILL_REQUIRED = Rule(
    applies=hints.error_type_in("PARTITION_ERROR"),
    visits=fields_where(
        f"field.required AND {_CAN_USE_FAILURE_TIME} AND isnull({FIELD_VALUE})"
    ),
    edit=edit(
        "backfill",
        note("filled_required_{field}_from_failed_timestamp"),
        to=FAILURE_TIME,
    ),
)

FILL_MISSING = coalesce_rules(FILL_REPORTED, FILL_REQUIRED, BACKFILL_REQUIRED)


def _partition_edit() -> Sql:
    def reset_to_failure_time(action: str) -> Sql:
        note_template = action + "_partition_{field}_from_failed_{origin}"
        replacement = "IF(field.type = 'DATE', left(failed_at, 10), failed_at)"
        return edit(
            action,
            note(note_template, origin="lower(field.type)"),
            to=wrap_in_quotes(replacement),
        )

    is_unparseable = f"""IF(field.type = 'DATE',
        isnull({temporal.parse_date(trim_whitespace("cell.text"))}),
        isnull({field_types.parse_utc_datetime("value")}))"""
    return f"""CASE
        WHEN field.name = partition_column THEN {reset_to_failure_time("forced")}
        WHEN {is_missing("value")} THEN {reset_to_failure_time("filled")}
        WHEN {is_unparseable} THEN {reset_to_failure_time("repaired")} END"""


# After a partition failure, reset the reported column and any invalid date or timestamp.
REPAIR_PARTITION_COLUMNS = Rule(
    applies=f"""isnotnull(failed_timestamp)
        AND ({hints.error_type_in("PARTITION_ERROR")} OR {hints.error_message_contains("partition")})""",
    given={"partition_column": hints.partition_column()},
    visits=fields_where(
        f"{is_in_word_set('field.type', ('TIMESTAMP', 'DATE'))} AND isnotnull({FIELD_VALUE})"
    ),
    edit=_partition_edit(),
)


def _event_time_edit() -> Sql:
    def reset_to_failure_time(action: str, note_template: str) -> Sql:
        suffix = "IF(field.type = 'STRING', '', '_no_schema')"
        repair_note = note(note_template + "_failed_timestamp{remark}", remark=suffix)
        return edit(action, repair_note, to=FAILURE_TIME)

    return f"""CASE
        WHEN isnull(failed_at) THEN {edit("kept")}
        WHEN {is_missing("value")} THEN {reset_to_failure_time("filled", "filled_{field}_from")}
        WHEN cell.kind <> 'string'
            THEN {reset_to_failure_time("replaced_non_string", "replaced_non_string_{field}_with")}
        WHEN isnull({field_types.parse_utc_datetime("value")})
            THEN {reset_to_failure_time("replaced_invalid", "replaced_invalid_{field}_with")}
        ELSE {edit("kept")} END"""


# Ensure every payload has a parseable `event_time`. The merge drops it if the target lacks it.
REPAIR_EVENT_TIME = Rule(
    visits=f"array({field_named(lit('event_time'))})", edit=_event_time_edit()
)
