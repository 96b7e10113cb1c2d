"""Payload-level rules for invalid characters, unknown fields, row size and nesting depth."""

from pyspark.sql import DataFrame

from lettermend.functions import json_values
from lettermend.functions.json_values import NULL, is_container
from lettermend.functions.sql import Sql, typed_literal, let, lit, struct
from lettermend.functions.text import matches
from lettermend.operators import hints
from lettermend.operators.cells import FIELD_VALUE, fields_where
from lettermend.operators.frames import explode_structs
from lettermend.operators.payloads import EVENT_ID
from lettermend.operators.repair.rule import Rule, edit, note, review_note

# Warehouse limits: nesting depth, and string length in characters for oversized rows.
MAX_DEPTH = 14
MAX_STRING_LENGTH = 16_000
# Maximum number of unknown field names listed in a note.
_MAX_REPORTED_NAMES = 10

# The first note on every repaired payload, even if sanitization changed nothing.
SANITIZED_NOTE = "sanitized_text_fields"
# Additional note for payloads changed by sanitization, keyed by error type.
_CLEANING_NOTES = {
    "NULL_BYTE_IN_STRING": "removed_null_bytes_from_text_fields",
    "CONTROL_CHARACTER_REJECTED": "removed_control_characters_from_text_fields",
    "INVALID_UTF8": "normalized_invalid_utf8_text_fields",
}
CLEANING_NOTE = (
    f"{typed_literal(_CLEANING_NOTES, 'map<string,string>')}[upper(error_type)]"
)


def sanitize(df: DataFrame, where: Sql = "true") -> DataFrame:
    """Strip invalid characters from every string in ``payload`` and initialize ``notes``.

    If the payload changes, ``suspects`` is set to all fields.
    """
    has_escapes = json_values.has_escapes("array_join(map_values(payload), '')")
    sanitized_value = json_values.strip_invalid_characters("held")
    sanitized_payload = f"transform_values(payload, (name, held) -> {sanitized_value})"
    initial_note = lit(SANITIZED_NOTE)
    sanitized_row = struct(
        payload="clean",
        notes=f"array({initial_note}, {CLEANING_NOTE})",
        suspects="fields",
    )
    unchanged_row = struct(
        payload="payload", notes=f"array({initial_note})", suspects="suspects"
    )
    result = let(
        "clean",
        f"IF({where} AND {has_escapes}, {sanitized_payload}, NULL)",
        f"array(IF(map_values(clean) <> map_values(payload), {sanitized_row}, {unchanged_row}))",
    )
    return explode_structs(df, result, "payload", "notes", "suspects")


PAYLOAD_DEPTH = f"""1 + coalesce(array_max(transform(
    filter(map_values(payload), held -> {is_container("held")}),
    held -> {json_values.depth("held")})), 0)"""


def depth_exceeded_note(depth: Sql) -> Sql:
    """Build a review note that is null unless ``depth`` exceeds ``MAX_DEPTH``."""
    depth_note = review_note("overdeep_payload_depth:{levels}")
    return let("levels", depth, f"IF(levels > {MAX_DEPTH}, {depth_note}, NULL)")


# Each nesting level needs an opening bracket, so payloads with few brackets skip the depth check.
_MAY_EXCEED_MAX_DEPTH = f"""exists(map_values(payload), held -> octet_length(held) >= {2 * MAX_DEPTH}
    AND NOT {json_values.is_string("held")}
    AND {matches("held", rf"\A(?:[^\[{{]*+[\[{{]){{{MAX_DEPTH}}}")})"""

# Flag schema or insert failures for review if nested too deeply, regardless of the error message.
GUARD_DEPTH = Rule(
    applies=hints.error_type_in(hints.SCHEMA_ERROR, hints.INSERT_FAILED),
    letter_note=f"IF({_MAY_EXCEED_MAX_DEPTH}, {depth_exceeded_note(PAYLOAD_DEPTH)}, NULL)",
)

# Sorted payload keys not in the target schema. The event ID is always checked, as repair adds it.
UNKNOWN_FIELD_NAMES = f"""sort_array(filter(
    array_except(map_keys(payload) || array({lit(EVENT_ID)}), fields.name),
    name -> NOT startswith(name, '_')))"""


def unknown_fields_note(names: Sql) -> Sql:
    """Build a review note listing a payload's unknown field names."""
    joined_names = f"array_join(slice({names}, 1, {_MAX_REPORTED_NAMES}), '|')"
    return review_note("unknown_fields:{names}", names=joined_names)


# Flag payloads with unknown fields for review, since a merge would silently drop those fields.
FLAG_UNKNOWN_FIELDS = Rule(
    applies=f"size({UNKNOWN_FIELD_NAMES}) > 0",
    letter_note=unknown_fields_note(UNKNOWN_FIELD_NAMES),
)

DROPPED_FOR_SIZE_NOTE = note("dropped_complex_{field}_for_row_size")
_TRUNCATE_EDIT = edit(
    "truncated",
    note("truncated_nullable_{field}_for_row_size"),
    to=json_values.to_json_string(f"left(cell.text, {MAX_STRING_LENGTH})"),
)

# Shrink rows rejected for their size. Only optional fields are truncated or nulled.
SHRINK_OVERSIZED_ROWS = Rule(
    applies=f"""{hints.error_type_in("ROW_SIZE_LIMIT_EXCEEDED", "MESSAGE_TOO_LARGE")}
        OR {hints.error_message_contains("too large", "maximum allowed row size")}""",
    visits="fields",
    edit=f"""CASE
        WHEN cell.kind = 'string' AND length(cell.text) > {MAX_STRING_LENGTH}
            THEN IF(field.required, {edit("manual", review_note("row_size_{field}"))}, {_TRUNCATE_EDIT})
        WHEN {is_container("value")} AND NOT field.required
            THEN {edit("dropped", DROPPED_FOR_SIZE_NOTE, to=NULL)} END""",
    letter_note=note("applied_large_payload_slimming"),
)


def _limit_nesting_edit() -> Sql:
    depth_evidence = "array(string(levels))"
    serialize_edit = edit(
        "serialized",
        note("serialized_overdeep_{field}_for_string_target"),
        to=json_values.serialized("value"),
        evidence=depth_evidence,
    )
    shape = "IF(field.type = 'RECORD', 'record', 'non_string')"
    review_edit = edit(
        "manual",
        review_note("overdeep_{shape}_{field}", shape=shape),
        evidence=depth_evidence,
    )
    dropped_note = note("dropped_overdeep_{field}_for_nesting_depth")
    return let(
        "levels",
        json_values.depth("value"),
        f"""CASE WHEN levels <= {MAX_DEPTH} THEN NULL
            WHEN field.type = 'STRING' THEN {serialize_edit}
            WHEN field.type = 'RECORD' OR field.required THEN {review_edit}
            ELSE {edit("nulled", dropped_note, to=NULL, evidence=depth_evidence)} END""",
    )


# In rows rejected for nesting depth, serialize, null or flag for review each value over the limit.
# The measured depth is recorded as evidence.
LIMIT_NESTING = Rule(
    applies=f"""{hints.error_type_in("NESTING_DEPTH_EXCEEDED")} OR {hints.error_message_contains("too many levels")}
        OR {hints.error_message_contains("nesting")} AND {hints.error_message_contains("depth")}""",
    visits=fields_where(is_container(FIELD_VALUE)),
    edit=_limit_nesting_edit(),
)
