"""Reference repair rules. A field rule maps ``(letter, field, value)`` to an ``Edit`` if it applies."""

import hashlib
import re
from typing import Any, NamedTuple

from tests.model import values as v
from tests.model.letters import Field
from tests.model.recovery import parse_first_object, generate_record_candidates
from tests.model.values import ABSENT, canonical, is_container, kind, missing

REVIEW_PREFIX = "manual_intervention_required_"
WAREHOUSE_ERRORS = ("BIGQUERY_INSERT_FAILED", "BIGQUERY_SCHEMA_ERROR")
CONVERSION_ERRORS = ("TYPE_CONVERSION_ERROR", "INVALID_SCALAR_VALUE")


class Edit(NamedTuple):
    """The result of applying a repair rule to a field.

    In ``note``, ``F`` expands to the field name, ``@`` to the review prefix, and ``;`` separates notes.
    """

    action: str
    value: Any
    note: str = ""
    detail: Any = None

    def notes(self, field):
        expanded = self.note.replace("F", field.name).replace("@", REVIEW_PREFIX)
        return expanded.split(";") if expanded else []


def edits(rule, letter, payload=None, names=None):
    """Return a rule's ``(field, edit)`` pairs for ``names``, or for all target fields by default."""
    payload = letter.payload if payload is None else payload
    fields = [
        letter.fields.get(name) or Field(name)
        for name in names or letter.fields
        if name
    ]
    results = (
        (field, rule(letter, field, payload.get(field.name, ABSENT)))
        for field in fields
    )
    return [(field, edit) for field, edit in results if edit]


def get_cleaning_note(letter, payload):
    notes = {
        "NULL_BYTE_IN_STRING": "removed_null_bytes_from_text_fields",
        "CONTROL_CHARACTER_REJECTED": "removed_control_characters_from_text_fields",
        "INVALID_UTF8": "normalized_invalid_utf8_text_fields",
    }
    return notes.get(letter.code) if v.cleaned(payload) != payload else None


def get_depth_note(letter, payload):
    too_deep = letter.code in WAREHOUSE_ERRORS and v.depth(payload) > 14
    return (
        f"{REVIEW_PREFIX}overdeep_payload_depth:{v.depth(payload)}"
        if too_deep
        else None
    )


def unknown_names(letter, payload):
    return sorted(
        n for n in {*payload, "event_id"} - set(letter.fields) if not n.startswith("_")
    )


def get_unknown_fields_note(letter, payload):
    names = unknown_names(letter, payload)
    return f"{REVIEW_PREFIX}unknown_fields:{'|'.join(names[:10])}" if names else None


def event_id(letter, payload):
    raw_id = payload.get("event_id", ABSENT)
    sanitized_id = (
        "".join(re.findall(r"(?a)[\w.:-]", raw_id))
        if isinstance(raw_id, str)
        else raw_id
    )
    note = "sanitized_F_removed_disallowed_chars" * (sanitized_id != raw_id)
    if isinstance(sanitized_id, str) and sanitized_id:
        return Edit("cleaned" if note else "kept", sanitized_id, note)
    content = payload if raw_id is ABSENT else payload | {"event_id": sanitized_id}
    hash_input = f"{canonical(content)}|{letter.failed_at or ''}".encode()
    generated_id = "replay_event_" + hashlib.sha1(hash_input).hexdigest()[:12]
    if raw_id is ABSENT:
        return Edit("added", generated_id, "added_missing_F_with_replay_event_id")
    return Edit(
        "replaced", generated_id, f"{note};filled_F_with_replay_event_id".lstrip(";")
    )


def reported(letter, field, value):
    if value is not ABSENT or field.name not in letter.missing_fields:
        return None
    if field.type == "TIMESTAMP" and letter.failed_at:
        return Edit(
            "reported", letter.failed_at, "filled_missing_F_from_failed_timestamp"
        )
    default, label = (
        ("", "default_empty_string") if field.type == "STRING" else (None, "null")
    )
    return (
        None
        if field.required
        else Edit("reported", default, f"filled_missing_F_with_{label}")
    )


def required(letter, field, value):
    codes = ("REQUIRED_FIELD_MISSING", "SCHEMA_MISMATCH", "BIGQUERY_SCHEMA_ERROR")
    if letter.code in codes and _needs_timestamp(letter, field) and missing(value):
        return Edit(
            "required", letter.failed_at, "filled_missing_F_from_failed_timestamp"
        )


def backfill(letter, field, value):
    if (
        letter.code == "PARTITION_ERROR"
        and _needs_timestamp(letter, field)
        and value is ABSENT
    ):
        return Edit(
            "backfill", letter.failed_at, "filled_required_F_from_failed_timestamp"
        )


def is_conversion_failure(letter, payload):
    event_type = (v.as_text(payload.get("event_type")) or "").upper()
    code_matches = letter.code in (*CONVERSION_ERRORS, WAREHOUSE_ERRORS[0])
    return code_matches or event_type in CONVERSION_ERRORS


def conversion(letter, field, value):
    kinds_to_check = {
        **dict.fromkeys((*v.NUMERIC, "BOOL"), "string"),
        **dict.fromkeys(v.TEMPORAL_TYPES, "string number boolean object array"),
        "TIMESTAMP": "string number boolean",
    }
    if field.scalar and kind(value) in kinds_to_check.get(field.type, ""):
        review_edit = Edit("manual", value, "@type_conversion_F")
        return _coerce_or_fall_back(
            field, value, "for_type_conversion_error", review_edit
        )


def bad_value(letter, field, value):
    comparable = field.scalar and kind(value) in ("string", "number", "boolean")
    matches_bad_value = comparable and v.trim(v.as_text(value)) == letter.bad_value
    if letter.code in WAREHOUSE_ERRORS and matches_bad_value:
        return _coerce_or_fall_back(
            field, value, "from_bq_conversion_error", Edit("kept", value)
        )


def named_array(letter, field, value):
    if not isinstance(value, list):
        return None
    if field.repeated:
        return Edit("kept", value, "kept_array_F_for_repeated_field")
    edit = _reshape_value(field, value)
    prefixes = {
        "serialized": "serialized",
        "flattened": "flattened_single_item",
        "nulled": "dropped",
    }
    prefix = prefixes.get(edit.action)
    return (
        edit._replace(note=_add_error_message_suffix(f"{prefix}_array_F", field))
        if prefix
        else edit
    )


def named_record(letter, field, value):
    if field.type == "RECORD":
        parsed = isinstance(value, str) and _parse_record(
            value, _add_error_message_suffix("parsed_F_to_record", field)
        )
        note = _add_error_message_suffix("kept_F_as_record", field) * isinstance(
            value, dict
        )
        return parsed or Edit("kept", value, note)
    if field.type not in ("STRING", None) and not field.required:
        return Edit("nulled", None, _add_error_message_suffix("dropped_F", field))
    if field.type in ("STRING", None) and is_container(value):
        return Edit(
            "serialized",
            canonical(value),
            _add_error_message_suffix("serialized_F", field),
        )
    return Edit("kept", value)


def oversized(letter):
    message_match = re.search("too large|maximum allowed row size", letter.says)
    return bool(message_match) or letter.code in (
        "ROW_SIZE_LIMIT_EXCEEDED",
        "MESSAGE_TOO_LARGE",
    )


def slim(letter, field, value):
    is_too_long = isinstance(value, str) and len(value) > 16000
    if field.required:
        return is_too_long and Edit("manual", value, "@row_size_F")
    if is_too_long:
        return Edit("truncated", value[:16000], "truncated_nullable_F_for_row_size")
    return is_container(value) and Edit(
        "dropped", None, "dropped_complex_F_for_row_size"
    )


def nesting(letter, field, value):
    message_match = re.search(
        "(?s)too many levels|^(?=.*nesting)(?=.*depth)", letter.says
    )
    if v.depth(value) <= 14 or not (
        message_match or letter.code == "NESTING_DEPTH_EXCEEDED"
    ):
        return None
    edits_by_type = {
        "STRING": Edit(
            "serialized", canonical(value), "serialized_overdeep_F_for_string_target"
        ),
        "RECORD": Edit("manual", value, "@overdeep_record_F"),
    }
    review_edit = field.required and Edit("manual", value, "@overdeep_non_string_F")
    null_edit = Edit("nulled", None, "dropped_overdeep_F_for_nesting_depth")
    return edits_by_type.get(field.type) or review_edit or null_edit


def partition(letter, field, value):
    is_applicable = letter.failed_at and (
        letter.code == "PARTITION_ERROR" or "partition" in letter.says
    )
    if not is_applicable or value is ABSENT or field.type not in ("TIMESTAMP", "DATE"):
        return None
    conditions = {
        "forced": field.name == v.trim(letter.detail("partition_column")),
        "filled": missing(value),
        "repaired": v.stored(field.type, value) is None,
    }
    action = next(filter(conditions.get, conditions), None)
    new_value = letter.failed_at[: 10 if field.type == "DATE" else None]
    return action and Edit(
        action, new_value, f"{action}_partition_F_from_failed_{field.type.lower()}"
    )


def event_time(letter, field, value):
    if not letter.failed_at or v.parse_iso_timestamp(value):
        return Edit("kept", value)
    replace_action = (
        "replaced_invalid" if isinstance(value, str) else "replaced_non_string"
    )
    action, preposition = (
        ("filled", "from") if missing(value) else (replace_action, "with")
    )
    suffix = "_no_schema" * (field.type != "STRING")
    return Edit(
        action, letter.failed_at, f"{action}_F_{preposition}_failed_timestamp{suffix}"
    )


def as_list(letter, field, value):
    if not field.repeated or value in (None, ABSENT):
        return None
    parsed = v.parse(v.trim(value)) if isinstance(value, str) else None
    candidates = [
        ("list", value, []),
        ("parsed", parsed, ["parsed_F_string_to_array"]),
        ("wrapped", [value], ["wrapped_scalar_F_to_array"]),
    ]
    action, raw_items, notes = next(
        entry for entry in candidates if isinstance(entry[1], list)
    )
    items = [_coerce_list_item(letter, field.type, item) for item in raw_items]
    bad_indices = [index for index, item in enumerate(items) if item is ABSENT][:10]
    if items != raw_items:
        review_note = bad_indices and "@repeated_F_invalid_elements:" + ",".join(
            map(str, bad_indices)
        )
        notes.append(review_note or "coerced_repeated_F_elements")
    return Edit(
        action,
        [item for item in items if item is not ABSENT],
        ";".join(notes),
        bad_indices,
    )


def record_string(letter, field, value):
    if field.type == "RECORD" and not field.repeated and isinstance(value, str):
        review_edit = field.required and Edit(
            "manual", value, "@record_string_mismatch_F"
        )
        null_edit = Edit("nulled", None, "set_F_null_from_record_string_mismatch")
        return (
            _parse_record(value, "parsed_F_json_string_to_record")
            or review_edit
            or null_edit
        )


def gaps(field, value, path):
    """Yield ``(path, is_item)`` for each missing required nested field and non-record array item."""
    if field.type != "RECORD":
        return
    if field.repeated:
        items = value if isinstance(value, list) else []
        records = {f"{path}[{index}]": item for index, item in enumerate(items)}
    else:
        records = {path: value} if isinstance(value, dict) else {}
    for record_path, record in records.items():
        if not isinstance(record, dict):
            yield record_path, True
            continue
        for name, child in field.children.items():
            if child.required and missing(record.get(name)):
                yield f"{record_path}.{name}", False
            yield from gaps(child, record.get(name), f"{record_path}.{name}")


def incomplete(letter, field, value):
    paths = [path for path, is_item in gaps(field, value, field.name) if not is_item]
    if field.repeated or not paths:
        return None
    path_summary = "|".join(paths[:5])
    if field.required:
        return Edit(
            "flagged", value, f"missing_required_nested_in_F:{path_summary}", paths
        )
    return Edit(
        "nulled", None, f"set_F_null_missing_required_nested:{path_summary}", paths
    )


def reshape(letter, field, value):
    return not field.repeated and is_container(value) and _reshape_value(field, value)


def noisy_string(letter, field, value):
    if field.scalar and isinstance(value, str) and field.type in (*v.NUMERIC, "BOOL"):
        coerced = v.coerced(field.type, value)
        note = "coerced_F_to_" + field.type.lower().removesuffix("64")
        return coerced is not None and Edit("coerced", coerced, note)


def timestamp(letter, field, value):
    reason = {"string": "invalid", "number": "non_string", "boolean": "bool"}.get(
        kind(value)
    )
    if field.type != "TIMESTAMP" or field.repeated or not reason:
        return None
    normalized = v.format_utc_timestamp(v.parse_iso_timestamp(value))
    if normalized and normalized != value:
        return Edit("normalized", normalized, "normalized_F_timestamp")
    if normalized or not letter.failed_at:
        null_edit = Edit("dropped", None, "dropped_bool_F_timestamp")
        return null_edit if reason == "bool" else Edit("kept", value)
    if v.is_ambiguous_timestamp(value):
        return Edit("manual", value, "@ambiguous_temporal_F")
    return Edit(
        "replaced", letter.failed_at, f"replaced_{reason}_F_with_failed_timestamp"
    )


def repaired(letter, raw_payload):
    """Apply all repair rules in order and return the payload and deduplicated notes."""
    payload = v.cleaned(raw_payload)
    notes = [
        "sanitized_text_fields",
        get_cleaning_note(letter, raw_payload),
        get_depth_note(letter, raw_payload),
    ]

    def apply_rule(rule, *names):
        field_edits = edits(rule, letter, payload, names)
        for field, edit in field_edits:
            if edit.value is not ABSENT:
                payload[field.name] = edit.value
            notes.extend(edit.notes(field))
        return field_edits

    apply_rule(lambda *_: event_id(letter, payload), "event_id")
    apply_rule(reported)
    notes.append(get_unknown_fields_note(letter, payload))
    apply_rule(required)
    if is_conversion_failure(letter, payload):
        apply_rule(conversion)
    apply_rule(named_array, letter.array_field)
    apply_rule(named_record, letter.record_field)
    apply_rule(bad_value)
    if oversized(letter):
        notes.append("applied_large_payload_slimming")
        apply_rule(slim)
    apply_rule(nesting)
    apply_rule(partition)
    apply_rule(event_time, "event_time")
    apply_rule(backfill)
    for name in letter.fields:
        apply_rule(record_string, name)
        for rule in (as_list, incomplete, reshape, noisy_string, timestamp):
            if apply_rule(rule, name):
                break
    return payload, list(dict.fromkeys(filter(None, notes)))


def _needs_timestamp(letter, field):
    return letter.failed_at and field.required and field.type == "TIMESTAMP"


def _add_error_message_suffix(note, field):
    return f"{note}_from_error_message" + "_no_schema" * (field.type is None)


def _coerce_or_fall_back(field, value, cause, required_fallback):
    coerced = v.coerced(field.type, value) if isinstance(value, str) else None
    if coerced is not None:
        return Edit("coerced", coerced, f"coerced_F_{cause}")
    if field.type in v.TEMPORAL_TYPES and v.is_ambiguous_timestamp(value):
        return Edit("manual", value, "@ambiguous_temporal_F")
    return (
        required_fallback
        if field.required
        else Edit("nulled", None, f"set_F_null_{cause}")
    )


def _parse_record(text, note):
    method, record = parse_first_object(generate_record_candidates(text))
    return method and Edit(
        "parsed", record, note + f";{method}_F" * (method != "plain"), method
    )


def _reshape_value(field, value):
    if field.type in ("STRING", None):
        return Edit("serialized", canonical(value), "serialized_F_to_string")
    if isinstance(value, list) and len(value) == 1:
        return Edit("flattened", value[0], "flattened_single_item_array_F")
    if field.required or isinstance(value, dict) and field.type in ("JSON", "RECORD"):
        return Edit("kept", value)
    return Edit("nulled", None, f"dropped_{kind(value)}_value_for_F")


def _coerce_list_item(letter, field_type, item):
    if item is None or field_type not in (*v.NUMERIC, *v.TEMPORAL_TYPES, "BOOL"):
        is_text_type = field_type in ("STRING", "JSON", "BYTES")
        should_serialize = is_text_type and kind(item) not in ("null", "string")
        return canonical(item) if should_serialize else item
    match kind(item), field_type:
        case "number", "INT64":
            int_value = v.stored("INT64", item)
            coerced = None if int_value is None else v.JsonNumber(str(int_value))
        case (
            ("string", _)
            | ("boolean", "BOOL")
            | ("number", "FLOAT64" | "NUMERIC" | "BIGNUMERIC")
        ):
            coerced = v.coerced(field_type, v.as_text(item))
        case _:
            coerced = None
    if (kind(item), field_type) == ("number", "FLOAT64") and coerced:
        return item
    if coerced is None and field_type == "TIMESTAMP" and kind(item) != "boolean":
        coerced = letter.failed_at
    return ABSENT if coerced is None else coerced
