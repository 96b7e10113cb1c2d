"""Repair rules for structural mismatches between arrays, records and scalars."""

from lettermend.functions import field_types, json_values, numeric
from lettermend.functions.field_types import CHECKED_TYPES, DECIMAL_TYPES
from lettermend.functions.json_values import NULL, is_container, is_missing, is_string
from lettermend.functions.sql import Sql, is_in_word_set, compact, let
from lettermend.operators import cells, hints
from lettermend.operators.cells import FIELD_VALUE, IS_SINGLE_RECORD, fields_where
from lettermend.operators.repair.rule import Rule, edit, fields_named, note, review_note
from lettermend.sources.catalog import Catalog

# Maximum number of missing paths and invalid array positions to include in a note.
MAX_REPORTED_PATHS = 5
MAX_REPORTED_POSITIONS = 10

_PARSED_RECORD = "cell.record.text"
_METHOD_NOTE = note("{method}_{field}", method="get(cell.record.steps, 0)")
_PARSED_STRING_NOTE = note("parsed_{field}_json_string_to_record")


def _serialize_edit(fix_note: Sql) -> Sql:
    return edit("serialized", fix_note, to=json_values.serialized("value"))


def _flatten_edit(fix_note: Sql) -> Sql:
    return edit("flattened", fix_note, to="cell.items[0]")


def _parse_edit(fix_note: Sql) -> Sql:
    return edit(
        "parsed",
        fix_note,
        _METHOD_NOTE,
        to=_PARSED_RECORD,
        evidence="cell.record.steps",
    )


def _error_message_note(template: str) -> Sql:
    suffix = "IF(isnull(field.type), '_no_schema', '')"
    return note(template + "_from_error_message{remark}", remark=suffix)


# Repair the field that the error message reports as containing an unexpected array.
REPAIR_REPORTED_ARRAY = Rule(
    applies=f"isnotnull({hints.ARRAY_FIELD})",
    visits=fields_named(f"array({hints.ARRAY_FIELD})"),
    edit=f"""CASE
        WHEN NOT cell.kind <=> 'array' THEN NULL
        WHEN field.repeated THEN {edit("kept", note("kept_array_{field}_for_repeated_field"))}
        WHEN coalesce(field.type, 'STRING') = 'STRING'
            THEN {_serialize_edit(_error_message_note("serialized_array_{field}"))}
        WHEN size(cell.items) = 1
            THEN {_flatten_edit(_error_message_note("flattened_single_item_array_{field}"))}
        WHEN field.required THEN {edit("kept")}
        ELSE {edit("nulled", _error_message_note("dropped_array_{field}"), to=NULL)} END""",
    reads=("items",),
)

# Repair the field that the error message reports as not being a record.
REPAIR_REPORTED_RECORD = Rule(
    applies=f"isnotnull({hints.RECORD_FIELD})",
    visits=fields_named(f"array({hints.RECORD_FIELD})"),
    edit=f"""CASE
        WHEN isnotnull(cell.record) THEN {_parse_edit(_error_message_note("parsed_{field}_to_record"))}
        WHEN field.type = 'RECORD' AND cell.kind = 'object'
            THEN {edit("kept", _error_message_note("kept_{field}_as_record"))}
        WHEN coalesce(field.type, 'STRING') = 'STRING' AND {is_container("value")}
            THEN {_serialize_edit(_error_message_note("serialized_{field}"))}
        WHEN NOT {is_in_word_set("field.type", ("RECORD", "STRING"))} AND NOT field.required
            THEN {edit("nulled", _error_message_note("dropped_{field}"), to=NULL)}
        ELSE {edit("kept")} END""",
    reads=("record",),
)

# Serialize, unwrap or drop an object or array that is incompatible with its field's type.
RESHAPE = Rule(
    visits=fields_where(f"NOT field.repeated AND {is_container(FIELD_VALUE)}"),
    edit=f"""CASE
        WHEN NOT {is_container("value")} THEN NULL
        WHEN field.type = 'STRING' THEN {_serialize_edit(note("serialized_{field}_to_string"))}
        WHEN cell.kind = 'object' AND {is_in_word_set("field.type", ("JSON", "RECORD"))}
            THEN {edit("kept")}
        WHEN size(cell.items) = 1 THEN {_flatten_edit(note("flattened_single_item_array_{field}"))}
        WHEN field.required THEN {edit("kept")}
        ELSE {edit("nulled", note("dropped_{cell.kind}_value_for_{field}"), to=NULL)} END""",
    reads=("items",),
)

# Parse a string-encoded record. The evidence is the JSON repair needed to parse it, if any.
PARSE_RECORD_STRINGS = Rule(
    visits=fields_where(f"{IS_SINGLE_RECORD} AND {is_string(FIELD_VALUE)}"),
    edit=f"""CASE
        WHEN field.type <> 'RECORD' OR cell.kind <> 'string' THEN NULL
        WHEN isnotnull(cell.record) THEN {_parse_edit(_PARSED_STRING_NOTE)}
        WHEN field.required THEN {edit("manual", review_note("record_string_mismatch_{field}"))}
        ELSE {edit("nulled", note("set_{field}_null_from_record_string_mismatch"), to=NULL)} END""",
    reads=("record",),
)


def drop_incomplete_records(catalog: Catalog) -> Rule:
    """Build a rule for records that are missing a required nested field.

    Optional records are set to null and required ones are flagged. The evidence lists the missing
    paths. String-encoded records are parsed first.
    """
    nodes = cells.flatten_nodes(f"coalesce({_PARSED_RECORD}, value)", catalog)
    is_missing_required = (
        f"node.level > 0 AND node.field.required AND {is_missing('node.value')}"
    )

    def build_edit(action: str, template: str, new_value: Sql) -> Sql:
        parse_note = f"IF(isnull(cell.record), NULL, {_PARSED_STRING_NOTE})"
        missing_note = note(
            template, paths=f"array_join(slice(gaps, 1, {MAX_REPORTED_PATHS}), '|')"
        )
        return edit(
            action,
            parse_note,
            _METHOD_NOTE,
            missing_note,
            to=new_value,
            evidence="gaps",
        )

    flag_edit = build_edit(
        "flagged", "missing_required_nested_in_{field}:{paths}", _PARSED_RECORD
    )
    null_edit = build_edit(
        "nulled", "set_{field}_null_missing_required_nested:{paths}", NULL
    )
    record_edit = let(
        "gaps",
        f"filter({nodes}, node -> {is_missing_required}).path",
        f"IF(size(gaps) > 0, IF(field.required, {flag_edit}, {null_edit}), NULL)",
    )
    record_fields = fields_where(
        f"{IS_SINGLE_RECORD} AND {json_values.is_object(FIELD_VALUE)}"
    )
    return Rule(
        visits=cells.suspect_fields(catalog, record_fields),
        edit=f"IF({IS_SINGLE_RECORD}, {record_edit}, NULL)",
        reads=("record",),
    )


def _converted_item() -> Sql:
    """Convert ``item`` to the repeated field's element type, or to null if conversion fails."""
    is_coercible = f"""kind = 'string' OR kind = 'boolean' AND field.type = 'BOOL'
        OR kind = 'number' AND {is_in_word_set("field.type", DECIMAL_TYPES)}"""
    coerced = field_types.coerce_text("field.type", json_values.to_text("item"))
    normalized_text = f"""coalesce(
        CASE WHEN kind = 'number' AND field.type = 'INT64'
                THEN string({field_types.parse_integer("item")})
            WHEN kind = 'number' AND field.type = 'FLOAT64'
                THEN IF(isnull({numeric.parse_finite_double("item")}), NULL, item)
            WHEN {is_coercible} THEN {coerced} END,
        IF(field.type = 'TIMESTAMP' AND kind <> 'boolean', failed_at, NULL))"""
    converted = f"""CASE
        WHEN kind = 'null' THEN item
        WHEN {is_in_word_set("field.type", CHECKED_TYPES)}
            THEN {field_types.to_typed_json("field.type", normalized_text)}
        WHEN {is_in_word_set("field.type", ("STRING", "JSON", "BYTES"))} AND kind <> 'string'
            THEN {json_values.serialized("item")}
        ELSE item END"""
    return let("kind", json_values.get_json_type("item"), converted)


def _list_edit() -> Sql:
    shape = """CASE WHEN isnull(cell.items) THEN 'wrapped'
        WHEN cell.kind = 'string' THEN 'parsed' ELSE 'list' END"""
    shape_note = f"""CASE WHEN isnull(cell.items) THEN {note("wrapped_scalar_{field}_to_array")}
        WHEN cell.kind = 'string' THEN {note("parsed_{field}_string_to_array")} END"""
    raw_items = "coalesce(cell.items, array(value))"
    invalid_note = review_note(
        "repeated_{field}_invalid_elements:{at}", at="array_join(invalid, ',')"
    )
    items_note = f"""CASE WHEN size(invalid) > 0 THEN {invalid_note}
        WHEN converted <> {raw_items} THEN {note("coerced_repeated_{field}_elements")} END"""
    normalize_edit = edit(
        "normalized",
        shape_note,
        items_note,
        to=json_values.to_json_array("converted"),
        evidence=f"array({shape}) || invalid",
    )
    invalid_positions = compact(
        "transform(converted, (item, place) -> IF(isnull(item), string(place), NULL))"
    )
    return let(
        "converted",
        f"transform({raw_items}, item -> {_converted_item()})",
        let(
            "invalid",
            f"slice({invalid_positions}, 1, {MAX_REPORTED_POSITIONS})",
            normalize_edit,
        ),
    )


# Normalize a repeated field's value to an array and convert each element. Invalid elements are
# dropped and trigger manual review. The evidence is the input shape, then the invalid positions.
NORMALIZE_LISTS = Rule(
    visits=fields_where(f"field.repeated AND {FIELD_VALUE} <> 'null'"),
    edit=_list_edit(),
    reads=("items",),
)
