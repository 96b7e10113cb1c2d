"""Rules that give every payload an event ID and a merge key, so that replays are idempotent."""

from lettermend.functions import json_values
from lettermend.functions.json_values import wrap_in_quotes, is_missing
from lettermend.functions.sql import Sql, typed_literal, first, let, lit
from lettermend.functions.text import is_full_match, replaced
from lettermend.operators.payloads import EVENT_ID
from lettermend.operators.repair.rule import Rule, edit, field_named, note

# Characters allowed in an event ID.
_ID_CHARACTERS = "A-Za-z0-9_.:-"
ID_PATTERN = f"[{_ID_CHARACTERS}]+"

# Fallback fields for a missing merge key, in lookup order: error details first, then the payload.
_KEY_DETAIL_NAMES = typed_literal(
    ("merge_key_value", "key_value", "primary_key_value", "id"), "array<string>"
)
_KEY_ALIASES = """array(
    lower(merge_key), upper(merge_key), replace(merge_key, '-', '_'),
    IF(endswith(merge_key, '_id'), 'id', NULL), 'event_id', 'record_id', 'key')"""


def sanitize_id(text: Sql) -> Sql:
    """Strip disallowed characters from an event ID."""
    return replaced(text, f"[^{_ID_CHARACTERS}]")


def _event_id_edit() -> Sql:
    blank_id_payload = json_values.with_member("payload", "field.name", lit('""'))
    payload_json = json_values.to_json_object(
        f"IF(cell.kind = 'string', {blank_id_payload}, payload)"
    )
    digest = f"sha1(concat({payload_json}, '|', coalesce(failed_at, '')))"
    derived_id = wrap_in_quotes(f"concat('replay_event_', left({digest}, 12))")
    sanitized_note = (
        "IF(usable <> cell.text, 'sanitized_event_id_removed_disallowed_chars', NULL)"
    )
    add_edit = edit(
        "added", note("added_missing_{field}_with_replay_event_id"), to="derived"
    )
    filled_note = note("filled_{field}_with_replay_event_id")
    replace_edit = edit("replaced", sanitized_note, filled_note, to="derived")
    derived_id_edit = f"IF(isnull(value), {add_edit}, {replace_edit})"
    return let(
        "usable",
        f"IF(cell.kind = 'string', {sanitize_id('cell.text')}, NULL)",
        f"""CASE WHEN coalesce(usable, '') = '' THEN {let("derived", derived_id, derived_id_edit)}
            WHEN usable = cell.text THEN {edit("kept")}
            ELSE {edit("cleaned", sanitized_note, to=wrap_in_quotes("usable"))} END""",
    )


# Sanitize an invalid event ID. If nothing remains, derive one from the payload and failure time.
REPAIR_EVENT_ID = Rule(
    applies="NOT "
    + is_full_match(f"coalesce(payload[{lit(EVENT_ID)}], '')", f'"{ID_PATTERN}"'),
    visits=f"array({field_named(lit(EVENT_ID))})",
    edit=_event_id_edit(),
)


def _merge_key_edit() -> Sql:
    def fill_from_source(
        action: str, note_suffix: str, source_map: Sql, candidate_keys: Sql
    ) -> Sql:
        filled_note = note("filled_{field}_from_" + note_suffix)
        fill_edit = edit(
            action, filled_note, to=f"{source_map}[donor]", evidence="array(donor)"
        )
        source_key = first(
            candidate_keys, "name", f"NOT {is_missing(f'{source_map}[name]')}"
        )
        return let("donor", source_key, f"IF(isnull(donor), NULL, {fill_edit})")

    id_fields = f"""map_keys(map_filter(
        payload, (name, held) -> endswith(name, '_id') AND NOT {is_missing("held")}))"""
    single_id_field = let(
        "id_names", id_fields, "IF(size(id_names) = 1, id_names, NULL)"
    )
    details_edit = fill_from_source(
        "error_details", "error_details", "details", _KEY_DETAIL_NAMES
    )
    return f"""coalesce(
        {let("details", json_values.parse_object("error_details"), details_edit)},
        {fill_from_source("alias", "alias_{donor}", "payload", _KEY_ALIASES)},
        {fill_from_source("only_id_field", "unique_id_like_field_{donor}", "payload", single_id_field)},
        {edit("unfilled")})"""


# Fill a missing merge key from the error details, an alias, or the payload's only ID-like field.
# The action records which source was used, and the evidence records the source field name.
FILL_MERGE_KEY = Rule(
    visits=f"IF({is_missing('payload[merge_key]')}, array({field_named('merge_key')}), array())",
    edit=_merge_key_edit(),
)
