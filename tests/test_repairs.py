"""Tests for each repair rule in isolation and for the full rule chain."""

import json

import pytest

from lettermend.queries import repairs
from tests.model import repair, runs
from tests.model import values as v
from tests.model.letters import PAYMENTS, get_merge_key
from tests.model.values import as_text, canonical
from tests.support import assert_same_rows, collect_as_dicts


def proposals(tables, rule, get_field_names=lambda letter: None):
    for letter in tables.addressed:
        for field, edit in repair.edits(rule, letter, names=get_field_names(letter)):
            yield letter, field, edit


@pytest.mark.parametrize(
    ("query", "types", "columns"),
    [
        (
            repairs.coerce_integers,
            ["INT64"],
            lambda coerced, raw: [coerced and int(coerced.text)],
        ),
        (
            repairs.coerce_floats,
            ["FLOAT64"],
            lambda coerced, raw: [coerced and float(coerced.text)],
        ),
        (
            repairs.coerce_decimals,
            ["NUMERIC", "BIGNUMERIC"],
            lambda coerced, raw: [coerced],
        ),
        (repairs.coerce_booleans, ["BOOL"], lambda coerced, raw: [coerced]),
        (
            repairs.coerce_dates_and_times,
            v.TEMPORAL_TYPES,
            lambda coerced, raw: [coerced, v.is_ambiguous_timestamp(raw)],
        ),
    ],
)
def test_string_coercion(spark, tables, query, types, columns):
    expected = [
        (
            letter.dlq_id,
            field.name,
            as_text(raw),
            *columns(v.coerced(field.type, raw), raw),
        )
        for letter in tables.addressed
        for field, raw in letter.cells()
        if field.scalar and field.type in types and isinstance(raw, str)
    ]
    assert_same_rows(query(spark, tables.folder), expected)


@pytest.mark.parametrize(
    ("query", "judge", "columns"),
    [
        (repairs.repair_partition_columns, repair.partition, lambda edit: [edit.value]),
        (
            repairs.normalize_timestamps,
            repair.timestamp,
            lambda edit: [as_text(edit.value)],
        ),
        (
            repairs.parse_record_strings,
            repair.record_string,
            lambda edit: [edit.detail, edit.detail and canonical(edit.value)],
        ),
        (
            repairs.null_incomplete_records,
            repair.incomplete,
            lambda edit: [len(edit.detail), "|".join(edit.detail[:5])],
        ),
        (
            repairs.reshape_scalar_fields,
            lambda letter, field, value: field.scalar
            and repair.reshape(letter, field, value),
            lambda edit: [canonical(edit.value)],
        ),
    ],
)
def test_field_level_rules(spark, tables, query, judge, columns):
    expected = [
        (letter.dlq_id, field.name, edit.action, *columns(edit))
        for letter, field, edit in proposals(tables, judge)
    ]
    assert_same_rows(query(spark, tables.folder), expected)


@pytest.mark.parametrize(
    ("query", "judge", "names"),
    [
        (
            repairs.repair_named_array_field,
            repair.named_array,
            lambda letter: [letter.array_field],
        ),
        (
            repairs.repair_named_record_field,
            repair.named_record,
            lambda letter: [letter.record_field],
        ),
    ],
)
def test_named_field_rules(spark, tables, query, judge, names):
    expected = [
        (letter.dlq_id, field.name, edit.action, canonical(edit.value))
        for letter, field, edit in proposals(tables, judge, names)
    ]
    assert_same_rows(query(spark, tables.folder), expected)


def test_normalize_repeated_fields(spark, tables):
    expected = [
        (
            letter.dlq_id,
            field.name,
            edit.action,
            canonical(edit.value),
            edit.detail,
            bool(edit.detail),
        )
        for letter, field, edit in proposals(tables, repair.as_list)
        if field.type in ("STRING", "INT64", "BOOL", "TIMESTAMP", "RECORD")
    ]
    assert_same_rows(repairs.normalize_repeated_fields(spark, tables.folder), expected)


def test_repair_type_conversion(spark, tables):
    expected = [
        (letter.dlq_id, field.name, edit.action, *edit.notes(field))
        for letter, field, edit in proposals(tables, repair.conversion)
        if repair.is_conversion_failure(letter, letter.payload)
    ]
    assert_same_rows(repairs.repair_type_conversion(spark, tables.folder), expected)


def test_repair_reported_bad_value(spark, tables):
    expected = [
        (letter.dlq_id, field.name, letter.bad_value, edit.action)
        for letter, field, edit in proposals(tables, repair.bad_value)
    ]
    assert_same_rows(repairs.repair_reported_bad_value(spark, tables.folder), expected)


def test_limit_nesting_depth(spark, tables):
    expected = []
    for letter, field, edit in proposals(tables, repair.nesting):
        serialized = edit.value if edit.action == "serialized" else None
        expected.append(
            (
                letter.dlq_id,
                field.name,
                v.depth(letter.payload[field.name]),
                edit.action,
                serialized,
            )
        )
    assert_same_rows(repairs.limit_nesting_depth(spark, tables.folder), expected)


def test_fill_missing_fields(spark, tables):
    def get_first_default(*args):
        return (
            repair.reported(*args) or repair.required(*args) or repair.backfill(*args)
        )

    expected = [
        (letter.dlq_id, field.name, edit.action, canonical(edit.value))
        for letter, field, edit in proposals(tables, get_first_default)
        if field.name != "event_id"
    ]
    assert_same_rows(repairs.fill_missing_fields(spark, tables.folder), expected)


def test_slim_oversized_rows(spark, tables):
    expected = []
    for letter in filter(repair.oversized, tables.addressed):
        edits = {field.name: edit for field, edit in repair.edits(repair.slim, letter)}
        fields_per_action = (
            sorted(name for name in edits if edits[name].action == action)
            for action in ("truncated", "dropped", "manual")
        )
        reduced_payload = letter.payload | {
            name: edit.value for name, edit in edits.items()
        }
        expected.append((letter.dlq_id, *fields_per_action, canonical(reduced_payload)))
    assert_same_rows(repairs.slim_oversized_rows(spark, tables.folder), expected)


def test_sanitize_payload_text(spark, tables):
    expected = []
    for letter in tables.parsed:
        sanitized = v.cleaned(letter.payload)
        note = repair.get_cleaning_note(letter, letter.payload)
        expected.append(
            (letter.dlq_id, canonical(sanitized), sanitized != letter.payload, note)
        )
    assert_same_rows(repairs.sanitize_payload_text(spark, tables.folder), expected)


def test_guard_payload_depth(spark, tables):
    expected = [
        (
            letter.dlq_id,
            v.depth(letter.payload),
            repair.get_depth_note(letter, letter.payload),
        )
        for letter in tables.parsed
    ]
    assert_same_rows(repairs.guard_payload_depth(spark, tables.folder), expected)


def test_flag_unknown_fields(spark, tables):
    expected = [
        (
            letter.dlq_id,
            letter.target,
            len(names),
            repair.get_unknown_fields_note(letter, letter.payload),
        )
        for letter in tables.addressed
        if (names := repair.unknown_names(letter, letter.payload))
    ]
    assert_same_rows(repairs.flag_unknown_fields(spark, tables.folder), expected)


def test_repair_event_ids(spark, tables):
    edits = {
        letter.dlq_id: repair.event_id(letter, letter.payload)
        for letter in tables.parsed
    }
    expected = [(dlq_id, edit.value, edit.action) for dlq_id, edit in edits.items()]
    assert_same_rows(repairs.repair_event_ids(spark, tables.folder), expected)


def test_repair_event_time(spark, tables):
    expected = [
        (letter.dlq_id, edit.action, as_text(edit.value))
        for letter in tables.parsed
        for _, edit in repair.edits(repair.event_time, letter, names=["event_time"])
    ]
    assert_same_rows(repairs.repair_event_time(spark, tables.folder), expected)


def test_fill_merge_keys(spark, tables):
    expected = []
    for letter in tables.addressed:
        merge_key = "payment_id" if letter.target == PAYMENTS else "event_id"
        populated = {
            name: value
            for name, value in letter.payload.items()
            if not v.missing(value)
        }
        id_fields = [name for name in populated if name.endswith("_id")]
        sources = {
            "error_details": (
                letter.details,
                ["merge_key_value", "key_value", "primary_key_value", "id"],
            ),
            "alias": (
                populated,
                [merge_key.upper(), "id", "event_id", "record_id", "key"],
            ),
            "only_id_field": (populated, id_fields if len(id_fields) == 1 else []),
        }
        candidates = [
            (as_text(values[name]), source, name)
            for source, (values, names) in sources.items()
            for name in names
            if not v.missing(values.get(name))
        ]
        if merge_key not in populated:
            expected.append(
                (
                    letter.dlq_id,
                    merge_key,
                    *(candidates[0] if candidates else [None] * 3),
                )
            )
    assert_same_rows(repairs.fill_merge_keys(spark, tables.folder), expected)


def test_fan_out_list_fields(spark, tables):
    expected = [
        (letter.dlq_id, child_index, get_merge_key(child), canonical(child))
        for letter in tables.addressed
        for child_index, child in enumerate(runs.children(letter, letter.payload))
    ]
    assert_same_rows(repairs.fan_out_list_fields(spark, tables.folder), expected)


def test_repair_payloads_matches_rules_applied_sequentially(spark, tables):
    def normalize_json(text):
        """Re-serialize JSON, since Java and Python format the same coerced double differently."""
        return json.dumps(json.loads(text))

    expected = []
    for letter in tables.addressed:
        payload, notes = repair.repaired(letter, letter.payload)
        needs_review = any(note.startswith(repair.REVIEW_PREFIX) for note in notes)
        expected.append(
            (
                letter.dlq_id,
                letter.target,
                normalize_json(canonical(payload)),
                notes,
                needs_review,
            )
        )
    actual = collect_as_dicts(repairs.repair_payloads(spark, tables.folder))
    assert_same_rows(
        [row | {"payload_json": normalize_json(row["payload_json"])} for row in actual],
        expected,
    )
