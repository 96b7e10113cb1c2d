"""Tests for the validation and merge queries."""

import re
from collections import Counter, defaultdict

from lettermend.queries import merges
from tests.model import repair, runs
from tests.model import values as v
from tests.model.letters import ORDERS, PAYMENTS, READINGS
from tests.support import assert_same_rows

PAYLOAD_COLUMNS = ("device_id", "reading", "healthy", "measured_at", "unit")


def get_due_letters(tables, table_id):
    return [
        letter
        for letter in tables.addressed
        if letter.due and letter.target == table_id
    ]


def get_expected_shape(field, value):
    """Return the expected type if the value has a top-level type mismatch, otherwise None."""
    if field.repeated:
        return None if isinstance(value, list) else "list"
    if field.type == "RECORD":
        return None if isinstance(value, dict | None) else "record"
    return (
        field.declared
        if value is not None and v.stored(field.type, value) is None
        else None
    )


def test_validate_payloads(spark, tables):
    expected = []
    for letter in tables.addressed:
        values = {field.name: value for field, value in letter.cells()}
        required = {
            "event_id",
            *(name for name, field in letter.fields.items() if field.required),
        }
        errors = [
            f"missing_required_field:{name}"
            for name in required
            if v.missing(values.get(name))
        ]
        errors += [
            f"type_mismatch:{field.name}:expected_{shape}"
            for field, value in letter.cells()
            if (shape := get_expected_shape(field, value))
        ]
        key = values.get("event_id")
        violations = {
            "merge_key_null": v.missing(key),
            "regex_not_string": not isinstance(key, str | None),
            "regex_mismatch": isinstance(key, str)
            and not re.fullmatch(r"(?a)[\w.:-]+", key),
        }
        errors = sorted(
            errors + [f"{rule}:event_id" for rule in violations if violations[rule]]
        )
        expected.append(
            (letter.dlq_id, not errors, errors, ";".join(errors[:5]) or None)
        )
    assert_same_rows(merges.validate_payloads(spark, tables.folder), expected)


def test_validate_nested_records(spark, tables):
    def format_error(path, is_item):
        if is_item and "." not in path:
            return f"type_mismatch:{path}:expected_record"
        return f"missing_required_nested_field:{path}"

    expected = [
        (letter.dlq_id, format_error(*violation))
        for letter in tables.addressed
        for field, value in letter.cells()
        for violation in repair.gaps(field, value, field.name)
    ]
    assert_same_rows(merges.validate_nested_records(spark, tables.folder), expected)


def test_validate_fanout_children(spark, tables):
    expected = []
    for letter in tables.addressed:
        if letter.target == ORDERS and runs.get_fanout_arrays(letter, letter.payload):
            valid = [
                letter.can_store(child)
                for child in runs.children(letter, letter.payload)
            ]
            expected.append(
                (
                    letter.dlq_id,
                    len(valid),
                    valid.count(False),
                    all(valid),
                    len(valid) * all(valid),
                )
            )
    assert_same_rows(merges.validate_fanout_children(spark, tables.folder), expected)


def test_field_quality_profile(spark, tables):
    counts = defaultdict(Counter)
    for letter in tables.addressed:
        for name, field in letter.fields.items():
            value = letter.payload.get(name, v.ABSENT)
            conditions = [
                value is v.ABSENT,
                value is None,
                value == "",
                bool(get_expected_shape(field, value)),
                True,
            ]
            counts[letter.target, name][conditions.index(True)] += 1
    expected = [
        (
            table_id,
            name,
            counts[table_id, name].total(),
            *(counts[table_id, name][i] for i in range(5)),
        )
        for table_id, fields in tables.catalog.items()
        for name in fields
    ]
    assert_same_rows(merges.field_quality_profile(spark, tables.folder), expected)


def test_latest_payload_per_key(spark, tables):
    groups = defaultdict(list)
    for letter in tables.due:
        if letter.target and letter.key:
            groups[letter.target, letter.key].append(letter)
    expected = []
    for key, (*superseded, latest) in groups.items():
        payload_json = v.canonical(
            {field.name: value for field, value in latest.cells()}
        )
        expected.append(
            (
                *key,
                latest.dlq_id,
                latest.failed_timestamp,
                payload_json,
                len(superseded),
            )
        )
    assert_same_rows(merges.latest_payload_per_key(spark, tables.folder), expected)


def test_merge_impact_by_target(spark, tables):
    expected = []
    for table_id in tables.catalog:
        letters = get_due_letters(tables, table_id)
        keys = [letter.key for letter in letters if letter.storable]
        target_key_counts = Counter(
            row["event_id"] for row in tables.stored_rows(table_id)
        )
        match_counts = [target_key_counts[key] for key in set(keys)]
        inserted = match_counts.count(0)
        expected.append(
            (
                table_id,
                len(letters),
                len(keys),
                inserted,
                len(match_counts) - inserted,
                sum(match_counts),
            )
        )
    assert_same_rows(merges.merge_impact_by_target(spark, tables.folder), expected)


def test_merge_set_based(spark, tables):
    payloads = [
        letter.payload for letter in get_due_letters(tables, ORDERS) if letter.storable
    ]
    expected = runs.merged(tables, ORDERS, whole_rows=payloads)
    assert_same_rows(merges.merge_set_based(spark, tables.folder), expected)


def test_merge_preserve_absent(spark, tables):
    payloads = [
        letter.payload for letter in get_due_letters(tables, ORDERS) if letter.storable
    ]
    expected = runs.merged(tables, ORDERS, patches=payloads)
    assert_same_rows(merges.merge_preserve_absent(spark, tables.folder), expected)


def test_merge_outage_letters(spark, tables):
    outage_letters = [
        x
        for x in get_due_letters(tables, READINGS)
        if x.route == "direct" and x.storable
    ]
    expected = runs.merged(
        tables, READINGS, patches=[letter.payload for letter in outage_letters]
    )
    assert_same_rows(merges.merge_outage_letters(spark, tables.folder), expected)


def test_merge_with_quarantine(spark, tables):
    letters = get_due_letters(tables, PAYMENTS)
    latest_by_key = {letter.key: letter for letter in letters if letter.storable}
    expected = []
    for letter in letters:
        merge_status = (
            "merged" if latest_by_key.get(letter.key) is letter else "superseded"
        )
        outcome = merge_status if letter.storable else "quarantined"
        expected.append(
            (letter.dlq_id, letter.key, outcome, letter.bad_fields(letter.payload))
        )
    assert_same_rows(merges.merge_with_quarantine(spark, tables.folder), expected)


def test_replay_type_errors(spark, tables):
    valid_payloads = []
    for letter in get_due_letters(tables, READINGS):
        payload = letter.payload | {
            field.name: v.coerced(field.type, value)
            for field, value in letter.cells()
            if field.name in ("device_id", "reading", "healthy")
            and isinstance(value, str)
        }
        is_eligible = letter.retries < 5 and letter.code in repair.CONVERSION_ERRORS
        if (
            is_eligible
            and not repair.unknown_names(letter, payload)
            and letter.can_store(payload)
        ):
            valid_payloads.append(payload)
    expected = runs.merged(
        tables, READINGS, whole_rows=valid_payloads, columns=PAYLOAD_COLUMNS
    )
    assert_same_rows(merges.replay_type_errors(spark, tables.folder), expected)
