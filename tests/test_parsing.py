"""Tests for parsing and recovering raw messages."""

import hashlib

from lettermend.queries import parsing, repairs
from tests.awkward import letter as due_letter
from tests.model import recovery
from tests.model.values import canonical, trim
from tests.support import assert_same_rows


def outcome(candidates):
    label, payload = recovery.parse_first_object(candidates)
    return label, label and canonical(payload)


def unparsed(tables):
    return [letter for letter in tables.letters if letter.payload is None]


def test_parse_messages(spark, tables):
    expected = []
    for letter in tables.letters:
        payload_json = None if letter.payload is None else canonical(letter.payload)
        digest = payload_json and hashlib.sha1(payload_json.encode()).hexdigest()
        expected.append(
            (
                letter.dlq_id,
                letter.parse_error,
                payload_json,
                digest,
                letter.key or letter.dlq_id,
            )
        )
    assert_same_rows(parsing.parse_messages(spark, tables.folder), expected)


def test_depth_and_size_repairs_apply_to_oversized_letters(spark, make_tables):
    nested = "[" * 1199 + "]" * 1199
    letters = [
        due_letter(
            f'{{"note": {nested}}}', dlq_id="deep", error_type="NESTING_DEPTH_EXCEEDED"
        ),
        due_letter({"_" * 50_001: 1}, dlq_id="named"),
        due_letter(
            {"note": "x" * 21_000_000},
            dlq_id="long",
            error_type="ROW_SIZE_LIMIT_EXCEEDED",
        ),
    ]
    folder = make_tables(dead_letters=letters).folder
    depths_df = repairs.guard_payload_depth(spark, folder).select("dlq_id", "depth")
    assert_same_rows(depths_df, [("deep", 1200), ("named", 1), ("long", 1)])
    assert_same_rows(
        repairs.limit_nesting_depth(spark, folder),
        [("deep", "note", 1199, "serialized", nested)],
    )
    assert_same_rows(
        repairs.slim_oversized_rows(spark, folder),
        [("long", ["note"], [], [], canonical({"note": "x" * 16_000}))],
    )


def test_salvage_non_objects(spark, tables):
    expected = []
    for letter in unparsed(tables):
        sanitized = (
            "sanitized_json_control_chars",
            recovery.strip_control_chars(letter.original_message),
        )
        candidates = [
            sanitized,
            *recovery.generate_wrapping_candidates(letter.original_message),
        ]
        expected.append((letter.dlq_id, *outcome(candidates)))
    assert_same_rows(parsing.salvage_non_objects(spark, tables.folder), expected)


def test_repair_json_text(spark, tables):
    expected = [
        (
            letter.dlq_id,
            *outcome(recovery.generate_syntax_candidates(letter.original_message)),
        )
        for letter in unparsed(tables)
        if trim(letter.original_message).startswith("{")
    ]
    assert_same_rows(parsing.repair_json_text(spark, tables.folder), expected)


def test_recover_transport_payloads(spark, tables):
    expected = [
        (
            letter.dlq_id,
            *reversed(
                outcome(recovery.generate_transport_candidates(letter.original_message))
            ),
        )
        for letter in unparsed(tables)
        if letter.error_class == "transport"
    ]
    assert_same_rows(parsing.recover_transport_payloads(spark, tables.folder), expected)
