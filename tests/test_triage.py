"""Tests for dead-letter routing, target resolution, auxiliary tables and retries."""

from collections import defaultdict

from lettermend.queries import triage
from tests.model import runs
from tests.model.letters import NOW
from tests.model.values import trim
from tests.support import assert_same_rows, collect_as_dicts


def format_table_not_found_reason(letter):
    return f"destination_table_not_found:{letter.names_tried[-1]}"


def test_route_dead_letters(spark, tables):
    expected = [
        (
            (
                letter.dlq_id,
                letter.route,
                runs.GUARD_DECISIONS.get(letter.route, "DISCARD"),
                letter.guard[1],
            )
            if letter.guard
            else (letter.dlq_id, "payload", None, None)
        )
        for letter in tables.due
    ]
    assert_same_rows(triage.route_dead_letters(spark, tables.folder), expected)


def test_resolve_targets(spark, tables):
    expected = []
    for letter in tables.letters:
        first_candidate = letter.names_tried[0]
        resolved_by = letter.target and (
            "table_name" if letter.target == first_candidate else "attempted_table"
        )
        reason = None if letter.target else format_table_not_found_reason(letter)
        expected.append(
            (letter.dlq_id, first_candidate, letter.target, resolved_by, reason)
        )
    assert_same_rows(triage.resolve_targets(spark, tables.folder), expected)


def test_extract_error_hints(spark, tables):
    expected = [
        (
            letter.dlq_id,
            letter.error_class,
            letter.operational,
            letter.decorated,
            letter.missing_fields,
            trim(letter.detail("partition_column")) or None,
            letter.detail("attempted_table"),
            letter.array_field,
            letter.record_field,
        )
        for letter in tables.letters
    ]
    assert_same_rows(triage.extract_error_hints(spark, tables.folder), expected)


def test_archive_manual_reviews(spark, tables):
    expected = tables.rows("manual_reviews")
    for letter in tables.due:
        if letter.guard and letter.route not in runs.GUARD_DECISIONS:
            is_poison = letter.route in ("poison", "max_retry", "loop")
            archive_message = runs.build_archive_message(
                letter, '{"_raw_original_message":"None"}' if is_poison else "null"
            )
            error = (letter.error_type, letter.error_message, letter.guard[1])
            expected.append(
                (
                    letter.original_message,
                    archive_message,
                    *error,
                    letter.table_name,
                    NOW,
                )
            )
    assert_same_rows(triage.archive_manual_reviews(spark, tables.folder), expected)


def test_archive_plain_discards(spark, tables):
    expected = []
    for letter in tables.due:
        if letter.route in ("unparsed", "no_target"):
            cause = letter.parse_error or format_table_not_found_reason(letter)
            reason = f"auto_manual_from_discard:{cause[:500]}"
            archive_message = runs.build_archive_message(letter, "{}")
            expected.append(
                (letter.dlq_id, cause, reason, archive_message, letter.table_name, NOW)
            )
    assert_same_rows(triage.archive_plain_discards(spark, tables.folder), expected)


def test_upsert_pending_changes(spark, tables):
    actual = triage.upsert_pending_changes(spark, tables.folder)
    columns = actual.drop("pending_id").columns
    expected = runs.upsert_pending(
        tables, [letter for letter in tables.due if letter.route == "cdc"]
    )
    assert_same_rows(
        actual.select(*columns), [[row.get(col) for col in columns] for row in expected]
    )

    actual_ids = {
        row["pending_key"]: row["pending_id"] for row in collect_as_dicts(actual)
    }
    existing_ids = {
        row["pending_key"]: row["pending_id"] for row in tables.rows("pending_changes")
    }
    new_ids = [actual_ids[key] for key in actual_ids.keys() - existing_ids.keys()]
    assert existing_ids.items() <= actual_ids.items()
    assert len(set(new_ids) - {None, *existing_ids.values()}) == len(new_ids)


def test_retry_until_settled(spark, tables):
    attempts = defaultdict(dict)
    for row in tables.rows("write_attempts"):
        if row["write_kind"] == "merge":
            attempts[row["dlq_id"]][row["attempted_at"], row["attempt_id"]] = row

    def simulate_retries(letter):
        sorted_attempts = [row for _, row in sorted(attempts[letter.dlq_id].items())]
        for num_attempts, attempt in enumerate([*sorted_attempts, None]):
            retries = letter.retries + num_attempts
            if retries >= 5 or retries >= 3 and letter.operational:
                return (
                    "max_retry" if retries >= 5 else "loop_detected",
                    num_attempts,
                    retries,
                )
            if attempt is None:
                return "open", num_attempts, retries
            error_text = attempt["error_text"]
            if attempt["succeeded"] or tables.hits("bad_payload", error_text):
                return (
                    "replayed" if attempt["succeeded"] else "needs_repair",
                    num_attempts + 1,
                    retries,
                )
            if retries >= 4 and (
                tables.hits("outage", error_text)
                or tables.hits("merge_outage", error_text)
            ):
                return "requeue_limit", num_attempts + 1, retries

    expected = [
        (letter.dlq_id, *simulate_retries(letter))
        for letter in tables.due
        if letter.dlq_id in attempts
    ]
    assert_same_rows(triage.retry_until_settled(spark, tables.folder), expected)
