"""End-to-end replay tests against a reference model that processes dead letters sequentially."""

import json
import re
from collections import Counter, defaultdict
from decimal import MAX_EMAX, Context, Decimal

import pytest
from pyspark.sql import functions as F

from lettermend.plans.replay import replay
from lettermend.queries import runs as queries
from lettermend.queries.deployment import open_for_writing
from tests.model import repair, runs
from tests.model import values as v
from tests.model.letters import NOW, Letter
from tests.support import assert_same_rows, collect_as_dicts

MERGED_DECISIONS = ("REPLAY", "FIX_AND_REPLAY")


@pytest.fixture(scope="module")
def outcomes(tables):
    return [runs.decide(letter) for letter in tables.due]


@pytest.fixture(scope="module")
def finished(spark, tables):
    """Return the warehouse after a full replay run."""
    return replay(open_for_writing(spark, tables.folder)).warehouse


def normalize_json_numbers(text):
    """Normalize a JSON string so that comparisons ignore number formatting."""

    def normalize_number(literal):
        return (
            "number",
            str(Decimal(literal).normalize(Context(prec=999, Emax=MAX_EMAX))),
        )

    return json.dumps(
        json.loads(text, parse_int=normalize_number, parse_float=normalize_number)
    )


def get_merged_rows(outcomes, table_id, *decisions):
    matching_outcomes = (
        outcome
        for outcome in outcomes
        if outcome.letter.target == table_id and outcome.decision in decisions
    )
    return [row for outcome in matching_outcomes for row in outcome.rows]


def build_set_based_target(tables, outcomes, table_id):
    direct, repaired = (
        get_merged_rows(outcomes, table_id, decision) for decision in MERGED_DECISIONS
    )
    payload_columns = {name for payload in repaired for name in payload}
    return runs.merged(
        tables, table_id, patches=direct, whole_rows=repaired, columns=payload_columns
    )


def test_replay_batch(spark, tables, outcomes):
    actual = queries.replay_batch(spark, tables.folder)
    expected = [
        (
            outcome.letter.dlq_id,
            outcome.letter.route,
            (
                outcome.letter.target
                if outcome.letter.route in ("direct", "repair")
                else None
            ),
            outcome.decision,
            outcome.decision != "RETRY_PENDING",
            outcome.retry_count,
            outcome.decision in MERGED_DECISIONS,
        )
        for outcome in outcomes
    ]
    assert_same_rows(
        actual.selectExpr(*actual.columns[:6], "isnull(discard_reason)"), expected
    )
    applied_fixes = dict(actual.select("dlq_id", "fix_applied").collect())
    assert all(
        applied_fixes[outcome.letter.dlq_id] == ",".join(outcome.notes)
        for outcome in outcomes
        if outcome.notes
    )
    discard_reasons = dict(actual.select("dlq_id", "discard_reason").collect())
    for outcome in outcomes:
        reason = discard_reasons[outcome.letter.dlq_id]
        if outcome.letter.guard:
            assert reason == outcome.letter.guard[1]
        elif outcome.letter.route == "unparsed":
            assert reason == outcome.letter.parse_error
        elif outcome.review_notes:
            assert reason == ";".join(outcome.review_notes[:5])
        elif outcome.notes and outcome.decision == "DISCARD":
            null_array_fields = {
                f.name
                for f, x in outcome.letter.cells(outcome.payload)
                if f.repeated and x is None
            }
            reported_fields = {
                re.split(r"[:.\[]", error)[1] for error in reason.split(";")
            }
            assert reported_fields <= {
                *outcome.letter.bad_fields(outcome.payload),
                *null_array_fields,
            }


def test_discards_payloads_with_unknown_fields_and_replays_valid_flat_payloads(
    tables, finished
):
    decisions = dict(finished.letters().select("dlq_id", "decision").collect())
    for letter in (
        due_letter for due_letter in tables.due if due_letter.route == "repair"
    ):
        values = letter.payload.values()
        all_small_scalars = all(
            v.kind(x) in ("string", "number", "boolean") and len(v.as_text(x)) < 16000
            for x in values
        )
        if repair.unknown_names(letter, letter.payload):
            assert decisions[letter.dlq_id] == "DISCARD"
        elif letter.storable and all_small_scalars and not letter.details:
            cells = letter.cells(repair.repaired(letter, letter.payload)[0])
            has_missing_value = any(
                f.required and x == "" or f.repeated and x is None for f, x in cells
            )
            assert decisions[letter.dlq_id] == (
                "DISCARD" if has_missing_value else "FIX_AND_REPLAY"
            )


def test_merges_direct_letters_before_repaired_letters(tables, outcomes, finished):
    for table_id in tables.catalog:
        assert_same_rows(
            finished.target(table_id).read(),
            build_set_based_target(tables, outcomes, table_id),
        )


def test_every_discard_is_archived_once(tables, outcomes, finished):
    archive_df = finished.archive.read()
    assert_same_rows(
        archive_df.filter("isnull(dlq_id)").drop("dlq_id"),
        tables.rows("manual_reviews"),
    )
    expected = [
        (
            outcome.letter.dlq_id,
            (
                outcome.letter.target
                if outcome.review_notes
                else outcome.letter.table_name
            ),
            bool(outcome.letter.guard or outcome.review_notes)
            or (outcome.letter.route == "transport" and outcome.payload is None),
        )
        for outcome in outcomes
        if outcome.decision == "DISCARD"
    ]
    added_df = archive_df.filter("isnotnull(dlq_id) AND isnotnull(fixed_message)")
    assert_same_rows(
        added_df.selectExpr("dlq_id", "target_table", "reason NOT LIKE 'auto%'"),
        expected,
    )


def test_completed_repairs_are_logged(outcomes, finished):
    expected = [
        (outcome.letter.original_message, ",".join(outcome.notes), "PENDING_REPLAY")
        for outcome in outcomes
        if outcome.notes and not outcome.review_notes
    ]
    added_df = finished.fix_log.read().filter("isnotnull(decision)")
    assert_same_rows(
        added_df.select("raw_original_message", "fixes_applied", "decision"), expected
    )


def test_routes_cdc_events_to_pending_and_requeued_letters_to_outbox(tables, finished):
    pending = runs.upsert_pending(
        tables, [letter for letter in tables.due if letter.route == "cdc"]
    )
    assert_same_rows(finished.pending.read(), pending)
    requeued = [[letter.dlq_id] for letter in tables.due if letter.route == "requeue"]
    assert_same_rows(finished.outbox.read().select("dlq_id"), requeued)


def test_letters_not_due_are_unchanged(tables, finished):
    due_ids = {letter.dlq_id for letter in tables.due}
    queue_rows = collect_as_dicts(finished.queue.read())
    assert len(queue_rows) == len(tables.letters)
    expected = [letter.row for letter in tables.letters if not letter.due]
    assert_same_rows(
        [row for row in queue_rows if row["dlq_id"] not in due_ids], expected
    )


def test_replay_final_targets(spark, tables, outcomes, finished):
    actual = queries.replay_final_targets(spark, tables.folder)
    for table_id, target in finished.catalog.targets.items():
        target_df = actual.filter(F.col("target_table") == table_id)
        assert_same_rows(
            target_df.select("event_id", F.from_json("row_json", target.layout)),
            [
                (row["event_id"], row)
                for row in build_set_based_target(tables, outcomes, table_id)
            ],
        )


def test_repair_refused_merges(spark, tables, outcomes):
    expected = [
        (
            outcome.letter.dlq_id,
            *runs.refusal(outcome.letter, outcome.letter.payload),
            normalize_json_numbers(v.canonical(outcome.payload)),
            outcome.decision,
        )
        for outcome in outcomes
        if outcome.letter.route == "direct"
        and outcome.letter.key
        and not outcome.letter.storable
    ]
    actual = collect_as_dicts(queries.repair_refused_merges(spark, tables.folder))
    assert len({row["refusal"].split()[0] for row in actual}) == 5
    assert_same_rows(
        [
            row | {"payload_json": normalize_json_numbers(row["payload_json"])}
            for row in actual
        ],
        expected,
    )


def test_per_message_merge_updates_only_fields_in_payload(spark, tables, outcomes):
    warehouse = replay(
        open_for_writing(spark, tables.folder, merge_mode="per_message")
    ).warehouse
    for table_id in tables.catalog:
        expected = runs.merged(
            tables,
            table_id,
            patches=get_merged_rows(outcomes, table_id, *MERGED_DECISIONS),
        )
        assert_same_rows(warehouse.target(table_id).read(), expected)


def test_replay_per_message(spark, tables, outcomes):
    counts_by_table = defaultdict(Counter)
    for outcome in outcomes:
        counts_by_table[outcome.letter.table_name or ""][outcome.decision] += 1
    expected = [
        (
            table_name,
            counts.total(),
            counts["CDC_PENDING_ROUTED"],
            counts["RETRY_PENDING"],
            counts["REPLAY"] + counts["REQUEUED_TO_INPUT_TOPIC"],
            counts["FIX_AND_REPLAY"],
            counts["DISCARD"],
            counts["DISCARD"],
        )
        for table_name, counts in counts_by_table.items()
    ]
    assert_same_rows(queries.replay_per_message(spark, tables.folder), expected)


def test_replay_run_counters(spark, tables, outcomes):
    counters = queries.replay_run_counters(spark, tables.folder).first()
    direct_outcomes = [
        outcome for outcome in outcomes if outcome.letter.route == "direct"
    ]
    decision_counts = Counter(outcome.decision for outcome in outcomes)
    assert counters.asDict() == {
        "fetched": len(outcomes),
        "fixed_only": 0,
        "replayed": decision_counts["REPLAY"]
        + decision_counts["REQUEUED_TO_INPUT_TOPIC"],
        "fixed_and_replayed": decision_counts["FIX_AND_REPLAY"],
        "discarded": decision_counts["DISCARD"],
        "discarded_routed_to_manual": decision_counts["DISCARD"],
        "manual_intervention_routed": decision_counts["DISCARD"],
        "cdc_pending_routed": decision_counts["CDC_PENDING_ROUTED"],
        "merge_failed": sum(
            outcome.decision != "REPLAY" for outcome in direct_outcomes
        ),
        "failed": decision_counts["RETRY_PENDING"],
    }


def test_replay_dry_run(spark, tables, outcomes):
    groups = defaultdict(list)
    for outcome in outcomes:
        groups[outcome.letter.route, outcome.letter.target or ""].append(outcome)
    expected = [
        (
            *group_key,
            len(group_outcomes),
            len({outcome.letter.key for outcome in group_outcomes} - {None}),
            group_outcomes[0].letter.failed_timestamp,
            sum(outcome.decision in MERGED_DECISIONS for outcome in group_outcomes),
        )
        for group_key, group_outcomes in groups.items()
    ]
    assert_same_rows(queries.replay_dry_run(spark, tables.folder), expected)


def test_replay_fix_only(spark, tables):
    expected = []
    for letter in tables.due:
        outcome = runs.decide(letter, fix_only=True)
        route = letter.route.replace("direct", "repair")
        original_json = v.canonical(letter.payload) if route == "repair" else None
        fix_log_values = [None, None]
        if outcome.decision == "FIX_ONLY":
            fix_log_values = [
                normalize_json_numbers(v.canonical(outcome.payload)),
                ",".join(outcome.notes),
            ]
        expected.append(
            (letter.dlq_id, route, outcome.decision, original_json, *fix_log_values)
        )
    actual = collect_as_dicts(queries.replay_fix_only(spark, tables.folder))
    for row in actual:
        row["fixed_message"] = row["fixed_message"] and normalize_json_numbers(
            row["fixed_message"]
        )
    assert_same_rows(actual, expected)


def test_replay_launch_for_table(spark, tables, outcomes):
    batch_outcomes = [
        outcome for outcome in outcomes if outcome.letter.table_name == "order_events"
    ][:1000]
    expected = [
        (
            outcome.letter.dlq_id,
            position,
            outcome.letter.route,
            outcome.decision != "RETRY_PENDING",
        )
        for position, outcome in enumerate(batch_outcomes, start=1)
    ]
    assert_same_rows(queries.replay_launch_for_table(spark, tables.folder), expected)


def test_replay_with_json_repair(spark, tables):
    expected = []
    for letter in tables.letters:
        if letter.waiting:
            outcome = runs.decide(letter, repair_json=True)
            needs_recovery = letter.route in ("transport", "unparsed")
            route = (
                ("recover", outcome.payload is not None)
                if needs_recovery
                else (letter.route, None)
            )
            expected.append((letter.dlq_id, *route, outcome.decision))
    assert_same_rows(queries.replay_with_json_repair(spark, tables.folder), expected)


def test_replay_with_fanout(spark, tables):
    outcomes = [runs.decide(letter, fan_out=True) for letter in tables.due]
    actual = queries.replay_with_fanout(spark, tables.folder)
    assert_same_rows(
        actual.select("dlq_id", "decision", "target_rows"),
        [
            (outcome.letter.dlq_id, outcome.decision, len(outcome.rows))
            for outcome in outcomes
        ],
    )


def test_replay_resume(spark, tables, outcomes):
    expected = [
        (
            outcome.letter.dlq_id,
            int(outcome.letter.route == "requeue"),
            outcome.letter.route == "cdc",
            outcome.decision != "RETRY_PENDING",
            outcome.retry_count,
            outcome.decision,
            int(outcome.decision == "DISCARD"),
        )
        for outcome in outcomes
    ]
    assert_same_rows(queries.replay_resume(spark, tables.folder), expected)


def test_replay_without_ids(spark, tables):
    letters = [Letter(tables, row) for row in tables.rows("dead_letters_plain")]
    groups = defaultdict(list)
    for letter in letters:
        if letter.due and letter.original_message is not None:
            failure_key = (
                letter.original_message,
                letter.error_type,
                letter.failed_timestamp,
            )
            source_key = (letter.table_name or "", letter.pipeline_job_id or "")
            groups[
                failure_key,
                source_key,
                -1 if letter.retry_count is None else letter.retry_count,
            ].append(letter)

    def nulls_first_key(letter):
        return [
            (text is not None, text or "")
            for text in (letter.error_message, letter.error_details)
        ]

    for duplicates in groups.values():
        decision = runs.decide(min(duplicates, key=nulls_first_key)).decision
        for letter in duplicates:
            letter.row["retry_count"] = runs.Outcome(letter, decision).retry_count
            if decision != "RETRY_PENDING":
                letter.row.update(reprocessed=True, reprocessed_timestamp=NOW)
    assert_same_rows(
        queries.replay_without_ids(spark, tables.folder),
        [letter.row for letter in letters],
    )
