"""Tests for reports that use payload parsing, approximate aggregations or ML models."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from lettermend.queries import reports
from tests.awkward import letter as made_up_letter
from tests.model import repair
from tests.model import values as v
from tests.model.letters import STORAGE_NAMES, Tables
from tests.support import assert_same_rows, collect_as_dicts


def failed_before(letter, day):
    return bool(
        letter.failed_timestamp
        and letter.failed_timestamp < datetime(2024, 1, day, tzinfo=UTC)
    )


def get_letters_with_key(tables):
    return [letter for letter in tables.addressed if letter.key]


def test_schema_drift_report(spark, tables):
    groups = defaultdict(list)
    for letter in tables.addressed:
        for name in set(repair.unknown_names(letter, letter.payload)) & set(
            letter.payload
        ):
            groups[letter.target, name].append(letter)
    expected = []
    for (target, name), letters in groups.items():
        jobs = {letter.pipeline_job_id for letter in letters} - {None}
        times = sorted({letter.failed_timestamp for letter in letters} - {None}) or [
            None
        ]
        kinds = sorted({v.kind(letter.payload[name]) for letter in letters})
        expected.append(
            (target, name, len(letters), len(jobs), times[0], times[-1], kinds)
        )
    assert_same_rows(reports.schema_drift_report(spark, tables.folder), expected)


def test_reconcile_replayed(spark, tables):
    target_keys = {
        (table, row["event_id"])
        for table in STORAGE_NAMES
        for row in tables.stored_rows(table)
    }
    replay_times = defaultdict(list)
    for letter in tables.addressed:
        edit = repair.event_id(letter, letter.payload)
        replayed = letter.reprocessed and letter.decision in (
            "REPLAY",
            "FIX_AND_REPLAY",
        )
        if (
            replayed
            and letter.target in STORAGE_NAMES
            and edit.action in ("kept", "cleaned")
        ):
            replay_times[letter.target, edit.value].append(letter.reprocessed_timestamp)
    expected = [
        (
            *key,
            len(replay_times[key]),
            max(filter(None, replay_times[key]), default=None),
        )
        for key in replay_times.keys() - target_keys
    ]
    assert_same_rows(reports.reconcile_replayed(spark, tables.folder), expected)


def test_distinct_failing_keys_are_within_five_percent(spark, tables):
    keys = defaultdict(list)
    for letter in get_letters_with_key(tables):
        if letter.failed_timestamp:
            keys[letter.target, letter.failed_timestamp.date()].append(letter.key)
    actual = reports.distinct_failing_keys(spark, tables.folder).collect()
    assert_same_rows(
        [row[:3] for row in actual], [(*group, len(keys[group])) for group in keys]
    )
    for row in actual:
        assert row.approx_keys == pytest.approx(
            len(set(keys[row[:2]])), rel=0.05, abs=2
        )


def test_hot_merge_keys(spark, tables):
    counts = Counter(
        (letter.target, letter.key) for letter in get_letters_with_key(tables)
    )
    total = counts.total()
    expected = [(*key, count) for key, count in counts.items() if count * 500 >= total]
    assert_same_rows(reports.hot_merge_keys(spark, tables.folder), expected)


def test_delay_quantile_rank_error_is_within_one_percent(spark, tables):
    delays = defaultdict(list)
    for letter in tables.letters:
        if (
            letter.reprocessed
            and letter.reprocessed_timestamp
            and letter.failed_timestamp
        ):
            delay = letter.reprocessed_timestamp - letter.failed_timestamp
            delays[letter.decision or ""].append(delay.total_seconds())
    actual = reports.replay_delay_quantiles(spark, tables.folder).collect()
    assert sorted(row.decision for row in actual) == sorted(delays)
    for row in actual:
        ordered = sorted(delays[row.decision])
        assert (row.letters, row.max_seconds) == (len(ordered), ordered[-1])
        for quantile, seconds in zip((0.5, 0.95, 0.99), row[2:5]):
            ranks = range(
                bisect_left(ordered, seconds) + 1, bisect_right(ordered, seconds) + 1
            )
            assert any(
                abs(rank - quantile * row.letters) <= 0.01 * row.letters + 1
                for rank in ranks
            )


def test_infer_error_type_scores_all_letters_outside_training_set(spark, tables):
    with_message = [letter for letter in tables.letters if v.trim(letter.error_message)]
    labels = {letter.dlq_id: v.trim(letter.code) or None for letter in with_message}
    train_ids = {
        letter.dlq_id
        for letter in with_message
        if labels[letter.dlq_id] and failed_before(letter, 24)
    }
    actual = reports.infer_error_type(spark, tables.folder).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(i, labels[i]) for i in labels.keys() - train_ids]
    )
    assert {row.predicted_type for row in actual} <= {labels[i] for i in train_ids}
    assert all(0 <= row.confidence <= 1 for row in actual)
    messages = {letter.dlq_id: letter.error_message for letter in with_message}
    predictions = {
        (messages[row.dlq_id], row.predicted_type, row.confidence) for row in actual
    }
    assert len(predictions) == len({messages[row.dlq_id] for row in actual})


def test_infer_error_type_meets_minimum_accuracy(spark, sample):
    held_out = (
        reports.infer_error_type(spark, str(sample))
        .dropna(subset="actual_type")
        .collect()
    )
    assert sum(row.predicted_type == row.actual_type for row in held_out) >= 0.6 * len(
        held_out
    )


def test_discard_risk_ranks_held_out_discards_higher(spark, sample):
    expected = []
    for letter in Tables(sample).letters:
        labelled = letter.reprocessed and letter.decision is not None
        if letter.due or labelled and not failed_before(letter, 20):
            expected.append(
                (letter.dlq_id, letter.decision == "DISCARD" if labelled else None)
            )
    actual = reports.predict_discard_risk(spark, str(sample)).collect()
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(0 <= row.risk <= 1 for row in actual)

    pos_scores, neg_scores = (
        [row.risk for row in actual if row.discarded is label]
        for label in (True, False)
    )
    assert sum(pos > neg for pos in pos_scores for neg in neg_scores) >= 0.7 * len(
        pos_scores
    ) * len(neg_scores)
    assert sum(pos_scores + neg_scores) == pytest.approx(len(pos_scores), rel=0.2)


def test_predictions_use_defaults_without_training_data(spark, make_tables):
    recent = datetime(2024, 1, 29, tzinfo=UTC)
    row = made_up_letter(
        {}, dlq_id="a", error_message="no luck", failed_timestamp=recent
    )
    folder = make_tables(dead_letters=[row]).folder
    assert_same_rows(
        reports.infer_error_type(spark, folder), [("a", "VALIDATION_ERROR", None, None)]
    )
    assert (
        collect_as_dicts(reports.predict_discard_risk(spark, folder))[0]["risk"] == 0.5
    )
