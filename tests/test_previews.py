"""Tests for queries that preview a merge, schema change, pending change release or second replay."""

import itertools
from collections import Counter, defaultdict

from lettermend.queries import merges, reports
from tests.awkward import letter as made_up_letter
from tests.model import repair, runs
from tests.model.letters import NOW, ORDERS, Field, Letter, resolve_table_id
from tests.support import assert_same_rows


def test_preview_column_changes_matches_merge_result(spark, tables):
    letters = [
        letter for letter in tables.due if letter.target == ORDERS and letter.storable
    ]
    keys = {letter.key for letter in letters}
    merged = runs.merged(
        tables, ORDERS, whole_rows=[letter.payload for letter in letters]
    )
    merged_by_key = {row["event_id"]: row for row in merged}
    counts = defaultdict(lambda: [0] * 4)
    for existing_row in (
        row for row in tables.stored_rows(ORDERS) if row["event_id"] in keys
    ):
        for name, old in existing_row.items():
            new = merged_by_key[existing_row["event_id"]][name]
            if name == "local_dt":
                new = new and new.replace(tzinfo=None)
            counts[name][
                [old == new, old is None, new is not None, True].index(True)
            ] += 1
    expected = [(name, *change_counts) for name, change_counts in counts.items()]
    assert_same_rows(merges.preview_column_changes(spark, tables.folder), expected)


def test_suggested_fields_accept_all_observed_values(spark, tables):
    observed = defaultdict(list)
    for letter in (x for x in tables.addressed if x.due):
        unknown_fields = set(repair.unknown_names(letter, letter.payload)) & set(
            letter.payload
        )
        for name in unknown_fields:
            observed[letter.target, name].append(
                (letter.payload[name], len(unknown_fields) == 1)
            )
    actual = reports.suggest_schema_additions(spark, tables.folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(observed)
    for row in actual:
        values, sole_unknown_flags = zip(*observed[row[:2]])
        assert all(
            map(Field(row.field_name, row.field_type, row.field_mode).accepts, values)
        )
        assert (row.letters, row.unblocked) == (len(values), sum(sole_unknown_flags))


def test_suggested_fields_use_narrowest_type(spark, make_tables):
    cases = {
        "flag": (True, None, "BOOL", "NULLABLE"),
        "count": (1, -2, "INT64", "NULLABLE"),
        "share": (1, 0.5, "FLOAT64", "NULLABLE"),
        "days": (["2024-01-05"], [], "DATE", "REPEATED"),
        "seen": ("2024-01-05", "2024-01-05T10:00Z", "TIMESTAMP", "NULLABLE"),
        "code": (1, "one", "STRING", "NULLABLE"),
        "never": (None, None, "STRING", "NULLABLE"),
        "either": ([1], 1, "JSON", "NULLABLE"),
        "holes": ([1, None], [1], "JSON", "NULLABLE"),
    }
    letters = [
        made_up_letter({name: case[i] for name, case in cases.items()}, dlq_id=str(i))
        for i in range(2)
    ]
    actual = reports.suggest_schema_additions(
        spark, make_tables(dead_letters=letters).folder
    )
    expected = [(name, *case[2:]) for name, case in cases.items()]
    assert_same_rows(actual.select("field_name", "field_type", "field_mode"), expected)


def test_releasable_changes_stop_at_first_version_gap(spark, tables):
    changes_by_key = defaultdict(lambda: defaultdict(list))
    for row in tables.rows("pending_changes"):
        if None not in (row["merge_key_value"], row["event_version"]):
            key = (resolve_table_id(row["target_table"]), row["merge_key_value"])
            changes_by_key[key][row["event_version"]].append(row)

    def is_ready(row):
        max_retries = 5 if row["max_retry_count"] is None else row["max_retry_count"]
        is_due = row["next_retry_at"] and row["next_retry_at"] <= NOW
        return (
            row["status"] == "PENDING" and row["retry_count"] < max_retries and is_due
        )

    def recency_key(row):
        return (
            bool(row["event_timestamp"]),
            row["event_timestamp"] or NOW,
            row["pending_key"],
        )

    expected = []
    for key, versions in changes_by_key.items():
        for version in itertools.takewhile(
            versions.get, itertools.count(min(versions))
        ):
            if ready := list(filter(is_ready, versions[version])):
                latest = max(ready, key=recency_key)
                expected.append(
                    (
                        *key,
                        version,
                        latest["pending_key"],
                        latest["operation"],
                        len(ready),
                    )
                )
    assert_same_rows(reports.releasable_pending_changes(spark, tables.folder), expected)


def test_recheck_archived_discards(spark, tables):
    counts = Counter()
    for row in tables.rows("manual_reviews"):
        letter_row = dict.fromkeys(tables.letters[0].row) | row
        letter_row.update(
            original_message=row["raw_original_message"],
            failed_timestamp=row["created_at"],
            table_name=row["target_table"],
        )
        reason = (row["reason"] or "").removeprefix("auto_manual_from_discard:")
        category = reason.partition(":")[0].partition(";")[0]
        counts[
            category, runs.decide(Letter(tables, letter_row), repair_json=True).decision
        ] += 1
    expected = [(*group, count) for group, count in counts.items()]
    assert_same_rows(reports.recheck_archived_discards(spark, tables.folder), expected)
