"""Tests for applying pending CDC changes, checked against a sequential reference model."""

import json
import random
from datetime import timedelta

from lettermend.operators import release
from lettermend.plans import chores
from lettermend.queries import triage
from lettermend.queries.deployment import open_for_writing
from tests.model import runs
from tests.model.letters import NOW, ORDERS, READINGS, resolve_table_id
from tests.support import assert_same_rows

STATE_COLUMNS = (
    "pending_key",
    "status",
    "resolution",
    "retry_count",
    "max_retry_count",
)


def generate_change_feed():
    """Yield long version sequences for many keys, with occasional anomalies of every kind."""
    rng = random.Random(2)

    def maybe_replace(default, *anomalies):
        return rng.choice(anomalies) if rng.random() < 0.06 else default

    for key in range(240):
        table = maybe_replace(
            rng.choice([None, "iot:device_readings"]), "gone", "ops.audit_notes"
        )
        version = rng.choice([-3, 1, 2**63 - 30])
        for i in range(12):
            version += maybe_replace(rng.choice([0, 1, 1, 1]), 2)
            partial_row = {"note": f"n{i}", "unit": f"u{i}"}
            timestamps = dict.fromkeys(("created_at", "measured_at"), "2024-01-05")
            full_row = {
                "quantity": i,
                "device_id": i,
                "event_id": "other",
                **timestamps,
            }
            payload = maybe_replace(
                rng.choice([full_row, full_row, partial_row]),
                {"quantity": None},
                [],
                {"tags": 1},
            )
            yield {
                "pending_key": f"{rng.random():.9f}",
                "pending_id": "p",
                "target_table": table,
                "merge_key_value": maybe_replace(f"k{key}", None, ""),
                "operation": maybe_replace(
                    rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), None
                ),
                "event_version": maybe_replace(version, None),
                "payload_json": json.dumps(payload),
                "status": maybe_replace("PENDING", "RESOLVED", "MANUAL"),
                "retry_count": maybe_replace(0, 4, 5),
                "next_retry_at": maybe_replace(NOW, None, NOW + timedelta(1)),
            }


def test_apply_pending_changes(spark, tables):
    pending = runs.upsert_pending(
        tables, [letter for letter in tables.due if letter.route == "cdc"]
    )
    rows_by_key = runs.apply_pending(tables, pending)
    expected = [
        (
            *map(row.get, STATE_COLUMNS),
            len(
                rows_by_key[
                    resolve_table_id(row["target_table"]), row["merge_key_value"]
                ]
            ),
        )
        for row in pending
    ]
    assert_same_rows(triage.apply_pending_changes(spark, tables.folder), expected)


def test_deletes_and_partial_updates_are_applied_in_order(
    spark, make_tables, monkeypatch
):
    monkeypatch.setattr(release, "_RUN_BITS", 1)
    seed_rows = [
        {"event_id": f"k{key}", "status": "s", "site": "s"} for key in range(0, 240, 2)
    ]
    tables = make_tables(
        pending_changes=list(generate_change_feed()),
        order_events=seed_rows,
        device_readings=seed_rows * 2,
    )
    warehouse = open_for_writing(spark, tables.folder)
    chores.apply_changes(warehouse)

    pending = tables.rows("pending_changes")
    rows_by_key = runs.apply_pending(tables, pending)
    assert sum(row["resolution"] == release.APPLIED for row in pending) > 300
    assert_same_rows(
        warehouse.pending.read().select(*STATE_COLUMNS),
        [[*map(row.get, STATE_COLUMNS)] for row in pending],
    )
    for table_id in (ORDERS, READINGS):
        expected = [
            row
            for (table, _), rows in rows_by_key.items()
            if table == table_id
            for row in rows
        ]
        assert_same_rows(warehouse.target(table_id).read(), expected)
