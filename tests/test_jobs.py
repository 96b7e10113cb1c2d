"""Tests for job output in small, hand-built warehouses, including after interrupted runs."""

import gzip
import json
import re
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from lettermend import cli
from lettermend.functions import transport
from lettermend.operators import side_tables, targets
from lettermend.operators.queue import DeadLetterQueue
from lettermend.plans import chores
from lettermend.plans.replay import replay
from lettermend.queries import deployment
from lettermend.queries.deployment import (
    ORDERS,
    PAYMENTS,
    READINGS,
    open_for_reading,
    open_for_writing,
)
from lettermend.sources.tables import Table
from tests.awkward import letter
from tests.support import assert_same_rows, collect_as_dicts

ORDER = {"event_id": "o", "quantity": 1, "created_at": "2024-01-05"}
READING = {"event_id": "r", "device_id": 1, "measured_at": "2024-01-05"}
PAYMENT = {
    "event_id": "p",
    "payment_id": "pay",
    "total": "1.5",
    "due_day": "2024-1-5",
    "memo": "m",
    "payer": {"account": "a"},
}
OUTAGE_ERROR = {
    "error_type": "BIGQUERY_INSERT_FAILED",
    "error_message": "Backend error",
}

LETTERS = [
    letter(ORDER | {"quantity": "twelve"}, dlq_id="mended"),
    letter(
        ORDER | {"sku": ["a", "b"], "quantity": [1, "2"], "event_id": "f"},
        dlq_id="listed",
    ),
    letter(READING, dlq_id="stranded", table_name=READINGS, **OUTAGE_ERROR),
    letter({"quantity": 1}, dlq_id="keyless", **OUTAGE_ERROR),
    letter(PAYMENT, dlq_id="paid", table_name=PAYMENTS),
    letter(PAYMENT | {"payer": {}}, dlq_id="unpaid", table_name=PAYMENTS),
    letter("{", dlq_id="torn"),
    letter(ORDER, dlq_id="change", error_type="VERSION_CONFLICT"),
    letter(ORDER, dlq_id="throttled", error_type="RATE_LIMITED", retry_count=2),
]


@pytest.fixture
def folder(make_tables):
    return make_tables(dead_letters=LETTERS).folder


def get_decisions_by_id(warehouse):
    return dict(
        warehouse.letters()
        .dropna(subset="decision")
        .select("dlq_id", "decision")
        .collect()
    )


def get_all_tables(warehouse):
    non_target_tables = (
        warehouse.queue,
        warehouse.archive,
        warehouse.fix_log,
        warehouse.pending,
        warehouse.outbox,
    )
    return [*non_target_tables, *map(warehouse.target, warehouse.catalog.targets)]


def test_replay_resumed_after_crashes_matches_uninterrupted_run(
    spark, folder, monkeypatch
):
    baseline = replay(open_for_writing(spark, folder))
    warehouse = open_for_writing(spark, folder)
    tables_to_fail = ["order_events", "manual_reviews", "dead_letters", "job_metrics"]
    original_write = Table._write

    def write_or_crash(table, *args):
        if Path(table.folder).name in tables_to_fail:
            tables_to_fail.remove(Path(table.folder).name)
            raise ConnectionError
        return original_write(table, *args)

    monkeypatch.setattr(Table, "_write", write_or_crash)
    for _ in range(len(tables_to_fail)):
        with pytest.raises(ConnectionError):
            replay(warehouse)
    next_day = warehouse.using(deployment.settings(as_of="2024-02-01"))
    assert replay(next_day).counters == baseline.counters
    for resumed, expected in zip(
        get_all_tables(warehouse), get_all_tables(baseline.warehouse)
    ):
        assert_same_rows(resumed.read(), expected.read())


def test_write_failure_defers_only_letters_for_failed_targets(spark, folder):
    drifted_df = spark.sql("SELECT 'o' AS event_id, 'many' AS quantity")
    drifted_df.write.parquet(f"{folder}/order_events.parquet")
    Path(folder, "device_readings.parquet").write_text(
        "not Parquet; made up for the test"
    )
    warehouse = open_for_writing(spark, folder)
    counters = replay(warehouse).counters
    assert (
        counters["merge_failed"],
        counters["failed"],
        counters["fixed_and_replayed"],
    ) == (3, 3, 1)
    assert_same_rows(
        warehouse.attempts.read().select("dlq_id"), [["mended"], ["stranded"]]
    )
    assert warehouse.target(PAYMENTS).read().count() == 1

    remapped_settings = deployment.settings(
        stored_as={warehouse.settings.queue_table: "dead_letters"}
    )
    assert replay(warehouse.using(remapped_settings)).counters["fetched"] == 3
    assert_same_rows(
        warehouse.letters()
        .filter("retry_count IN (1, 2)")
        .select("dlq_id", "decision", "retry_count"),
        [
            ("mended", "FIX_AND_REPLAY", 1),
            ("stranded", "REPLAY", 1),
            ("keyless", "RETRY_PENDING", 2),
        ],
    )


def test_partitioned_queue_is_pruned_and_matches_unpartitioned_queue(spark, folder):
    unpartitioned = open_for_writing(spark, folder)
    unpartitioned.letters().write.partitionBy("reprocessed", "table_name").parquet(
        f"{folder}/parts.parquet"
    )
    partitioned = open_for_writing(
        spark, folder, queue_table="parts", table_name=READINGS
    )
    plan = (
        DeadLetterQueue(partitioned.queue, partitioned.settings)
        .fetch()
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*reprocessed[^\]]*table_name", plan.toString()
    )
    for warehouse in (unpartitioned, partitioned):
        chores.merge_after_outage(warehouse, READINGS)
    assert_same_rows(partitioned.letters(), unpartitioned.letters())
    (rewritten_partition,) = partitioned.queue.latest().folders
    assert rewritten_partition.endswith(f"/reprocessed=true/table_name={READINGS}")


def test_rejects_queue_with_missing_column(spark, folder):
    open_for_reading(spark, folder).letters().drop("table_name").write.parquet(
        f"{folder}/few.parquet"
    )
    with pytest.raises(ValueError, match="table_name"):
        replay(open_for_writing(spark, folder, queue_table="few"))


def test_maintenance_jobs_with_limit_drain_matching_letters_exactly_once(
    spark, make_tables, monkeypatch
):
    error_types = ["VALIDATION_ERROR"] * 3 + ["RATE_LIMITED"] * 3 + ["FK_NOT_FOUND"] * 3
    letters = [
        letter(ORDER, dlq_id=str(i), error_type=error)
        for i, error in enumerate(error_types)
    ]
    warehouse = open_for_writing(
        spark, make_tables(dead_letters=letters).folder, limit=2
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(DeadLetterQueue, "stamp", None)
        chores.requeue(warehouse)
    for day in ("2024-02-01", "2024-02-02", "2024-02-03"):
        daily_warehouse = warehouse.using(deployment.settings(as_of=day, limit=2))
        chores.requeue(daily_warehouse)
        chores.archive_guarded(daily_warehouse)
    assert_same_rows(warehouse.outbox.read().select("dlq_id"), zip("345"))
    assert_same_rows(warehouse.archive.read().select("dlq_id"), zip("678"))


def test_decompression_distinguishes_oversized_from_corrupt_content(spark, monkeypatch):
    monkeypatch.setattr(transport, "MAX_VALUE_BYTES", 3 << 20)
    compressed = [
        compress(b"x" * (size << 20))
        for size in (2, 4)
        for compress in (gzip.compress, zlib.compress)
    ]
    df = spark.createDataFrame(
        [(data,) for data in (*compressed, compressed[0][:-9])], "data binary"
    )
    result_df = df.coalesce(1).select(transport.inflated(df.data).alias("result"))
    assert result_df.selectExpr(
        "length(result.content)", "result.too_large"
    ).collect() == [
        *[(2 << 20, False)] * 2,
        *[(None, True)] * 2,
        (None, False),
    ]


def test_cli_reports_counters_and_failed_letters(spark, folder, tmp_path, capsys):
    command = ["replay", "--tables", folder, "--state", str(tmp_path)]
    command += ["--settings", str(deployment.SETTINGS_FILE)]
    assert cli.main([*command, "--limit", "1"]) == 0
    assert json.loads(capsys.readouterr().out)["cdc_pending_routed"] == 1
    assert cli.main(command) == cli.EXIT_FAILED_LETTERS
    counters = json.loads(capsys.readouterr().out)
    assert (counters["fetched"], counters["failed"]) == (len(LETTERS) - 1, 1)

    metrics_df = Table(spark, str(tmp_path / "job_metrics")).read()
    assert_same_rows(
        metrics_df.filter("metric_type = 'is_failed'").select("metric_value"),
        [[0], [1]],
    )


@pytest.mark.parametrize(
    "flags",
    [
        ["--dry-run", "--limit", "ten"],
        ["--dry-run", "--fix-only", "maybe"],
        ["--project", ""],
        [],
    ],
)
def test_cli_rejects_invalid_arguments(flags):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            ["replay", "--tables", "t", "--project", "p", "--queue-table", "q", *flags]
        )
    assert exc_info.value.code == cli.EXIT_BAD_SETTINGS


def test_live_stream_processes_newly_failed_letters(spark, make_tables, tmp_path):
    new_letter = letter(
        ORDER, dlq_id="fresh", table_name=ORDERS, failed_timestamp=datetime.now(UTC)
    )
    folder = make_tables(dead_letters=[new_letter]).folder
    command = [
        "stream",
        "--tables",
        folder,
        "--arrivals",
        f"{folder}/dead_letters.parquet",
    ]
    assert (
        cli.main([*command, f"--state={tmp_path}", "--project=proj", "--queue-table=q"])
        == 0
    )
    assert Table(spark, str(tmp_path / ORDERS)).read().count() == 1


def test_cli_writes_query_result(spark, folder, tmp_path):
    output = str(tmp_path / "out")
    assert (
        cli.main(
            ["query", "route_dead_letters", "--tables", folder, "--output", output]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == len(LETTERS)


def test_dry_run_applies_configured_rules_without_writing(spark, folder):
    warehouse = open_for_writing(
        spark,
        folder,
        dry_run=True,
        required_fields="status",
        field_patterns={"memo": "[0-9]+"},
    )
    reasons = dict(
        replay(warehouse).outcomes.select("dlq_id", "discard_reason").collect()
    )
    assert reasons["mended"] == "missing_required_field:status"
    assert reasons["paid"] == "missing_required_field:status;regex_mismatch:memo"
    assert not any(Path(warehouse.state_folder.removeprefix("file:")).iterdir())


def test_fix_only_run_leaves_targets_and_repaired_letters_unchanged(spark, folder):
    warehouse = replay(open_for_writing(spark, folder, fix_only=True)).warehouse
    assert get_decisions_by_id(warehouse).keys() == {"torn", "change", "throttled"}
    assert_same_rows(
        warehouse.fix_log.read().groupBy("decision").count(), [("FIX_ONLY", 6)]
    )
    assert not any(
        warehouse.target(table_id).exists() for table_id in warehouse.catalog.targets
    )


def test_replay_supports_fanout_and_per_target_merge_keys(spark, folder):
    settings = {"fanout_fields": "sku,quantity", "merge_keys": {PAYMENTS: "payment_id"}}
    warehouse = replay(open_for_writing(spark, folder, **settings)).warehouse
    assert_same_rows(
        warehouse.target(ORDERS).read().select("event_id", "sku", "quantity"),
        [
            ("o", None, 12),
            ("f__fanout_sku_0__fanout_quantity_0", "a", 1),
            ("f__fanout_sku_0__fanout_quantity_1", "a", 2),
            ("f__fanout_sku_1__fanout_quantity_0", "b", 1),
            ("f__fanout_sku_1__fanout_quantity_1", "b", 2),
        ],
    )
    assert_same_rows(warehouse.stored_keys([PAYMENTS]), [(PAYMENTS, "pay")])


def test_fanout_after_reshape_explodes_only_arrays_preserved_by_repair(spark, folder):
    settings = {
        "fanout_fields": "sku,quantity",
        "fanout_after_reshape": True,
        "dry_run": True,
    }
    run = replay(open_for_reading(spark, folder, **settings))
    outcome = run.outcomes.filter("dlq_id = 'listed'").first()
    assert outcome.fix_applied.endswith("serialized_sku_to_string,fanout_quantity_2")
    assert outcome.decision == "FIX_AND_REPLAY"


def test_unqualified_table_names_are_unmapped_without_defaults(spark, make_tables):
    rows = [
        letter({}, dlq_id="blank"),
        letter(
            {},
            dlq_id="short",
            table_name="t",
            error_details=json.dumps({"attempted_table": ORDERS}),
        ),
        letter(
            {},
            dlq_id="tried",
            table_name="d.t",
            error_details='{"attempted_table": "u"}',
        ),
    ]
    folder = make_tables(dead_letters=rows).folder
    warehouse = open_for_reading(spark, folder, default_dataset="", default_target="")
    assert_same_rows(
        targets.resolution(warehouse.letters(), warehouse.catalog).select("reason"),
        [
            ["unmapped_table_name:empty"],
            ["unmapped_table_name:t"],
            ["unmapped_attempted_table:u"],
        ],
    )


def test_missing_queue_raises_error(spark, folder):
    with pytest.raises(FileNotFoundError):
        replay(open_for_writing(spark, folder, queue_table="misspelt"))


def test_maintenance_jobs_update_only_matching_letters_and_are_idempotent(
    spark, folder
):
    warehouse = open_for_writing(spark, folder)
    for _ in range(2):
        chores.requeue(warehouse)
        chores.park_changes(warehouse)
        chores.discard_undeliverable(warehouse)
        chores.merge_after_outage(warehouse, READINGS)
        chores.merge_with_quarantine(warehouse, PAYMENTS)
    assert get_decisions_by_id(warehouse) == {
        "throttled": "REQUEUED_TO_INPUT_TOPIC",
        "change": "CDC_PENDING_ROUTED",
        "torn": "DISCARD",
        "stranded": "REPLAY",
        "paid": "REPLAY",
    }
    output_tables = (
        warehouse.outbox,
        warehouse.pending,
        warehouse.archive,
        warehouse.target(PAYMENTS),
    )
    assert [table.read().count() for table in output_tables] == [1, 1, 1, 1]
    pending_df = warehouse.pending.read()
    assert (
        len(pending_df.columns) == 28
        and "/created_day=2024-01-31/" in pending_df.inputFiles()[0]
    )
    (record,) = collect_as_dicts(side_tables.as_kafka_records(warehouse.outbox.read()))
    assert {"key": "dlq_retry_count", "value": b"3"} in record["headers"]


@pytest.mark.parametrize(("whole_rows", "status"), [(True, None), (False, "stored")])
def test_merge_is_idempotent(spark, make_tables, whole_rows, status):
    existing_row = {
        "event_id": "o",
        "quantity": 9,
        "created_at": datetime.now(UTC),
        "status": "stored",
    }
    letters = [
        letter(ORDER, dlq_id="a"),
        letter(ORDER | {"event_id": 7, "status": "s"}, dlq_id="b"),
    ]
    folder = make_tables(
        dead_letters=letters, order_events=[existing_row | {"note": "n"}]
    ).folder
    warehouse = open_for_writing(spark, folder)
    for day in ("2024-01-31", "2024-02-01"):
        chores.merge_storable(
            warehouse.using(deployment.settings(as_of=day)), ORDERS, whole_rows
        )
        merged_df = (
            warehouse.target(ORDERS)
            .read()
            .select("event_id", "quantity", "status", "note")
        )
        assert_same_rows(merged_df, [("o", 1, status, "n"), ("7", 1, "s", None)])


def test_queue_with_custom_id_column_preserves_schema(spark, folder):
    custom_queue_df = spark.read.parquet(f"{folder}/dead_letters.parquet").selectExpr(
        "xxhash64(dlq_id) AS row_no", "* EXCEPT (dlq_id, fix_applied)", "'x' AS tenant"
    )
    custom_queue_df.write.parquet(f"{folder}/own.parquet")
    warehouse = open_for_writing(spark, folder, queue_table="own", id_column="row_no")
    chores.requeue(warehouse)
    assert warehouse.queue.read().dtypes == custom_queue_df.dtypes
    assert list(get_decisions_by_id(warehouse).values()) == ["REQUEUED_TO_INPUT_TOPIC"]
