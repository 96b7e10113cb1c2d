"""Streaming results must match batch results regardless of batching, late data and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lettermend.plans.replay import begin_run
from lettermend.queries import streams
from lettermend.queries.deployment import (
    MANUAL_REVIEW_THRESHOLD,
    READING_COLUMNS,
    open_for_writing,
)
from lettermend.sources import layouts
from lettermend.sources.tables import Table
from lettermend.streaming import rollups
from lettermend.streaming.batches import arrivals
from lettermend.streaming.late import merge_in_order
from tests.awkward import letter
from tests.model import runs
from tests.model.letters import NOW, ORDERS, READINGS
from tests.support import assert_same_rows, write_rows

SCHEMAS = {
    "dead_letters": layouts.LETTERS_SCHEMA,
    "job_metrics": layouts.JOB_METRICS_SCHEMA,
}


@pytest.fixture
def deliver(spark, sample, tmp_path, monkeypatch):
    """Return a helper that restarts a streaming job for each batch, crashing once on the last."""

    def crash_after_next_write():
        original_write = Table._write

        def write_and_crash(*args):
            monkeypatch.undo()
            original_write(*args)
            raise ConnectionError

        monkeypatch.setattr(Table, "_write", write_and_crash)

    def run_batches(source_name, batches, run_job):
        for batch_number, batch in enumerate(batches, start=1):
            write_rows(
                tmp_path / f"{batch_number}.parquet",
                batch,
                like=sample / f"{source_name}.parquet",
            )
            stream = arrivals(spark, str(tmp_path), SCHEMAS[source_name])
            if batch_number == len(batches):
                crash_after_next_write()
                with pytest.raises(StreamingQueryException):
                    run_job(stream)
            result = run_job(stream)
        return result

    return run_batches


def split_into_shuffled_batches(rows, num_batches=2):
    random.Random(3).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


@pytest.mark.parametrize(
    ("source", "track", "table", "in_one_batch"),
    [
        (
            "job_metrics",
            rollups.track_counter_series,
            rollups.COUNTER_SERIES,
            streams.stream_counter_series,
        ),
        (
            "job_metrics",
            lambda *args: rollups.track_alert_incidents(*args, MANUAL_REVIEW_THRESHOLD),
            rollups.ALERT_INCIDENTS,
            streams.stream_alert_incidents,
        ),
        (
            "dead_letters",
            rollups.track_failure_counts,
            rollups.FAILURE_COUNTS,
            streams.stream_failure_counts,
        ),
        (
            "dead_letters",
            rollups.track_failure_bursts,
            rollups.FAILURE_BURSTS,
            streams.stream_failure_bursts,
        ),
    ],
)
def test_incremental_rollups_match_single_batch(
    spark, tables, deliver, source, track, table, in_one_batch
):
    warehouse = open_for_writing(spark, tables.folder)
    batches = [[], *split_into_shuffled_batches(tables.rows(source))]
    deliver(source, batches, lambda stream: track(stream, warehouse).awaitTermination())
    expected = in_one_batch(spark, tables.folder)
    assert_same_rows(warehouse.table(table).read().select(expected.columns), expected)


def test_readings_upsert_keeps_latest_letter_by_failure_time(spark, tables, deliver):
    warehouse = open_for_writing(spark, tables.folder)
    batches = split_into_shuffled_batches(tables.rows("dead_letters"), 3)
    actual = deliver(
        "dead_letters",
        batches,
        lambda stream: streams.run_streaming_readings_upsert(stream, warehouse),
    )
    valid_payloads = [
        record.payload
        for record in tables.due
        if record.target == READINGS and record.storable
    ]
    assert_same_rows(
        actual,
        runs.merged(
            tables, READINGS, whole_rows=valid_payloads, columns=READING_COLUMNS
        ),
    )


def test_out_of_order_streaming_replay_matches_batch_targets(spark, tables, deliver):
    stream_warehouse = open_for_writing(spark, tables.folder)
    batch_warehouse = open_for_writing(spark, tables.folder)
    batches = split_into_shuffled_batches(tables.rows("dead_letters"))
    deliver(
        "dead_letters",
        batches,
        lambda stream: streams.run_streaming_replay(stream, stream_warehouse),
    )
    begin_run(batch_warehouse).deliver()
    for table_id in tables.catalog:
        assert_same_rows(
            stream_warehouse.target(table_id).read(),
            batch_warehouse.target(table_id).read(),
        )


def test_micro_batch_reads_only_state_buckets_for_its_keys(spark, make_tables):
    warehouse = open_for_writing(spark, make_tables().folder)

    def merge_batch(num_keys, write_id):
        batch_df = spark.range(num_keys).selectExpr(
            "string(id) AS key",
            "true AS whole_row",
            f"map('event_id', key, 'quantity', '{num_keys}') AS payload",
            "timestamp_seconds(0) AS failed_timestamp",
            f"'{write_id}' AS dlq_id",
        )
        merge_in_order(warehouse, "test", ORDERS, batch_df, write_id)

    merge_batch(100, "first")
    key_bucket = spark.range(1).selectExpr(warehouse.bucket_of("'0'")).first()[0]
    for url in warehouse.table(f"test_{ORDERS}_standing").read().inputFiles():
        if f"/key_bucket={key_bucket}/" not in url:
            Path(url.removeprefix("file://")).write_text("unreadable")
    merge_batch(1, "second")
    assert_same_rows(
        warehouse.target(ORDERS).read().groupBy("quantity").count(), [(1, 1), (100, 99)]
    )


def test_replay_writes_outcomes_exactly_once_and_merges_late_letters_in_failure_order(
    spark, make_tables, deliver
):
    def make_order(dlq_id, day, error_fields=(), **fields):
        payload = {
            "event_id": dlq_id[0],
            "quantity": day,
            "created_at": "2024-01-01",
            **fields,
        }
        failed_at = NOW.replace(day=day)
        return letter(
            payload, dlq_id=dlq_id, failed_timestamp=failed_at, **dict(error_fields)
        )

    quota_error = {
        "error_type": "BIGQUERY_INSERT_FAILED",
        "error_message": "quota exceeded",
    }
    early = [
        make_order("a1", 10),
        make_order("b1", 10),
        make_order("c1", 10, quota_error),
    ]
    late = [
        make_order("a2", 5, note="old"),
        make_order("b2", 15),
        make_order("c2", 5, quota_error, note="kept"),
    ]
    batches = [
        [*early, make_order("in_grace", 31)],
        [*late, letter("{", dlq_id="torn")],
    ]
    warehouse = open_for_writing(spark, make_tables().folder)
    outcomes_df = deliver(
        "dead_letters",
        batches,
        lambda stream: streams.run_streaming_replay(stream, warehouse),
    )
    repaired = [(dlq_id, "FIX_AND_REPLAY") for dlq_id in ("a1", "a2", "b1", "b2")]
    assert_same_rows(
        outcomes_df.select("dlq_id", "decision"),
        [*repaired, ("c1", "REPLAY"), ("c2", "REPLAY"), ("torn", "DISCARD")],
    )
    assert_same_rows(
        warehouse.target(ORDERS).read().select("event_id", "quantity", "note"),
        [("a", 10, None), ("b", 15, None), ("c", 10, "kept")],
    )
    assert warehouse.archive.read().count() == 1
