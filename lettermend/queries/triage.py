"""Dead letter fetching and routing, and the resulting side table writes and status updates."""

from pyspark.sql import DataFrame, SparkSession

from lettermend.operators import attempts, fetch, hints, routing, targets
from lettermend.operators.decisions import VERDICT_COLUMNS
from lettermend.operators.frames import prepare_for_skew_join
from lettermend.plans import chores
from lettermend.queries.deployment import (
    get_due_letters,
    open_for_reading,
    open_for_writing,
)
from lettermend.settings import Settings


def fetch_oldest_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch a default-size batch of the oldest due dead letters, numbered in failure order."""
    batch = fetch.fetch_oldest(
        get_due_letters(open_for_reading(spark, sf_dir)), Settings.batch_size
    )
    return fetch.with_position(batch, Settings.batch_size).select(
        "dlq_id",
        "position",
        "failed_timestamp",
        "error_type",
        "error_message",
        "error_details",
        "table_name",
        "pipeline_job_id",
        "retry_count",
        "original_message",
    )


def plan_backlog_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each due dead letter a run and position, assuming the default batch size."""
    return fetch.assign_backlog_runs(
        get_due_letters(open_for_reading(spark, sf_dir)), Settings.batch_size
    )


def route_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the routing decision (archive, park or requeue) and reason per due dead letter."""
    warehouse = open_for_reading(spark, sf_dir)
    routed = routing.route(
        get_due_letters(warehouse), warehouse.terms, warehouse.settings
    )
    return routed.selectExpr("dlq_id", "route", "decision", "discard_reason AS reason")


def resolve_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each dead letter's target table from its table name or error details."""
    warehouse = open_for_reading(spark, sf_dir)
    return targets.resolution(warehouse.letters(), warehouse.catalog)


def extract_error_hints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract routing and repair hints from each dead letter's error columns."""
    warehouse = open_for_reading(spark, sf_dir)
    return hints.describe(warehouse.letters(), warehouse.terms)


def archive_manual_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive poison pills and policy-routed dead letters, and return the full archive."""
    warehouse = open_for_writing(spark, sf_dir)
    chores.archive_guarded(warehouse)
    return warehouse.archive.scan()


def archive_plain_discards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discard dead letters missing a payload or a target, and return their archive rows."""
    return chores.discard_undeliverable(open_for_writing(spark, sf_dir)).select(
        "dlq_id",
        "discard_reason",
        "reason",
        "fixed_message",
        "target_table",
        "created_at",
    )


def requeue_to_outbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requeue dead letters with transient errors and return their bodies and attributes."""
    attribute_names = (
        "source",
        "reason",
        "dlq_error_type",
        "dlq_table_name",
        "dlq_retry_count",
    )
    return chores.requeue(open_for_writing(spark, sf_dir)).selectExpr(
        "dlq_id", "body", *(f"attributes.{name} AS {name}" for name in attribute_names)
    )


def upsert_pending_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert due CDC events into the pending table and return every row's identifiers and state."""
    warehouse = open_for_writing(spark, sf_dir)
    chores.park_changes(warehouse)
    return warehouse.pending.scan().select(
        "pending_key",
        "pending_id",
        "source_dlq_row_id",
        "target_table",
        "merge_key_value",
        "operation",
        "event_version",
        "event_timestamp",
        "payload_hash",
        "error_type",
        "error_message",
        "status",
        "retry_count",
        "first_seen_at",
        "next_retry_at",
        "resolved_at",
        "created_at",
        "updated_at",
    )


def apply_pending_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert due CDC events into the pending table and apply eligible changes in version order.

    Returns each pending change's state and the number of target rows now stored for its key.
    """
    warehouse = open_for_writing(spark, sf_dir)
    chores.park_changes(warehouse)
    chores.apply_changes(warehouse)
    key_counts = (
        warehouse.stored_keys(warehouse.catalog.targets)
        .groupBy("target_table", "key")
        .count()
    )
    state_columns = (
        "pending_key",
        "status",
        "resolution",
        "retry_count",
        "max_retry_count",
    )
    qualified_name = targets.qualify_table_name("target_table", warehouse.settings)
    return (
        warehouse.pending.scan()
        .selectExpr(
            *state_columns,
            f"{qualified_name} AS target_table",
            "merge_key_value AS key",
        )
        .join(prepare_for_skew_join(key_counts), ["target_table", "key"], "left")
        .selectExpr(*state_columns, "coalesce(count, 0) AS stored_rows")
    )


def append_fix_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log sanitization results for due payloads and return the fix log in its current schema."""
    warehouse = open_for_writing(spark, sf_dir)
    chores.log_sanitized(warehouse)
    return warehouse.fix_log.scan()


def triage_merge_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each failed merge, decide whether to repair, requeue, discard or wait."""
    warehouse = open_for_reading(spark, sf_dir)
    return attempts.triage_failed_merges(
        warehouse.attempts.scan(),
        warehouse.letters(),
        warehouse.terms,
        warehouse.settings,
    )


def update_letter_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update unresolved DLQ rows from their latest write attempt and return every row's state."""
    warehouse = open_for_writing(spark, sf_dir)
    chores.update_verdicts_from_attempts(warehouse)
    return warehouse.letters().select(
        "dlq_id",
        "retry_count",
        "reprocessed",
        "reprocessed_timestamp",
        *VERDICT_COLUMNS,
    )


def retry_until_settled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final outcome for each due dead letter that has merge attempts."""
    warehouse = open_for_reading(spark, sf_dir)
    return attempts.resolve_final_outcomes(
        warehouse.attempts.scan(),
        get_due_letters(warehouse),
        warehouse.terms,
        warehouse.settings,
    )
