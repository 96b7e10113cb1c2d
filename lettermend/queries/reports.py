"""Monitoring, reports, audits and forecasts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lettermend.insights import (
    audits,
    backlog,
    drift,
    forecasts,
    monitoring,
    parked,
    previews,
)
from lettermend.queries.deployment import (
    MANUAL_REVIEW_THRESHOLD,
    ORDERS,
    READINGS,
    get_due_letters,
    open_for_reading,
)

# Holdout windows: the most recent data is excluded from training and used for evaluation.
_TYPE_HOLDOUT = timedelta(days=7)
_RISK_HOLDOUT = timedelta(days=11)


def counter_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dashboard's time series of run counters in three-minute windows."""
    return monitoring.counter_series(open_for_reading(spark, sf_dir).metrics.scan())


def counter_scorecards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest value of each exception counter for the dashboard."""
    return monitoring.build_scorecards(open_for_reading(spark, sf_dir).metrics.scan())


def manual_review_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five-minute windows in which the manual review count breached the threshold."""
    metrics = open_for_reading(spark, sf_dir).metrics.scan()
    return monitoring.find_manual_review_alerts(metrics, MANUAL_REVIEW_THRESHOLD)


def job_failure_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five-minute windows in which a replay job reported a failure."""
    warehouse = open_for_reading(spark, sf_dir)
    return monitoring.find_job_failure_alerts(
        warehouse.metrics.scan(), warehouse.settings.job_name
    )


def run_counter_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each replay run's final counters and the number of dead letters with no outcome."""
    warehouse = open_for_reading(spark, sf_dir)
    return monitoring.summarize_runs(
        warehouse.metrics.scan(), warehouse.settings.job_name
    )


def backlog_aging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize backlog size and age, and identify the portion that no run will fetch."""
    warehouse = open_for_reading(spark, sf_dir)
    return backlog.summarize_backlog(warehouse.letters(), warehouse.settings)


def daily_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild daily run counters from the DLQ's status columns."""
    return backlog.count_daily_outcomes(open_for_reading(spark, sf_dir).letters())


def replay_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quantiles of dead letter resolution latency, by decision."""
    return backlog.compute_resolution_latency(open_for_reading(spark, sf_dir).letters())


def error_signatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent error message patterns per error type."""
    return backlog.find_top_error_signatures(open_for_reading(spark, sf_dir).letters())


def requeue_loops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find messages that repeatedly return to the DLQ."""
    warehouse = open_for_reading(spark, sf_dir)
    return backlog.find_requeue_loops(warehouse.letters(), warehouse.settings)


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report fields sent by producers that are not in the target schemas."""
    warehouse = open_for_reading(spark, sf_dir)
    return drift.summarize_schema_drift(warehouse.letters(), warehouse.catalog)


def suggest_schema_additions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest target schema additions for unknown fields that send due dead letters to review."""
    warehouse = open_for_reading(spark, sf_dir)
    return drift.suggest_fields(get_due_letters(warehouse), warehouse.catalog)


def distinct_failing_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate distinct count of failing keys, by target and day."""
    warehouse = open_for_reading(spark, sf_dir)
    return backlog.count_failing_keys(warehouse.letters(), warehouse.catalog)


def hot_merge_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot keys in the DLQ, which suggest a stuck producer or a poison message."""
    warehouse = open_for_reading(spark, sf_dir)
    hot_keys = backlog.find_hot_keys(warehouse.letters(), warehouse.catalog)
    return hot_keys.withColumnRenamed("count", "approx_letters")


def fix_note_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count repairs applied by earlier runs, by error type, to show what producers should fix."""
    return audits.count_fix_notes(open_for_reading(spark, sf_dir).fix_log.scan())


def manual_review_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the review archive by day and reason category."""
    return audits.summarize_review_reasons(
        open_for_reading(spark, sf_dir).archive.scan()
    )


def recheck_archived_discards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview how much of the review archive is replayable with current rules and JSON repair."""
    warehouse = open_for_reading(spark, sf_dir, json_repair=True)
    return previews.preview_archive_replay(
        warehouse.archive.scan(), warehouse.catalog, warehouse.terms
    )


def reconcile_replayed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders and readings marked as replayed but missing from their target table."""
    warehouse = open_for_reading(spark, sf_dir)
    table_ids = (ORDERS, READINGS)
    return audits.find_missing_replays(
        warehouse.letters(),
        warehouse.catalog,
        table_ids,
        warehouse.stored_keys(table_ids),
    )


def reconcile_discards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find discarded dead letters that do not appear exactly once in the review archive."""
    warehouse = open_for_reading(spark, sf_dir)
    return audits.find_archive_mismatches(warehouse.letters(), warehouse.archive.scan())


def pending_queue_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count pending changes that are waiting, ready to retry or out of retries."""
    warehouse = open_for_reading(spark, sf_dir)
    return parked.status(warehouse.pending.scan(), warehouse.settings)


def pending_version_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find version gaps that block pending changes from being applied in order."""
    warehouse = open_for_reading(spark, sf_dir)
    return parked.find_version_gaps(warehouse.pending.scan(), warehouse.settings)


def releasable_pending_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pending changes that are ready and can be applied without skipping a version."""
    warehouse = open_for_reading(spark, sf_dir)
    return parked.find_releasable_changes(warehouse.pending.scan(), warehouse.settings)


def infer_error_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict error types for unlabeled and recent dead letters, training on older ones."""
    warehouse = open_for_reading(spark, sf_dir)
    return forecasts.infer_error_types(
        warehouse.letters(), warehouse.settings.now - _TYPE_HOLDOUT
    )


def predict_discard_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict discard risk for due and recently resolved dead letters, training on older ones."""
    warehouse = open_for_reading(spark, sf_dir)
    settings = warehouse.settings
    return forecasts.discard_risk(
        warehouse.letters(), settings, settings.now - _RISK_HOLDOUT
    )
