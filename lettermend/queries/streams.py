"""Streaming jobs that run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from lettermend.operators import decisions
from lettermend.plans.replay import get_journal_table
from lettermend.queries import deployment
from lettermend.queries.deployment import open_for_writing
from lettermend.queries.runs import ROUTED_TARGET_EXPR
from lettermend.sources import layouts
from lettermend.sources.warehouse import Warehouse
from lettermend.streaming import replay, rollups
from lettermend.streaming.batches import arrivals


def stream_counter_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update and return the dashboard's counter time series from the metrics file stream."""
    warehouse = open_for_writing(spark, sf_dir)
    rollups.track_counter_series(
        _read_metrics_stream(warehouse), warehouse
    ).awaitTermination()
    return warehouse.table(rollups.COUNTER_SERIES).read().drop("series_count")


def stream_alert_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update and return manual review alert incidents from the metrics file stream."""
    warehouse = open_for_writing(spark, sf_dir)
    threshold = deployment.MANUAL_REVIEW_THRESHOLD
    rollups.track_alert_incidents(
        _read_metrics_stream(warehouse), warehouse, threshold
    ).awaitTermination()
    return warehouse.table(rollups.ALERT_INCIDENTS).read()


def stream_failure_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track hourly dead letter and distinct failure counts by class from the DLQ file stream."""
    warehouse = open_for_writing(spark, sf_dir)
    rollups.track_failure_counts(
        _read_letters_stream(warehouse), warehouse
    ).awaitTermination()
    return warehouse.table(rollups.FAILURE_COUNTS).read()


def stream_failure_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update and return each ingest job's failure bursts from the DLQ file stream."""
    warehouse = open_for_writing(spark, sf_dir)
    rollups.track_failure_bursts(
        _read_letters_stream(warehouse), warehouse
    ).awaitTermination()
    return warehouse.table(rollups.FAILURE_BURSTS).read()


def run_streaming_replay(letters: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replay a stream of dead letters and return the stored outcome of each one that was due."""
    stream_name = "arrivals"
    replay.start_replay_stream(letters, warehouse, stream_name).awaitTermination()
    reprocessed_expr = (
        f"NOT {decisions.decision_in(decisions.RETRY_PENDING)} AS reprocessed"
    )
    outcomes = get_journal_table(warehouse, stream_name).read()
    return outcomes.selectExpr(
        "dlq_id", "route", ROUTED_TARGET_EXPR, "decision", reprocessed_expr
    )


def run_streaming_readings_upsert(
    letters: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert valid readings from a stream of dead letters and return the table."""
    table_id = deployment.READINGS
    columns = deployment.READING_COLUMNS
    replay.start_upsert_stream(letters, warehouse, table_id, columns).awaitTermination()
    return warehouse.target(table_id).scan()


def _read_metrics_stream(warehouse: Warehouse) -> DataFrame:
    return arrivals(
        warehouse.spark, warehouse.metrics.source, layouts.JOB_METRICS_SCHEMA
    )


def _read_letters_stream(warehouse: Warehouse) -> DataFrame:
    return arrivals(warehouse.spark, warehouse.queue.source, layouts.LETTERS_SCHEMA)
