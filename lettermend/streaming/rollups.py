"""Streaming rollups of series, counts, bursts and incidents that stay exact with late data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lettermend.functions.sql import is_in
from lettermend.functions.temporal import get_window_index, window_start
from lettermend.insights import monitoring
from lettermend.operators import hints
from lettermend.operators.queue import COMPOSITE_IDENTITY
from lettermend.sources.warehouse import KEY_BUCKET, Warehouse
from lettermend.streaming import batches

# Output tables maintained by these jobs.
COUNTER_SERIES = "counter_series"
ALERT_WINDOWS = "alert_windows"
ALERT_INCIDENTS = "alert_incidents"
FAILURE_COUNTS = "failure_counts"
FAILURE_BURSTS = "failure_bursts"

BURST_GAP_SECONDS = 600
_HOUR_SECONDS = 3600
_PERIOD_HOURS = 72
_HOUR = get_window_index("window_start", _HOUR_SECONDS)


def track_counter_series(
    points: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the dashboard time series in the ``counter_series`` table."""

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        series = monitoring.align_series(
            batch_df, monitoring.DASHBOARD_COUNTERS, monitoring.DASHBOARD_WINDOW_SECONDS
        )
        _refresh_windows(
            warehouse, COUNTER_SERIES, series, _compute_series_totals, write_id
        )

    return batches.start(points, warehouse, COUNTER_SERIES, process_batch, interval)


def track_alert_incidents(
    points: DataFrame,
    warehouse: Warehouse,
    threshold: float,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain incidents for the manual-review alert in the ``alert_incidents`` table."""

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        series = monitoring.align_series(
            batch_df,
            [monitoring.MANUAL_REVIEW_COUNTER],
            monitoring.ALERT_WINDOW_SECONDS,
        )
        _refresh_windows(
            warehouse, ALERT_WINDOWS, series, _compute_series_totals, write_id
        )
        firing_df = (
            warehouse.table(ALERT_WINDOWS).read().filter(F.col("total") > threshold)
        )
        warehouse.table(ALERT_INCIDENTS).update(
            lambda _: monitoring.group_alerts_into_incidents(firing_df), write_id
        )

    return batches.start(points, warehouse, ALERT_INCIDENTS, process_batch, interval)


def track_failure_counts(
    letters: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count dead letters and distinct failures by hour and error class in ``failure_counts``."""
    failures_df = letters.filter("isnotnull(failed_timestamp)").selectExpr(
        f"{window_start('failed_timestamp', _HOUR_SECONDS)} AS window_start",
        f"coalesce({hints.error_class(warehouse.terms)}, 'other') AS error_class",
        f"unhex({COMPOSITE_IDENTITY}) AS identity",
    )

    def count_failures(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("window_start", "error_class").agg(
            F.sum("count").alias("letters"),
            F.count_distinct("identity").alias("failures"),
        )

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        partials_df = batch_df.groupBy(*batch_df.columns).count()
        _refresh_windows(
            warehouse, FAILURE_COUNTS, partials_df, count_failures, write_id
        )

    return batches.start(
        failures_df, warehouse, FAILURE_COUNTS, process_batch, interval
    )


def track_failure_bursts(
    letters: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each ingest job's failures into bursts in the ``failure_bursts`` table.

    Failures within one session gap always belong to the same burst, so they are pre-aggregated
    into tumbling windows of that length. This bounds the session window's input by the time range,
    even for a job with a very high failure volume.
    """
    window_index = F.expr(get_window_index("first_failure", BURST_GAP_SECONDS))
    span_seconds = "(unix_micros(last_failure) - unix_micros(first_failure)) * 0.000001"
    gap_duration = F.make_interval(secs=F.expr(f"{span_seconds} + {BURST_GAP_SECONDS}"))
    burst_window = F.session_window("first_failure", gap_duration)

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        spans_df = _merge_failure_spans(batch_df, window_index)
        partition_by = {KEY_BUCKET: warehouse.bucket_of("pipeline_job_id")}
        warehouse.table(
            FAILURE_BURSTS, spans_df.schema, partition_by=partition_by
        ).update(
            lambda existing_df: _merge_failure_spans(
                existing_df.unionByName(spans_df), burst_window
            ),
            write_id,
            keys=batch_df.select("pipeline_job_id"),
        )

    failures_df = letters.dropna(
        subset=["pipeline_job_id", "failed_timestamp"]
    ).selectExpr(
        "pipeline_job_id",
        "failed_timestamp AS first_failure",
        "failed_timestamp AS last_failure",
        "1L AS letters",
    )
    return batches.start(
        failures_df, warehouse, FAILURE_BURSTS, process_batch, interval
    )


def _merge_failure_spans(spans_df: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans_df.groupBy("pipeline_job_id", group_key.alias("group"))
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("letters").alias("letters"),
        )
        .drop("group")
    )


def _compute_series_totals(series: DataFrame) -> DataFrame:
    return monitoring.sum_series(monitoring.aggregate_peaks(series))


def _refresh_windows(
    warehouse: Warehouse,
    table_name: str,
    partials_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    write_id: str,
) -> None:
    """Append a batch's partial aggregates to a log table and recompute the affected hours from it.

    The log and result tables are partitioned by period, so a batch never lists other partitions.
    """
    partition_by = {
        "period": get_window_index("window_start", _PERIOD_HOURS * _HOUR_SECONDS)
    }
    log_table = warehouse.table(
        f"{table_name}_partials", partition_by=partition_by, cluster_by=["hour"]
    )
    appended_df = log_table.added_by(
        log_table.append(partials_df.selectExpr("*", f"{_HOUR} AS hour"), write_id)
    )
    hours = [row.hour for row in appended_df.select("hour").distinct().collect()]
    periods = {hour // _PERIOD_HOURS for hour in hours}
    recomputed_df = aggregate(
        log_table.within("period", periods).read().filter(is_in("hour", hours))
    )
    warehouse.table(table_name, recomputed_df.schema, partition_by=partition_by).within(
        "period", periods
    ).update(
        lambda existing_df: existing_df.filter(
            f"NOT {is_in(_HOUR, hours)}"
        ).unionByName(recomputed_df),
        write_id,
    )
