"""Dashboard time series and alerts built from the metric points of running jobs.

Each point holds a counter's cumulative value. Series are *aligned* by taking each job's maximum per
window before summing across jobs, so duplicate and late-arriving points do not distort totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions.temporal import window_start

DASHBOARD_WINDOW_SECONDS = 180
ALERT_WINDOW_SECONDS = 300

MANUAL_REVIEW_COUNTER = "discarded_routed_to_manual"
# Counters shown on the dashboard: throughput first, then exceptions.
EXCEPTION_COUNTERS = (
    MANUAL_REVIEW_COUNTER,
    "cdc_pending_routed",
    "merge_failed",
    "failed",
)
DASHBOARD_COUNTERS = (
    "fetched",
    "replayed",
    "fixed_and_replayed",
    "fixed_only",
    *EXCEPTION_COUNTERS,
)
# These counters should sum to the number of fetched records.
OUTCOME_COUNTERS = (
    "replayed",
    "fixed_and_replayed",
    "fixed_only",
    "discarded",
    "cdc_pending_routed",
    "failed",
)


def align_series(
    points_df: DataFrame, counters: Sequence[str], window_seconds: int
) -> DataFrame:
    """Align the given counters to windows, keeping each job's maximum value as ``peak``."""
    counters_df = points_df.filter(
        "metric_type = 'user_counter' AND isnotnull(metric_value)"
    )
    return aggregate_peaks(
        counters_df.filter(F.col("metric_name").isin(*counters)).selectExpr(
            "job_id",
            "metric_name",
            f"{window_start('point_time', window_seconds)} AS window_start",
            "metric_value AS peak",
        )
    )


def aggregate_peaks(windowed_df: DataFrame) -> DataFrame:
    """Return the maximum ``peak`` for each job, counter and window."""
    return windowed_df.groupBy("job_id", "metric_name", "window_start").agg(
        F.max("peak").alias("peak")
    )


def sum_series(series_df: DataFrame) -> DataFrame:
    """Sum and count the aligned series for each counter and window."""
    return series_df.groupBy("metric_name", "window_start").agg(
        F.sum("peak").alias("total"), F.count("*").alias("series_count")
    )


def counter_series(points_df: DataFrame) -> DataFrame:
    """Build the time series for the dashboard counters."""
    return sum_series(
        align_series(points_df, DASHBOARD_COUNTERS, DASHBOARD_WINDOW_SECONDS)
    )


def build_scorecards(points_df: DataFrame) -> DataFrame:
    """Return each exception counter's latest window and total, or nulls if it has no points."""
    counter_names_df = points_df.sparkSession.range(1).select(
        F.explode(F.lit(list(EXCEPTION_COUNTERS))).alias("metric_name")
    )
    return (
        sum_series(
            align_series(points_df, EXCEPTION_COUNTERS, DASHBOARD_WINDOW_SECONDS)
        )
        .unionByName(counter_names_df, allowMissingColumns=True)
        .groupBy("metric_name")
        .agg(
            F.max("window_start").alias("window_start"),
            F.max_by("total", "window_start").alias("total"),
        )
    )


def find_manual_review_alerts(points_df: DataFrame, threshold: float) -> DataFrame:
    """Return the windows in which the cumulative manual review count exceeds ``threshold``."""
    totals_df = sum_series(
        align_series(points_df, [MANUAL_REVIEW_COUNTER], ALERT_WINDOW_SECONDS)
    )
    return totals_df.filter(F.col("total") > threshold).drop("metric_name")


def group_alerts_into_incidents(alerts_df: DataFrame) -> DataFrame:
    """Group consecutive alert windows into one row per incident.

    The input has at most 288 rows per day, regardless of the number of jobs and points.
    """
    incident_window = F.session_window(
        "window_start", f"{ALERT_WINDOW_SECONDS} seconds"
    )
    return (
        alerts_df.groupBy(incident_window.alias("run"))
        .agg(F.count("*").alias("windows"), F.max("total").alias("peak"))
        .selectExpr("run.start AS opened_at", "run.end AS closed_at", "windows", "peak")
    )


def find_job_failure_alerts(
    points_df: DataFrame, job_prefix: str, threshold: float = 0.5
) -> DataFrame:
    """Return the windows in which a job whose name starts with ``job_prefix`` reported failure."""
    return (
        points_df.filter(F.col("job_name").startswith(job_prefix))
        .filter(
            (F.col("metric_type") == "is_failed") & (F.col("metric_value") > threshold)
        )
        .groupBy(
            F.expr(window_start("point_time", ALERT_WINDOW_SECONDS)).alias(
                "window_start"
            )
        )
        .agg(
            F.max("metric_value").alias("peak"),
            F.count_distinct("job_id").alias("failed_jobs"),
        )
    )


def summarize_runs(points_df: DataFrame, job_prefix: str) -> DataFrame:
    """Return each run's time range, final counters, unaccounted record count and failure status."""
    counters = ("fetched", *OUTCOME_COUNTERS)
    counter_name_expr = "IF(metric_type = 'user_counter' AND isnotnull(metric_value), metric_name, NULL)"
    final_value_exprs = (
        f"""coalesce(max(struct(point_time, metric_value))
            FILTER (WHERE counter = '{name}').metric_value, 0) AS {name}"""
        for name in counters
    )
    return (
        points_df.filter(F.col("job_name").startswith(job_prefix))
        .withColumn("counter", F.expr(counter_name_expr))
        .groupBy("job_id")
        .agg(
            F.min("point_time").alias("first_point"),
            F.max("point_time").alias("last_point"),
            *map(F.expr, final_value_exprs),
            F.expr(
                "count_if(metric_type = 'is_failed' AND metric_value > 0) > 0 AS job_failed"
            ),
        )
        .selectExpr(
            "* EXCEPT (job_failed)",
            f"{' - '.join(counters)} AS unaccounted",
            "job_failed",
        )
    )
