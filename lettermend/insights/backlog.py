"""Reports on the DLQ backlog, recurring failures and the outcomes of previous runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lettermend.functions.sql import lit, is_in
from lettermend.functions.temporal import to_utc_date
from lettermend.functions.text import is_blank, label, replaced, trim_whitespace
from lettermend.operators import hints, targets
from lettermend.operators.ordering import FAILURE_SORT_KEY
from lettermend.plans.counters import COUNTERS
from lettermend.settings import Settings
from lettermend.sources.catalog import Catalog

# The HyperLogLog sketch for key counts has 2**15 buckets, for a standard error of 0.6%.
_SKETCH_BITS = 15

_FIRST_LINE = "substring_index(coalesce(error_message, ''), char(10), 1)"
# Normalize error messages so that recurrences match: first line only, lowercased, numbers masked.
ERROR_SIGNATURE_SQL = replaced(f"lower({trim_whitespace(_FIRST_LINE)})", "[0-9]+", "#")


def summarize_backlog(dlq_df: DataFrame, settings: Settings) -> DataFrame:
    """Summarize unprocessed records by error type and state (due, or why a run would skip them)."""
    state = f"""CASE
        WHEN isnull(reprocessed) THEN 'no_flag'
        WHEN isnull(error_type) THEN 'no_error_type'
        WHEN {is_in("error_type", settings.skipped_error_types)} THEN 'excluded_type'
        WHEN isnull(failed_timestamp) THEN 'no_timestamp'
        WHEN failed_timestamp >= {lit(settings.due_before)} THEN 'in_grace'
        ELSE 'due' END"""
    day_ago, week_ago = (lit(settings.now - timedelta(days=days)) for days in (1, 7))
    return (
        dlq_df.filter("reprocessed IS NOT TRUE")
        .groupBy(
            F.expr(state).alias("state"),
            F.expr(label("error_type")).alias("error_type"),
        )
        .agg(
            F.count("*").alias("letters"),
            F.min("failed_timestamp").alias("oldest_failure"),
            F.expr(f"count_if(failed_timestamp < {day_ago}) AS over_1_day"),
            F.expr(f"count_if(failed_timestamp < {week_ago}) AS over_7_days"),
        )
    )


def count_daily_outcomes(dlq_df: DataFrame) -> DataFrame:
    """Rebuild daily run counters from the status columns of reprocessed records."""
    counters = ("replayed", "fixed_and_replayed", "discarded", "cdc_pending_routed")
    return (
        dlq_df.filter("reprocessed AND isnotnull(reprocessed_timestamp)")
        .groupBy(F.expr(to_utc_date("reprocessed_timestamp")).alias("run_day"))
        .agg(
            F.count("*").alias("settled"),
            *(F.expr(f"count_if({COUNTERS[name]}) AS {name}") for name in counters),
        )
        .selectExpr(
            "*",
            f"settled - {' - '.join(counters)} AS other",
            "discarded / settled AS discard_rate",
        )
    )


def compute_resolution_latency(dlq_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles of failure-to-resolution latency for each decision."""
    latency_seconds = (
        "(unix_micros(reprocessed_timestamp) - unix_micros(failed_timestamp)) / 1e6"
    )
    return (
        dlq_df.filter("reprocessed")
        .selectExpr(
            "coalesce(decision, '') AS decision", f"{latency_seconds} AS seconds"
        )
        .filter("isnotnull(seconds)")
        .groupBy("decision")
        .agg(
            F.count("*").alias("letters"),
            F.percentile_approx("seconds", [0.5, 0.95, 0.99]).alias("quantiles"),
            F.max("seconds").alias("max_seconds"),
        )
        .selectExpr(
            "decision",
            "letters",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p95_seconds",
            "quantiles[2] AS p99_seconds",
            "max_seconds",
        )
    )


def find_top_error_signatures(dlq_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent signatures per error type, with their share and an example.

    Each type's subtotal is computed in the same pass, as a null-signature row that ranks first.
    """
    signatures_df = dlq_df.selectExpr(
        f"{label('error_type')} AS error_type",
        f"{ERROR_SIGNATURE_SQL} AS signature",
        "dlq_id",
    )
    group_cols = ["error_type", "signature"]
    type_window = Window.partitionBy("error_type")
    return (
        signatures_df.groupingSets([group_cols, ["error_type"]], *group_cols)
        .agg(F.count("*").alias("letters"), F.min("dlq_id").alias("example_dlq_id"))
        .withColumn(
            "rank",
            F.row_number().over(type_window.orderBy(F.desc("letters"), "signature")),
        )
        .filter(F.col("rank") <= top_n + 1)
        .withColumn("share", F.col("letters") / F.max("letters").over(type_window))
        .filter("rank > 1")
        .selectExpr(
            "error_type",
            "rank - 1 AS position",
            "signature",
            "letters",
            "share",
            "example_dlq_id",
        )
    )


def find_requeue_loops(dlq_df: DataFrame, settings: Settings) -> DataFrame:
    """Find messages with multiple distinct failure times. Payloads are hashed before shuffling."""
    failures_df = (
        dlq_df.filter(
            f"isnotnull(failed_timestamp) AND NOT {is_blank('original_message')}"
        )
        .groupBy(
            F.unhex(F.sha2("original_message", 256)).alias("digest"), "failed_timestamp"
        )
        .agg(
            F.min("dlq_id").alias("dlq_id"),
            F.count("*").alias("letters"),
            F.expr(f"max({hints.RETRY_COUNT}) AS retries"),
            F.expr("count_if(NOT reprocessed) AS open_letters"),
        )
    )
    return (
        failures_df.groupBy("digest")
        .agg(
            F.expr(f"min({FAILURE_SORT_KEY}).dlq_id AS first_dlq_id"),
            F.count("*").alias("failures"),
            F.sum("letters").alias("letters"),
            F.min("failed_timestamp").alias("first_failure"),
            F.max("failed_timestamp").alias("last_failure"),
            F.max("retries").alias("max_retries"),
            (F.max("retries") >= settings.loop_retries).alias("looping"),
            F.sum("open_letters").alias("open_letters"),
        )
        .filter("failures > 1")
        .drop("digest")
    )


def count_failing_keys(dlq_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the record count and approximate distinct event ID count per target table and day."""
    return (
        targets.filter_with_event_id(
            dlq_df.filter("isnotnull(failed_timestamp)"), catalog
        )
        .groupBy(
            "target_table", F.expr(to_utc_date("failed_timestamp")).alias("failure_day")
        )
        .agg(
            F.count("*").alias("letters"),
            F.hll_sketch_estimate(F.hll_sketch_agg("event_id", _SKETCH_BITS)).alias(
                "approx_keys"
            ),
        )
    )


def find_hot_keys(
    dlq_df: DataFrame, catalog: Catalog, share_denominator: int = 500
) -> DataFrame:
    """Find event IDs in at least ``1 / share_denominator`` of keyed records, using exact counts."""
    counts_df = (
        targets.filter_with_event_id(dlq_df, catalog)
        .groupBy("target_table", "event_id")
        .count()
    )
    return counts_df.filter(
        F.col("count") * share_denominator >= counts_df.select(F.sum("count")).scalar()
    )
