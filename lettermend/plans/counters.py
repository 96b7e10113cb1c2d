"""Compute run counters and publish them as monitoring metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions.sql import typed_literal, lit
from lettermend.operators import decisions
from lettermend.operators.decisions import decision_in
from lettermend.sources.warehouse import Warehouse

# The outcome predicate for each counter. Every discard is archived, so three counters are equal;
# they are all kept because dashboards and alerts use all three names.
COUNTERS = {
    "fetched": "true",
    "fixed_only": decision_in(decisions.FIX_ONLY),
    "replayed": decision_in(decisions.REPLAY, decisions.REQUEUED),
    "fixed_and_replayed": decision_in(decisions.FIX_AND_REPLAY),
    "discarded": decision_in(decisions.DISCARD),
    "discarded_routed_to_manual": decision_in(decisions.DISCARD),
    "manual_intervention_routed": decision_in(decisions.DISCARD),
    "cdc_pending_routed": decision_in(decisions.CDC_PENDING),
    "merge_failed": "isnotnull(merge_error) OR direct_merge <> 'stored'",
    "failed": decision_in(decisions.RETRY_PENDING),
}


def count_outcomes(outcomes_df: DataFrame, *group_columns: str) -> DataFrame:
    """Compute all counters, grouped by the given columns."""
    return outcomes_df.groupBy(*group_columns).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in COUNTERS.items()
        )
    )


def publish(warehouse: Warehouse, run_id: str, counters: Mapping[str, int]) -> None:
    """Append a run's final counters and failure flag to the metrics table."""
    metrics = [
        {"type": "user_counter", "name": name, "value": count}
        for name, count in counters.items()
    ]
    metrics.append({"type": "is_failed", "value": min(counters["failed"], 1)})
    metrics_array = typed_literal(
        metrics, "array<struct<type:string,name:string,value:bigint>>"
    )
    metrics_df = warehouse.spark.range(1, numPartitions=1).selectExpr(
        f"{lit(run_id)} AS job_id",
        f"{lit(warehouse.settings.job_name)} AS job_name",
        f"{lit(warehouse.settings.now)} AS point_time",
        f"inline({metrics_array}) AS (metric_type, metric_name, metric_value)",
    )
    warehouse.metrics.append(metrics_df, run_id)
