"""End-to-end runs of the replay job in each of its modes."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lettermend.functions.sql import column, lit
from lettermend.operators import decisions, fetch, hints
from lettermend.operators.frames import prepare_for_skew_join
from lettermend.operators.payloads import PAYLOAD_JSON
from lettermend.plans.counters import count_outcomes
from lettermend.plans.replay import (
    Run,
    begin_run,
    replay,
    rows_to_merge,
    summarize_outcomes,
)
from lettermend.queries import deployment
from lettermend.queries.deployment import open_for_reading, open_for_writing
from lettermend.settings import PER_MESSAGE
from lettermend.sources.tables import Table
from lettermend.sources.warehouse import Warehouse

# The target table if the original payload was parseable; null on every other route.
ROUTED_TARGET_EXPR = (
    "IF(route IN ('direct', 'repair'), target_table, NULL) AS target_table"
)

_ROW_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def replay_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all due dead letters and return each one's route and final status."""
    return _get_updated_letters(replay(open_for_writing(spark, sf_dir))).selectExpr(
        "dlq_id",
        "route",
        ROUTED_TARGET_EXPR,
        "decision",
        "reprocessed",
        "retry_count",
        "fix_applied",
        "discard_reason",
    )


def replay_per_message(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay each dead letter as a partial update and return counters by table name."""
    run = replay(
        open_for_writing(
            spark,
            sf_dir,
            merge_mode=PER_MESSAGE,
            field_patterns=deployment.EVENT_ID_RULE,
        )
    )
    return count_outcomes(run.outcomes.fillna({"table_name": ""}), "table_name").select(
        "table_name",
        "fetched",
        "cdc_pending_routed",
        "failed",
        "replayed",
        "fixed_and_replayed",
        "discarded",
        "manual_intervention_routed",
    )


def replay_fix_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair and log without merging, and return each payload before and after repair."""
    is_fix_only = decisions.decision_in(decisions.FIX_ONLY)
    return replay(open_for_writing(spark, sf_dir, fix_only=True)).outcomes.selectExpr(
        "dlq_id",
        "route",
        "decision",
        "IF(route = 'repair', original_json, NULL) AS original_json",
        f"IF({is_fix_only}, {PAYLOAD_JSON}, NULL) AS fixed_message",
        f"IF({is_fix_only}, fix_applied, NULL) AS fixes_applied",
    )


def replay_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate all due dead letters without writing, and summarize by route and target."""
    return summarize_outcomes(
        replay(open_for_reading(spark, sf_dir, dry_run=True)).outcomes
    )


def replay_launch_for_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the 1000 oldest dead letters for one table name, using scheduler-style arguments."""
    launch_args = {
        "table-name": "order_events",
        "limit": "1000",
        "max-records": "5000",
        "fix-only": "false",
    }
    run = replay(open_for_writing(spark, sf_dir, **launch_args))
    batch = fetch.with_position(
        _get_updated_letters(run), run.warehouse.settings.run_size
    )
    return batch.select("dlq_id", "position", "route", "reprocessed")


def replay_with_json_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay with JSON repair enabled and report whether each unparseable message was recovered."""
    return replay(
        open_for_writing(spark, sf_dir, json_repair=True)
    ).outcomes.selectExpr(
        "dlq_id",
        "route",
        "IF(route = 'recover', isnotnull(payload), NULL) AS recovered",
        "decision",
    )


def replay_without_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the DLQ table that has no ID or verdict columns and return the updated table."""
    run = replay(open_for_writing(spark, sf_dir, queue_table=deployment.PLAIN_QUEUE))
    return run.warehouse.queue.read()


def replay_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a crash before the DLQ status update, rerun, and count output rows per message."""
    warehouse = open_for_writing(spark, sf_dir)
    begin_run(warehouse).deliver()
    run = replay(warehouse)

    updated_pending = warehouse.pending.read().filter(
        f"updated_at = {lit(warehouse.settings.now)}"
    )
    stored_rows = (
        warehouse.outbox.read().selectExpr("dlq_id", "'outbox' AS found_in"),
        updated_pending.selectExpr(
            "source_dlq_row_id AS dlq_id", "'pending' AS found_in"
        ),
        warehouse.archive.read().selectExpr("*", "'archive' AS found_in"),
    )
    row_counts = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            stored_rows,
        )
        .groupBy("dlq_id")
        .pivot("found_in", ["outbox", "pending", "archive"])
        .count()
    )
    return (
        _get_updated_letters(run)
        .join(row_counts, "dlq_id", "left")
        .selectExpr(
            "dlq_id",
            "coalesce(outbox, 0) AS outbox_rows",
            f"isnotnull(pending) AND {decisions.decision_in(decisions.CDC_PENDING)} AS parked",
            "reprocessed",
            "retry_count",
            "decision",
            "coalesce(archive, 0) AS archive_rows",
        )
    )


def replay_final_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all due dead letters and return every target table row as JSON, with its key."""
    warehouse = replay(open_for_writing(spark, sf_dir)).warehouse
    tables = (
        warehouse.target(table_id)
        .read()
        .select(
            F.lit(table_id).alias("target_table"),
            F.expr(
                f"string({column(target.merge_key) if target.key_field else 'NULL'}) AS event_id"
            ),
            F.to_json(F.struct("*"), _ROW_JSON_OPTIONS).alias("row_json"),
        )
        for table_id, target in warehouse.catalog.targets.items()
    )
    return reduce(DataFrame.union, tables)


def replay_with_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay with fan-out enabled and return each dead letter's outcome and stored row count."""
    run = replay(
        open_for_writing(spark, sf_dir, fanout_fields=deployment.FANOUT_FIELDS)
    )
    catalog = run.warehouse.catalog
    stored_keys = prepare_for_skew_join(
        run.warehouse.stored_keys(catalog.targets).distinct()
    )
    stored_counts = (
        rows_to_merge(run.outcomes, catalog)
        .join(stored_keys, ["target_table", "key"], "left_semi")
        .groupBy("dlq_id")
        .count()
    )
    return run.outcomes.join(stored_counts, "dlq_id", "left").selectExpr(
        "dlq_id",
        "route",
        "target_table",
        "decision",
        "coalesce(count, 0) AS target_rows",
        "fix_applied",
        "discard_reason",
    )


def replay_run_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row of counters from a dry run over all due dead letters."""
    return count_outcomes(
        replay(open_for_reading(spark, sf_dir, dry_run=True)).outcomes
    )


def repair_refused_merges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the error and repair result for each outage dead letter that its target rejects."""
    outcomes = replay(open_for_reading(spark, sf_dir, dry_run=True)).outcomes
    # Filter on error type first to exclude most dead letters before they are parsed.
    rejected = outcomes.filter(hints.error_type_in(hints.INSERT_FAILED)).filter(
        "isnotnull(refusal)"
    )
    return rejected.selectExpr(
        "dlq_id",
        "refusal.bad_field",
        "refusal.message AS refusal",
        f"{PAYLOAD_JSON} AS payload_json",
        "decision",
    )


def replay_successive_runs(warehouses: Iterable[Warehouse]) -> DataFrame:
    """Replay once on each view of a warehouse and return the outcome per run and dead letter.

    ``merge_failed`` indicates whether the write to the target table failed. ``failure_reason``
    identifies the target or outbox write failure that changed the decision.
    """
    write_failed = f"merge_failed OR route = 'requeue' AND {decisions.decision_in(decisions.RETRY_PENDING)}"
    reports = (
        _get_updated_letters(replay(warehouse), "merge_error").selectExpr(
            f"{run_no} AS run_no",
            "dlq_id",
            "route",
            "decision",
            "retry_count",
            "isnotnull(merge_error) AS merge_failed",
            f"IF({write_failed}, substring_index(discard_reason, ':', 1), NULL) AS failure_reason",
        )
        for run_no, warehouse in enumerate(warehouses, start=1)
    )
    return reduce(DataFrame.union, reports)


def compare_partition_counts(
    warehouse: Warehouse, tables: Mapping[str, Table]
) -> DataFrame:
    """Replay all due dead letters and return row counts per table partition before and after.

    Tables are partitioned by day and optionally by ``reprocessed``. Null values are reported as "".
    """

    def count_partition_rows(label: str) -> Iterator[DataFrame]:
        for name, table in tables.items():
            counts = table.partition_sizes()
            (day_column,) = set(counts.columns) - {"reprocessed", "rows"}
            flag_expr = "reprocessed" if "reprocessed" in counts.columns else "''"
            yield counts.selectExpr(
                f"{lit(name)} AS stored_table",
                f"coalesce({column(day_column)}, '') AS partition_day",
                f"coalesce({flag_expr}, '') AS partition_flag",
                f"{lit(label)} AS moment",
                "rows",
            )

    counts_before = list(count_partition_rows("rows_before"))
    replay(warehouse)
    return (
        reduce(DataFrame.union, [*counts_before, *count_partition_rows("rows_after")])
        .groupBy("stored_table", "partition_day", "partition_flag")
        .pivot("moment", ["rows_before", "rows_after"])
        .sum("rows")
        .fillna(0)
    )


def _get_updated_letters(run: Run, *extra_columns: str) -> DataFrame:
    """Return the current DLQ rows for the run's dead letters, with their route and target."""
    routes = run.outcomes.select("dlq_id", "route", "target_table", *extra_columns)
    return run.warehouse.letters().join(routes, "dlq_id")
