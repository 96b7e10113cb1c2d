"""The end-to-end replay job.

A run first writes every dead letter's outcome to a journal. All other writes derive from that
journal and carry the run ID, which makes them consistent and idempotent:

1. compute outcomes for the fetched dead letters and append them to the journal;
2. merge into the targets and write the side tables;
3. write the verdicts back to the queue;
4. publish the counters, which marks the run as finished.

A job that finds an unfinished run resumes it instead of starting a new one.

A failed write to a target or the outbox does not stop the run. The failure is logged in
``write_attempts``, only the affected dead letters are deferred or requeued, and the rest complete.
"""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property, partial
from threading import Lock
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lettermend.functions.sql import Sql, lit
from lettermend.operators import (
    attempts,
    decisions,
    fanout,
    merge,
    pending,
    side_tables,
    targets,
)
from lettermend.operators.decisions import decision_in
from lettermend.operators.queue import DeadLetterQueue
from lettermend.plans.counters import COUNTERS, count_outcomes, publish
from lettermend.plans.decide import decide
from lettermend.settings import SET_BASED, Settings
from lettermend.sources.catalog import Catalog
from lettermend.sources.tables import Table, WriteError
from lettermend.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

IS_MERGED = decision_in(decisions.REPLAY, decisions.FIX_AND_REPLAY)

# Maximum number of tables written concurrently.
_MAX_PARALLEL_WRITES = 8
# Several writes may fail at once, but the attempts table supports only one writer at a time.
_ATTEMPT_LOG_LOCK = Lock()


@dataclass(frozen=True)
class Run:
    """The outcomes of one replay run and the writes derived from them."""

    warehouse: Warehouse
    run_id: str
    outcomes: DataFrame
    has_ids: bool = True

    @property
    def counters(self) -> dict[str, int]:
        """The run's counters by name."""
        return {
            name: sum(row[name] for row in self._counts_by_target) for name in COUNTERS
        }

    def deliver(self) -> "Run":
        """Write the targets and side tables, and return the run updated with any write failures."""
        warehouse = self.warehouse
        outcomes_df = self.outcomes
        table_ids = self.merged_targets
        merge_tasks = [
            partial(
                self._attempt,
                "merge",
                target_id,
                attempts.is_merged_into(target_id),
                self._merge,
            )
            for target_id in table_ids
        ]
        for table_id, error in zip(
            table_ids, self._in_parallel(*merge_tasks, *self._first_writes())
        ):
            if error:
                outcomes_df = attempts.apply_merge_failure(
                    outcomes_df, table_id, error, warehouse.terms, warehouse.settings
                )
        run = (
            self
            if outcomes_df is self.outcomes
            else replace(self, outcomes=outcomes_df)
        )
        outbox_table = warehouse.settings.outbox_table
        is_requeued = decision_in(decisions.REQUEUED)
        requeue_task = partial(
            run._attempt, "publish", outbox_table, is_requeued, lambda _: run._requeue()
        )
        error, _ = self._in_parallel(requeue_task, run._archive)
        return (
            replace(run, outcomes=attempts.apply_publish_failure(outcomes_df))
            if error
            else run
        )

    def deliver_or_fail(self, merge_target: Callable[[str], None]) -> None:
        """Write the side tables and call ``merge_target`` for each target. Raise on any failure."""
        merge_tasks = [
            partial(merge_target, table_id) for table_id in self.merged_targets
        ]
        self._in_parallel(
            *merge_tasks, *self._first_writes(), self._requeue, self._archive
        )

    def publish_counters(self) -> None:
        """Publish the counters to the metrics table."""
        publish(self.warehouse, self.run_id, self.counters)
        log.info("%s finished: %s", self.run_id, self.counters)

    @property
    def merged_targets(self) -> list[str]:
        """The IDs of the target tables that the run merges into."""
        table_ids = (row.target_table for row in self._counts_by_target if row.merges)
        return [
            table_id
            for table_id in table_ids
            if self.warehouse.catalog.targets[table_id].key_field
        ]

    def rows_for(self, table_id: str) -> DataFrame:
        """Return the rows to merge into the given target."""
        target_outcomes_df = self.outcomes.filter(f"target_table = {lit(table_id)}")
        return rows_to_merge(target_outcomes_df, self.warehouse.catalog)

    @cached_property
    def _counts_by_target(self) -> list[Row]:
        flagged_df = self.outcomes.selectExpr(
            "*", f"{IS_MERGED} OR direct_merge <=> 'refused' merges"
        )
        return count_outcomes(flagged_df, "target_table", "merges").collect()

    def _in_parallel(self, *tasks: Callable[[], Any]) -> list[Any]:
        inherit_session = inheritable_thread_target(self.warehouse.spark)
        with ThreadPoolExecutor(_MAX_PARALLEL_WRITES) as pool:
            return [
                future.result()
                for future in [pool.submit(inherit_session(task)) for task in tasks]
            ]

    def _attempt(
        self,
        operation: str,
        table_id: str,
        is_affected: Sql,
        write: Callable[[str], None],
    ) -> str:
        """Attempt a write and return its error message, or "" on success.

        A failure is persisted before it is acted on, so a restarted run reuses the same result.
        """
        attempts_table = self.warehouse.attempts
        failure_id = f"{self.run_id}-{table_id}"
        if failure_commit := attempts_table.commit_of(failure_id):
            return failure_commit.note["error"]
        try:
            write(table_id)
        except (WriteError, PySparkException, Py4JJavaError) as exc:
            log.exception("%s could not write to %s", self.run_id, table_id)
            error = _error_text(exc)
            now = self.warehouse.settings.now
            failures_df = attempts.build_failure_rows(
                self.outcomes.filter(is_affected), operation, error, self.run_id, now
            )
            with _ATTEMPT_LOG_LOCK:
                attempts_table.append(failures_df, failure_id, note={"error": error})
            return error
        return ""

    def _merge(self, table_id: str) -> None:
        warehouse = self.warehouse
        source_df = self.rows_for(table_id)
        target = warehouse.catalog.targets[table_id]
        (counts,) = (
            row
            for row in self._counts_by_target
            if row.merges and row.target_table == table_id
        )
        has_partial_updates = (
            counts.replayed > 0 or warehouse.settings.merge_mode != SET_BASED
        )
        changes_df = merge.changes_by_key(source_df, target, has_partial_updates)
        columns = merge.get_present_columns(source_df, target)
        merge.merge_into(
            warehouse.target(table_id), target, changes_df, self.run_id, columns
        )

    def _first_writes(self) -> Iterator[Callable[[], object]]:
        """Yield the side-table writes that are unaffected by merge failures."""
        warehouse = self.warehouse
        outcomes_df = self.outcomes
        counters = self.counters
        settings, run_id = warehouse.settings, self.run_id
        if counters["cdc_pending_routed"]:
            yield partial(
                pending.park,
                warehouse.pending,
                outcomes_df,
                settings,
                run_id,
                self.has_ids,
            )
        if settings.fix_log_table and counters["fetched"]:
            yield partial(
                warehouse.fix_log.append,
                side_tables.build_fix_log_rows(outcomes_df),
                run_id,
            )

    def _archive(self) -> None:
        settings = self.warehouse.settings
        if settings.archive_table and self.counters["discarded"]:
            discarded_df = side_tables.archive_rows(self.outcomes, settings)
            self.warehouse.archive.append(discarded_df, self.run_id)

    def _requeue(self) -> None:
        settings = self.warehouse.settings
        if settings.retry_topic and self.counters["replayed"]:
            messages_df = side_tables.outbox_rows(self.outcomes, settings)
            self.warehouse.outbox.append(messages_df, self.run_id)


def _error_text(exc: Exception) -> str:
    """Return the error message without its stack trace, which could match unrelated error terms."""
    if not isinstance(exc, Py4JJavaError):
        return str(exc).partition("\n")[0] or type(exc).__name__
    cause = exc.java_exception
    while cause.getCause():
        cause = cause.getCause()
    return cause.toString().partition("\n")[0]


def replay(warehouse: Warehouse) -> Run:
    """Run the replay job with the warehouse's settings, or resume an interrupted run."""
    if warehouse.settings.dry_run:
        letters_df = DeadLetterQueue(warehouse.queue, warehouse.settings).fetch()
        return Run(
            warehouse, "dry-run", decide(letters_df, warehouse.catalog, warehouse.terms)
        )
    run = (find_unfinished_run(warehouse) or begin_run(warehouse)).deliver()
    # Fix-only dead letters are not replayed, so they stay due.
    verdicts_df = run.outcomes.filter(f"NOT {decision_in(decisions.FIX_ONLY)}")
    DeadLetterQueue(run.warehouse.queue, run.warehouse.settings).stamp(
        verdicts_df, run.run_id
    )
    run.publish_counters()
    return run


def begin_run(warehouse: Warehouse) -> Run:
    """Compute and journal outcomes for the due dead letters. No other table is modified yet."""
    warehouse = warehouse.at_fixed_time()
    settings = warehouse.settings
    journal = get_journal_table(warehouse)
    queue = DeadLetterQueue(warehouse.queue, settings)
    commit = journal.append(
        decide(queue.fetch(), warehouse.catalog, warehouse.terms),
        write_id=f"run-{uuid4().hex}",
        note={"settings": settings.as_mapping(), "has_ids": queue.has_ids},
    )
    return Run(warehouse, commit.write_id, journal.added_by(commit), queue.has_ids)


def find_unfinished_run(warehouse: Warehouse) -> Run | None:
    """Return the queue's latest run with its original settings if unfinished, otherwise None."""
    journal = get_journal_table(warehouse)
    commit = journal.latest()
    if commit.note is None or warehouse.metrics.commit_of(commit.write_id):
        return None
    log.warning(
        "%s did not finish; completing it under its own settings", commit.write_id
    )
    restored_warehouse = warehouse.using(Settings.load(commit.note["settings"]))
    return Run(
        restored_warehouse,
        commit.write_id,
        journal.added_by(commit),
        commit.note["has_ids"],
    )


def get_journal_table(warehouse: Warehouse, name: str | None = None) -> Table:
    """Return the table of all run outcomes, clustered for data skipping in downstream writes."""
    name = name or warehouse.settings.queue_table
    return warehouse.table(f"{name}_outcomes", cluster_by=("decision", "target_table"))


def rows_to_merge(outcomes_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Build the merge source rows from accepted dead letters, each with its merge ``key``.

    Directly merged rows are partial updates, as are repaired rows unless the merge is set-based.
    """
    settings = catalog.settings
    is_repaired = decision_in(decisions.FIX_AND_REPLAY)
    source_df = targets.with_fields(outcomes_df.filter(IS_MERGED), catalog)
    if settings.fanout_fields:
        source_df = fanout.children(
            source_df, settings.fanout_fields, where=is_repaired
        )
    return source_df.selectExpr(
        "target_table",
        "dlq_id",
        "failed_timestamp",
        "payload",
        f"{merge.MERGE_KEY_VALUE} AS key",
        f"{is_repaired} AND {lit(settings.merge_mode == SET_BASED)} AS whole_row",
    )


def summarize_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return row, distinct event ID and merge counts and the oldest failure by route and target."""
    return outcomes_df.groupBy(
        "route", F.expr("coalesce(target_table, '') AS target_table")
    ).agg(
        F.count("*").alias("letters"),
        F.count_distinct("sent_id").alias("distinct_keys"),
        F.min("failed_timestamp").alias("oldest_failure"),
        F.expr(f"count_if({IS_MERGED}) AS would_merge"),
    )
