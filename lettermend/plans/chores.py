"""Standalone jobs that each run a single step of a replay.

Each job filters to its own dead letters before applying the batch limit, so repeated runs drain
them regardless of how many others are due. Like a full replay, it journals its batch before
writing.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions import json_values
from lettermend.functions.sql import lit
from lettermend.operators import (
    attempts,
    decisions,
    hints,
    merge,
    payloads,
    pending,
    release,
    routing,
    side_tables,
    targets,
    validation,
)
from lettermend.operators.decisions import decision_in, verdict, with_verdict
from lettermend.operators.frames import with_columns_once, spread
from lettermend.operators.ordering import FAILURE_ORDER, FAILURE_SORT_KEY
from lettermend.operators.queue import DeadLetterQueue
from lettermend.operators.repair import chain, hygiene, scalars
from lettermend.operators.repair.rule import apply_rules
from lettermend.plans.decide import undeliverable_verdict
from lettermend.settings import Settings
from lettermend.sources.catalog import Catalog
from lettermend.sources.tables import Table
from lettermend.sources.warehouse import Warehouse

# Target schema metadata used while evaluating dead letters. Not needed in the journal.
_SCHEMA_COLUMNS = ("fields", "scopes", "suspects", "wanted_names")


@dataclass(frozen=True)
class JobContext:
    """Read and write helpers for one job, sharing a single write ID."""

    warehouse: Warehouse
    queue: DeadLetterQueue
    journal: Table
    write_id: str

    @property
    def settings(self) -> Settings:
        """The settings the job started with."""
        return self.warehouse.settings

    def due(self, unstamped: bool = False) -> DataFrame:
        """Return the dead letters that are due for processing.

        Jobs that leave rows without a verdict set ``unstamped`` to skip those already journaled.
        """
        letters_df = self.queue.due()
        if unstamped and self.journal.exists():
            return letters_df.join(
                self.journal.read().select("dlq_id"), "dlq_id", "left_anti"
            )
        return letters_df

    def take(self, letters_df: DataFrame) -> DataFrame:
        """Journal and return the oldest rows up to the batch limit. A restart reuses the batch."""
        return self.record(
            lambda: self.queue.limited(letters_df.drop(*_SCHEMA_COLUMNS))
        )

    def record(self, build_batch: Callable[[], DataFrame]) -> DataFrame:
        """Return the job's batch, building and journaling it only if not already committed."""
        commit = self.journal.commit_of(self.write_id)
        metadata = {"settings": self.settings.as_mapping()}
        return self.journal.added_by(
            commit or self.journal.append(build_batch(), self.write_id, metadata)
        )

    def routed(self, unstamped: bool = False) -> DataFrame:
        """Return the due dead letters with the route and verdict of their matching guard."""
        return routing.route(
            spread(self.due(unstamped)), self.warehouse.terms, self.settings
        )

    def unguarded(self, letters_df: DataFrame) -> DataFrame:
        """Return the dead letters that match no routing guard."""
        with_guard_df = routing.with_guard(
            letters_df, self.warehouse.terms, self.settings
        )
        return with_guard_df.filter("isnull(guard)")

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored."""
        return table.added_by(table.append(df, self.write_id))

    def archive(self, outcomes_df: DataFrame) -> DataFrame:
        """Append the discarded dead letters to the archive table."""
        archive_df = side_tables.archive_rows(outcomes_df, self.settings)
        return self.append(self.warehouse.archive, archive_df)

    def merge(
        self,
        table_id: str,
        df: DataFrame,
        whole: bool,
        columns: Collection[str] | None = None,
    ) -> None:
        """Upsert valid dead letters into a target as full rows or partial updates."""
        table = self.warehouse.target(table_id)
        target = self.warehouse.catalog.targets[table_id]
        changes_df = merge.changes_by_key(
            df.withColumn("whole_row", F.lit(whole)), target, not whole
        )
        merge.merge_into(
            table, target, changes_df, self.write_id, columns if whole else ()
        )

    def stamp(self, verdicts_df: DataFrame) -> None:
        """Write verdicts back to the queue."""
        self.queue.stamp(verdicts_df, self.write_id)


@contextmanager
def started(name: str, warehouse: Warehouse) -> Iterator[JobContext]:
    """Start the named job, or resume an interrupted run with its original settings."""
    journal = warehouse.table(f"{warehouse.settings.queue_table}_{name}")
    last_commit = journal.latest()
    write_id = f"{name}-{uuid4().hex}"
    if last_commit.note:
        warehouse = warehouse.using(Settings.load(last_commit.note["settings"]))
        write_id = last_commit.write_id
    warehouse = warehouse.at_fixed_time()
    yield JobContext(
        warehouse,
        DeadLetterQueue(warehouse.queue, warehouse.settings),
        journal,
        write_id,
    )
    journal.mark(note=None)


def archive_guarded(warehouse: Warehouse) -> None:
    """Archive each poison pill and policy-routed dead letter for review, exactly once."""
    with started("archive-guarded", warehouse) as job:
        job.archive(
            job.take(job.routed(unstamped=True).filter(decision_in(decisions.DISCARD)))
        )


def discard_undeliverable(warehouse: Warehouse) -> DataFrame:
    """Archive and discard the dead letters that match no guard and lack a payload or a target.

    Transport failures without a payload are left for a full run to decode. Returns the verdicts
    joined with the archived rows.
    """
    with started("discard-undeliverable", warehouse) as job:
        checked_df = with_columns_once(
            targets.with_target(job.unguarded(spread(job.due())), warehouse.catalog),
            has_payload=json_values.is_json_object("original_message"),
        )
        discarded_df = job.take(
            with_verdict(checked_df, undeliverable_verdict("has_payload", job.settings))
            .filter(
                "isnotnull(decision) AND (has_payload OR NOT error_class <=> 'transport')"
            )
            .selectExpr("*", "IF(has_payload, 'no_target', 'unparsed') AS route")
        )
        archived_df = job.archive(discarded_df)
        job.stamp(discarded_df)
    return discarded_df.select("dlq_id", *decisions.VERDICT_COLUMNS).join(
        archived_df, "dlq_id"
    )


def requeue(warehouse: Warehouse) -> DataFrame:
    """Write dead letters with transient failures to the outbox and return their messages."""
    with started("requeue", warehouse) as job:
        requeued_df = job.take(job.routed().filter("route = 'requeue'"))
        messages_df = job.append(
            warehouse.outbox, side_tables.outbox_rows(requeued_df, job.settings)
        )
        job.stamp(requeued_df)
    return messages_df


def park_changes(warehouse: Warehouse) -> None:
    """Move conflicting and out-of-order CDC events to the pending table."""
    with started("park-changes", warehouse) as job:
        changes_df = job.take(job.routed().filter("route = 'cdc'"))
        parsed_df = with_columns_once(
            changes_df, payload=json_values.parse_object("original_message")
        )
        pending.park(
            warehouse.pending, parsed_df, job.settings, job.write_id, job.queue.has_ids
        )
        job.stamp(changes_df)


def apply_changes(warehouse: Warehouse) -> None:
    """Apply pending CDC events that are next in order and record each ready event's resolution."""
    with started("apply-changes", warehouse) as job:
        catalog = job.warehouse.catalog
        settings = job.settings
        stored_keys = warehouse.stored_keys(catalog.targets)
        resolutions_df = job.record(
            lambda: release.resolve_changes(
                warehouse.pending.scan(), catalog, stored_keys
            )
        )
        applied_df = resolutions_df.filter(f"resolution = {lit(release.APPLIED)}")
        for (table_id,) in applied_df.select("target_table").distinct().collect():
            target_changes_df = applied_df.filter(f"target_table = {lit(table_id)}")
            release.apply(
                warehouse.target(table_id),
                catalog.targets[table_id],
                target_changes_df,
                job.write_id,
            )
        release.record_resolutions(
            warehouse.pending, resolutions_df, settings, job.write_id
        )


def log_sanitized(warehouse: Warehouse) -> None:
    """Log each due payload once, before and after sanitization.

    Sanitization is the only repair that does not need a target schema.
    """
    with started("log-sanitized", warehouse) as job:
        parsed_df = job.take(
            payloads.with_payload_json(spread(job.due(unstamped=True)))
        )
        outcomes_df = with_verdict(
            parsed_df.withColumnRenamed("payload_json", "original_json"),
            verdict(decisions.FIX_ONLY, lit(hygiene.SANITIZED_NOTE)),
        )
        sanitized_json = json_values.strip_invalid_characters("original_json")
        job.append(
            warehouse.fix_log,
            side_tables.build_fix_log_rows(outcomes_df, sanitized_json),
        )


def update_verdicts_from_attempts(warehouse: Warehouse) -> None:
    """Update each open dead letter's verdict from its latest write attempt, once per ``as_of``."""
    settings = warehouse.at_fixed_time().settings
    verdicts_df = attempts.get_latest_verdicts(
        warehouse.attempts.scan(), warehouse.letters()
    )
    DeadLetterQueue(warehouse.queue, settings).stamp(
        verdicts_df, f"attempts-{settings.now:%Y%m%dT%H%M%S%f}"
    )


def merge_storable(warehouse: Warehouse, table_id: str, whole_rows: bool) -> None:
    """Upsert a target's due, valid dead letters exactly once, as full rows or partial updates."""
    with started(
        f"merge-{'rows' if whole_rows else 'patches'}-{table_id}", warehouse
    ) as job:
        letters_df = targets.filter_by_target(
            job.due(unstamped=True), warehouse.catalog, table_id
        )
        valid_df = validation.storable(letters_df, warehouse.catalog)
        job.merge(
            table_id, job.take(valid_df.select("payload", *FAILURE_ORDER)), whole_rows
        )


def merge_after_outage(warehouse: Warehouse, table_id: str) -> None:
    """Upsert a target's valid dead letters that failed due to an outage and mark them replayed."""
    catalog = warehouse.catalog
    with started(f"merge-after-outage-{table_id}", warehouse) as job:
        outage_failures_df = job.unguarded(job.due()).filter("operational")
        valid_df = validation.storable(
            targets.filter_by_target(outage_failures_df, catalog, table_id), catalog
        )
        batch_df = job.take(valid_df.select("payload", *FAILURE_ORDER))
        job.merge(table_id, batch_df, whole=False)
        job.stamp(
            with_verdict(
                batch_df, verdict(decisions.REPLAY, lit(decisions.DIRECT_MERGE_FIX))
            )
        )


def merge_with_quarantine(warehouse: Warehouse, table_id: str) -> DataFrame:
    """Upsert a target's valid dead letters and mark them replayed.

    Invalid ones stay open without blocking the rest. Returns each dead letter's ``key``,
    ``outcome`` and ``bad_fields``.
    """
    catalog = warehouse.catalog
    with started(f"merge-or-quarantine-{table_id}", warehouse) as job:
        letters_df = targets.filter_by_target(
            job.due(unstamped=True), catalog, table_id
        )
        bad_fields = f"sort_array({validation.bad_fields(catalog)})"
        validated_df = job.take(
            with_columns_once(
                letters_df, key=merge.MERGE_KEY_VALUE, bad_fields=bad_fields
            ).selectExpr(
                "key",
                "bad_fields",
                "payload",
                f"size(bad_fields) = 0 AND {validation.has_valid_merge_key()} AS storable",
                *FAILURE_ORDER,
            )
        )
        valid_df = validated_df.filter("storable")
        job.merge(table_id, valid_df, whole=True)
        job.stamp(with_verdict(valid_df, verdict(decisions.REPLAY, "''")))

    latest_df = valid_df.groupBy("key").agg(
        F.expr(f"max({FAILURE_SORT_KEY}).dlq_id AS winner")
    )
    return validated_df.join(
        latest_df.select("winner"), F.expr("dlq_id = winner"), "left"
    ).selectExpr(
        "dlq_id",
        "key",
        """CASE WHEN NOT storable THEN 'quarantined' WHEN isnull(winner) THEN 'superseded'
            ELSE 'merged' END AS outcome""",
        "bad_fields",
    )


def replay_conversion_failures(
    warehouse: Warehouse, table_id: str, columns: Collection[str] | None = None
) -> None:
    """Replay a target's type-conversion failures with string coercion as the only repair.

    Dead letters that have unknown fields or still cannot be stored are archived instead.
    ``columns`` specifies which columns are set from the latest accepted dead letter per key.
    """
    with started(f"replay-conversions-{table_id}", warehouse) as job:
        has_retries_left = f"{hints.RETRY_COUNT} < {job.settings.max_retries}"
        failures_df = job.due(unstamped=True).filter(
            hints.error_type_in(*scalars.CONVERSION_ERRORS)
        )
        letters_df = targets.filter_by_target(
            failures_df.filter(has_retries_left), warehouse.catalog, table_id
        )
        outcomes_df = job.take(_coerce_and_decide(letters_df, warehouse.catalog))
        job.archive(outcomes_df)
        accepted_df = outcomes_df.filter(decision_in(decisions.FIX_AND_REPLAY))
        job.merge(table_id, accepted_df, whole=True, columns=columns)


def _coerce_and_decide(letters_df: DataFrame, catalog: Catalog) -> DataFrame:
    coerced_df = with_columns_once(
        apply_rules(
            chain.with_suspects(letters_df, catalog), [scalars.COERCE_OR_NULL_STRINGS]
        ),
        unknown=hygiene.UNKNOWN_FIELD_NAMES,
        errors=chain.remaining_errors(catalog),
    )
    notes = "array_join(notes, ',')"
    verdict_expr = f"""CASE
        WHEN size(unknown) > 0
            THEN {verdict(decisions.DISCARD, notes, hygiene.unknown_fields_note("unknown"))}
        WHEN size(errors) > 0
            THEN {verdict(decisions.DISCARD, notes, validation.format_reason("errors"))}
        ELSE {verdict(decisions.FIX_AND_REPLAY, notes)} END"""
    return with_verdict(coerced_df, verdict_expr).withColumn("route", F.lit("repair"))
