"""Streaming replay of dead letters."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lettermend.operators import fetch, merge, targets, validation
from lettermend.operators.ordering import FAILURE_ORDER
from lettermend.plans.decide import decide
from lettermend.plans.replay import Run, get_journal_table
from lettermend.settings import Settings
from lettermend.sources.scratch import staged
from lettermend.sources.warehouse import Warehouse
from lettermend.streaming import batches
from lettermend.streaming.late import merge_in_order


def start_replay_stream(
    letters: DataFrame,
    warehouse: Warehouse,
    name: str = "arrivals",
    interval: str | None = None,
) -> StreamingQuery:
    """Run the replay job on each micro-batch of dead letters.

    Input files cannot be marked as reprocessed, so each dead letter's outcome is recorded in the
    ``<name>_outcomes`` journal. The final target state matches a single batch run over all input.
    Because dead letters are not redelivered, a failed write stops the stream, and the batch is
    retried on restart.
    """
    catalog = warehouse.catalog
    journal = get_journal_table(warehouse, name)

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        metadata = {"settings": warehouse.at_fixed_time().settings.as_mapping()}
        commit = journal.append(batch_df, write_id, metadata)
        pinned_warehouse = warehouse.using(Settings.load(commit.note["settings"]))
        run = Run(pinned_warehouse, write_id, journal.added_by(commit))
        run.deliver_or_fail(
            lambda table_id: merge_in_order(
                warehouse, name, table_id, run.rows_for(table_id), write_id
            )
        )
        run.publish_counters()

    outcomes_df = decide(_taken(letters, warehouse.settings), catalog, warehouse.terms)
    return batches.start(outcomes_df, warehouse, name, process_batch, interval)


def start_upsert_stream(
    letters: DataFrame,
    warehouse: Warehouse,
    table_id: str,
    columns: Collection[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert valid dead letters into a target, keeping the latest per key in failure order.

    The latest record sets all of ``columns``. They are listed explicitly so that the result does
    not depend on micro-batch boundaries.
    """
    catalog = warehouse.catalog
    name = f"{table_id}_arrivals"

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        with staged(batch_df) as staged_df:
            merge_in_order(warehouse, name, table_id, staged_df, write_id, columns)

    target_letters_df = targets.filter_by_target(
        _taken(letters, warehouse.settings), catalog, table_id
    )
    valid_df = validation.storable(target_letters_df, catalog).selectExpr(
        f"{merge.MERGE_KEY_VALUE} AS key",
        "payload",
        "true AS whole_row",
        *FAILURE_ORDER,
    )
    return batches.start(valid_df, warehouse, name, process_batch, interval)


def _taken(letters: DataFrame, settings: Settings) -> DataFrame:
    """Filter to the dead letters that the stream should process.

    If ``as_of`` is set, keep those due at that time. Otherwise ignore the grace period, because
    the stream would never see a skipped record again.
    """
    condition = (
        fetch.is_due(settings) if settings.as_of else fetch.is_eligible(settings)
    )
    return letters.filter(condition)
