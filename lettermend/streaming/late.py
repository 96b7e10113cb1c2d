"""Merge late-arriving rows as if the whole stream were a single batch in failure order."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from lettermend.operators import merge
from lettermend.operators.ordering import FAILURE_ORDER
from lettermend.sources.warehouse import KEY_BUCKET, Warehouse


def merge_in_order(
    warehouse: Warehouse,
    stream_name: str,
    table_id: str,
    batch_df: DataFrame,
    write_id: str,
    columns: Collection[str] | None = None,
) -> None:
    """Merge a micro-batch into the target, along with earlier changes still in effect for its keys.

    Compacted changes are stored in a per-stream state table bucketed by key. That table grows with
    the number of keys rather than dead letters, and each batch reads only the buckets for its keys.

    Unless ``columns`` is given, full-row changes set every column seen in any full row so far. In
    the rare case that a batch introduces a new column, all keys are therefore merged again.
    """
    target = warehouse.catalog.targets[table_id]
    incoming_df = batch_df.select("key", "whole_row", "payload", *FAILURE_ORDER)
    partition_by = {KEY_BUCKET: warehouse.bucket_of("key")}
    state_table = warehouse.table(
        f"{stream_name}_{table_id}_standing",
        incoming_df.schema,
        partition_by=partition_by,
    )

    if not (commit := state_table.commit_of(write_id)):
        last_commit = state_table.latest()
        previous_cols = set(
            last_commit.note["columns"] if last_commit.note else columns or ()
        )
        write_cols = (
            previous_cols | merge.get_present_columns(incoming_df, target)
            if columns is None
            else set(columns)
        )
        buckets = (
            incoming_df.selectExpr(
                (last_commit.partition_by or partition_by)[KEY_BUCKET]
            )
            .distinct()
            .collect()
        )
        commit = state_table.within(
            KEY_BUCKET, [bucket for (bucket,) in buckets]
        ).update(
            lambda existing_df: merge.compact_changes(
                existing_df.unionByName(incoming_df), target
            ),
            write_id,
            note={
                "columns": sorted(write_cols),
                "widened": write_cols != previous_cols,
            },
        )

    if commit.note["widened"]:
        state_df = state_table.read()
    else:
        state_df = state_table.added_by(commit).join(
            incoming_df.select("key").distinct(), "key", "left_semi"
        )
    changes_df = merge.changes_by_key(state_df, target)
    merge.merge_into(
        warehouse.target(table_id), target, changes_df, write_id, commit.note["columns"]
    )
