"""Upsert payloads into a target table by its merge key.

Each source row is either a *patch* (partial update) or a *whole row*. Patches are applied in
failure order, each setting only the fields it contains. The latest whole row per key is then
applied as one batch, which sets the same columns for all keys and writes null for missing values.
Unless specified explicitly, these are the columns present in any of those latest rows.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions import field_types, json_values
from lettermend.functions.sql import Sql, column, let, lit
from lettermend.operators import payloads, stored_schemas, targets
from lettermend.operators.frames import with_columns_once
from lettermend.operators.ordering import FAILURE_ORDER, FAILURE_SORT_KEY
from lettermend.sources.catalog import Catalog, Field, TargetTable
from lettermend.sources.scratch import staged
from lettermend.sources.tables import Table, WriteError

# The merge key of a letter with a resolved target, as a string, or null if missing.
MERGE_KEY_VALUE = payloads.to_key("payload[merge_key]")


def upsert(
    existing: DataFrame, changes: DataFrame, key: str, assignments: Mapping[str, Sql]
) -> DataFrame:
    """Return the result of a MERGE of ``changes``, unique by ``key``, into the existing rows.

    ``assignments`` maps column names to expressions over the ``old`` and ``new`` rows; for inserts,
    every column of ``old`` is null. Unassigned columns keep their value.

    This uses a left join plus an anti join instead of a full outer join, because adaptive query
    execution can only split skewed partitions in the former when many existing rows share a key.
    """
    new = changes.alias("new")
    new_key = f"new.{column(key)}"
    join_condition = F.expr(f"old.{column(key)} = {new_key}")
    select_exprs = []
    for name in existing.columns:
        value = f"old.{column(name)}"
        if name in assignments:
            value = f"IF(isnull({new_key}), {value}, {assignments[name]})"
        select_exprs.append(f"{value} AS {column(name)}")

    updated = existing.alias("old").join(new, join_condition, "left")
    existing_keys = existing.selectExpr(column(key)).distinct().alias("old")
    null_row = F.lit(None).cast(existing.schema).alias("old")
    inserted = new.join(existing_keys, join_condition, "left_anti").select(
        "*", null_row
    )
    return updated.selectExpr(*select_exprs).union(inserted.selectExpr(*select_exprs))


def merge_into(
    table: Table,
    target: TargetTable,
    changes: DataFrame,
    write_id: str,
    columns: Collection[str] | None = None,
    deleted: DataFrame | None = None,
) -> None:
    """Merge the result of ``changes_by_key`` into the target table.

    ``columns`` specifies the columns that whole rows set, instead of inferring them from the rows.
    Existing rows whose keys are in ``deleted`` are removed first.
    """
    if target.key_field is None or table.commit_of(write_id):
        return
    if conflicts := stored_schemas.describe_schema_conflicts(
        table.stored_schema(), target
    ):
        raise WriteError(
            f"{target.table_id} is not stored as the catalog says: {conflicts}"
        )
    key = target.merge_key
    with staged(changes) as staged_changes:
        assignments = build_assignments(staged_changes, target, columns)
        keys = staged_changes.selectExpr(column(key))

        def apply_changes(existing: DataFrame) -> DataFrame:
            if deleted is not None:
                existing = existing.join(deleted, key, "left_anti").select(
                    *map(column, existing.columns)
                )
            return upsert(existing, staged_changes, key, assignments)

        table.update(
            apply_changes, write_id, keys if deleted is None else keys.union(deleted)
        )


def changes_by_key(
    df: DataFrame,
    target: TargetTable,
    has_patches: bool = True,
    place: Sql = FAILURE_SORT_KEY,
) -> DataFrame:
    """Return one typed row per key, with the column names set by its whole row and its patches.

    Input rows must be valid for the target and have ``payload`` and ``whole_row``; ``place`` is
    their sort key. Every aggregate is a ``max_by``, so hot keys are reduced before the shuffle.
    """
    patch_entries = ", ".join(
        f"{name}, max_by(payload[{name}], "
        f"IF(NOT whole_row AND isnotnull(payload[{name}]), {place}, NULL))"
        for name in (lit(field.name) for field in target.fields if has_patches)
    )
    patch = f"map({patch_entries})::map<string,string>"
    key = to_spark_value(target.key_field, f"payload[{lit(target.merge_key)}]")
    per_key = df.groupBy(F.expr(key).alias("key")).agg(
        F.expr(f"max_by(payload, IF(whole_row, {place}, NULL)) AS last_row"),
        F.expr(f"map_filter({patch}, (name, value) -> isnotnull(value)) AS patch"),
    )
    typed_columns = [
        f"{to_spark_value(field, f'latest[{index}]')} AS {column(field.name)}"
        for index, field in enumerate(target.fields)
    ]
    latest = f"transform({_field_names(target)}, name -> coalesce(last_row[name], patch[name]))"
    return with_columns_once(per_key, latest=latest).selectExpr(
        *typed_columns,
        f"array_intersect(map_keys(last_row), {_field_names(target)}) AS __held",
        "map_keys(patch) AS __patched",
    )


def build_assignments(
    changes: DataFrame, target: TargetTable, columns: Collection[str] | None = None
) -> dict[str, Sql]:
    """Build the ``upsert`` assignment expression for each target column."""
    if columns is None:
        columns = [
            name
            for (name,) in changes.selectExpr("explode(__held)").distinct().collect()
        ]
    whole_row_columns = {target.merge_key, *columns}
    return {
        field.name: _assignment(field.name, whole_row_columns)
        for field in target.fields
    }


def get_present_columns(df: DataFrame, target: TargetTable) -> set[str]:
    """Return the target columns present in any whole row, not just the latest per key."""
    names = f"explode(array_intersect(map_keys(payload), {_field_names(target)}))"
    return {
        name
        for (name,) in df.filter("whole_row").selectExpr(names).distinct().collect()
    }


def compact_changes(df: DataFrame, target: TargetTable) -> DataFrame:
    """Drop superseded changes without altering the merge result, even if later changes are added.

    For each ``key``, this keeps the latest whole row and the latest patch of each field.
    """
    key = lit(target.merge_key)
    names = f"IF(whole_row, array(''), array_intersect(map_keys(payload), {_field_names(target)}))"
    pruned_payload = f"IF(whole_row, payload, map_filter(payload, (other, held) -> other IN (name, {key})))"
    latest = F.max_by(
        F.struct(F.expr(pruned_payload).alias("payload"), *FAILURE_ORDER),
        F.expr(FAILURE_SORT_KEY),
    )
    grouped = df.selectExpr("*", f"explode({names}) AS name").groupBy(
        "key", "whole_row", "name"
    )
    return grouped.agg(latest.alias("last")).select("key", "whole_row", "last.*")


def to_spark_value(field: Field, value: Sql) -> Sql:
    """Convert a validated JSON value to its field's Spark type, including arrays and records."""
    if field.repeated:
        elements = json_values.items(value, is_value=True)
        converted = (
            f"transform({elements}, item -> {_convert_single_value(field, 'item')})"
        )
    else:
        converted = _convert_single_value(field, value)
    return f"IF({value} <> 'null', {converted}, NULL)"


def get_latest_per_key(letters: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the latest letter for each target table and event ID.

    Each row has the payload restricted to schema fields, and the number of superseded letters.
    """
    aggregated = (
        targets.filter_with_event_id(letters, catalog)
        .groupBy("target_table", "event_id")
        .agg(
            F.max(F.struct("failed_timestamp", "dlq_id", "original_message")).alias(
                "last"
            ),
            (F.count("*") - 1).alias("superseded"),
        )
    )
    latest = targets.with_fields(
        payloads.with_payload(aggregated.select("*", "last.*")), catalog
    )
    pruned_payload = "map_filter(payload, (name, value) -> exists(fields, field -> field.name = name))"
    return latest.selectExpr(
        "target_table",
        "event_id",
        "dlq_id",
        "failed_timestamp",
        f"{json_values.to_json_object(pruned_payload)} AS payload_json",
        "superseded",
    )


def _convert_single_value(field: Field, value: Sql) -> Sql:
    if not field.children:
        return field_types.stored(field.type, value)
    struct_args = ", ".join(
        f"{lit(child.name)}, {to_spark_value(child, f'record[{lit(child.name)}]')}"
        for child in field.children
    )
    return let(
        "record",
        json_values.parse_object(value, is_value=True),
        f"named_struct({struct_args})",
    )


def _field_names(target: TargetTable) -> Sql:
    return f"array({', '.join(lit(field.name) for field in target.fields)})"


def _assignment(name: str, whole_row_columns: set[str]) -> Sql:
    old = f"old.{column(name)}"
    new = f"new.{column(name)}"
    patched_value = f"IF(array_contains(new.__patched, {lit(name)}), {new}, {old})"
    if name not in whole_row_columns:
        return patched_value
    whole_row_value = f"IF(array_contains(new.__held, {lit(name)}), {new}, NULL)"
    return f"IF(isnull(new.__held), {patched_value}, {whole_row_value})"
