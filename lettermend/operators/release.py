"""Apply pending CDC events to their target tables in version order.

For each key, processing stops at the first change that is not ready, follows a version gap, or
cannot be applied. Each change depends only on its predecessor, so no loop is needed: all changes
are evaluated in parallel, and the earliest blocker sets the cutoff for its key.
No single task holds all the changes for a key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lettermend.functions import json_values
from lettermend.functions.sql import Sql, column, lit
from lettermend.operators import merge, targets, validation
from lettermend.operators.frames import with_columns_once, prepare_for_skew_join
from lettermend.settings import Settings
from lettermend.sources.catalog import Catalog, TargetTable
from lettermend.sources.scratch import materialize
from lettermend.sources.tables import Table

KEY_COLUMNS = ["target_table", "merge_key_value"]
APPLIED = "APPLIED"
SUPERSEDED = "SUPERSEDED"

_SORT_KEY = "struct(version, pending_key)"
# Predecessor lookups partition each key's versions into buckets of size 2 ** _RUN_BITS.
_RUN_BITS = 12


def get_versioned_changes(pending_df: DataFrame, settings: Settings) -> DataFrame:
    """Return changes that have a key and a ``version``, with fully qualified target names."""
    return (
        pending_df.dropna(subset=["merge_key_value", "event_version"])
        .withColumn(
            "target_table", F.expr(targets.qualify_table_name("target_table", settings))
        )
        .withColumnRenamed("event_version", "version")
    )


def is_exhausted(settings: Settings) -> Sql:
    """Build a predicate for changes that have reached their retry limit."""
    return f"retry_count >= coalesce(max_retry_count, {settings.max_retries})"


def is_ready(settings: Settings) -> Sql:
    """Build a predicate for pending changes that are due and have retries remaining."""
    is_due = f"next_retry_at <= {lit(settings.now)}"
    return f"status = 'PENDING' AND NOT {is_exhausted(settings)} AND {is_due}"


def resolve_changes(
    pending_df: DataFrame, catalog: Catalog, stored_keys: DataFrame
) -> DataFrame:
    """Return newly resolved changes with their ``resolution``, ``effect`` and ``payload``.

    A change is superseded if the same or a later version is resolved before it. Otherwise it is
    applied as a delete or as an upsert of the fields in its payload. An upsert missing required
    fields needs an existing row, either in ``stored_keys`` or from the preceding change.
    """
    changes_df = materialize(
        _with_effects(get_versioned_changes(pending_df, catalog.settings), catalog)
    )
    deduplicated_df = materialize(_first_change_per_version(changes_df))
    not_ready_df = changes_df.filter("status = 'PENDING' AND NOT ready")
    blocker_dfs = (
        not_ready_df,
        _find_version_gaps(changes_df),
        _find_inapplicable_changes(deduplicated_df, stored_keys),
    )
    not_ready_keys_df, gap_keys_df, inapplicable_keys_df = (
        df.selectExpr(*KEY_COLUMNS, f"{_SORT_KEY} AS place") for df in blocker_dfs
    )
    cutoffs_df = (
        not_ready_keys_df.union(gap_keys_df)
        .union(inapplicable_keys_df)
        .groupBy(*KEY_COLUMNS)
        .agg(F.min("place").alias("stop"))
    )
    return (
        changes_df.filter("status = 'PENDING'")
        .join(prepare_for_skew_join(cutoffs_df), KEY_COLUMNS, "left")
        .filter(f"isnotnull(target_table) AND (isnull(stop) OR {_SORT_KEY} < stop)")
        .join(
            deduplicated_df.selectExpr("pending_key", f"{lit(APPLIED)} resolution"),
            "pending_key",
            "left",
        )
        .fillna(SUPERSEDED, ["resolution"])
        .select(
            "pending_key", *KEY_COLUMNS, "version", "resolution", "effect", "payload"
        )
    )


def apply(
    table: Table, target: TargetTable, applied_df: DataFrame, write_id: str
) -> None:
    """Merge applied changes into one target, skipping upserts that precede a key's last delete."""
    if target.key_field is None:
        return
    deletes = applied_df.filter("effect = 'delete'").groupBy("merge_key_value")
    deletes = deletes.agg(F.max("version").alias("deleted_at"))
    upserts_df = (
        applied_df.join(prepare_for_skew_join(deletes), "merge_key_value", "left")
        .filter("isnull(deleted_at) OR version > deleted_at")
        .selectExpr("payload", "version", "false AS whole_row")
    )
    typed_key = (
        f"try_cast(merge_key_value AS {target.key_field.spark_type.simpleString()})"
    )
    deleted_keys_df = deletes.selectExpr(f"{typed_key} AS {column(target.merge_key)}")
    changes_df = merge.changes_by_key(upserts_df, target, place="version")
    merge.merge_into(
        table, target, changes_df, write_id, columns=(), deleted=deleted_keys_df
    )


def record_resolutions(
    table: Table, resolved_df: DataFrame, settings: Settings, write_id: str
) -> None:
    """Record resolutions, count a retry for other ready changes, and mark exhausted ones MANUAL."""
    now = lit(settings.now)
    ready_condition = is_ready(settings)
    exhausted_condition = f"status = 'PENDING' AND {is_exhausted(settings)}"

    def update_where(df: DataFrame, condition: Sql, **assignments: Sql) -> DataFrame:
        return df.withColumns(
            {
                name: F.expr(f"IF({condition}, {value}, {name})")
                for name, value in assignments.items()
            }
        )

    def apply_resolutions(existing_df: DataFrame) -> DataFrame:
        outcomes_df = resolved_df.selectExpr("pending_key", "resolution AS __outcome")
        df = existing_df.join(outcomes_df, "pending_key", "left")
        df = update_where(df, ready_condition, last_attempt_at=now, updated_at=now)
        resolved_values = {
            "status": "'RESOLVED'",
            "resolution": "__outcome",
            "resolved_at": now,
        }
        df = update_where(df, "isnotnull(__outcome)", **resolved_values)
        df = update_where(df, ready_condition, retry_count="retry_count + 1")
        manual_values = {
            "status": "'MANUAL'",
            "manual_reason": "'max_retries_exceeded'",
            "updated_at": now,
        }
        return update_where(df, exhausted_condition, **manual_values).select(
            *map(column, existing_df.columns)
        )

    table.update(
        apply_resolutions, write_id, among=f"{ready_condition} OR {exhausted_condition}"
    )


def _with_effects(changes_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add each ready change's ``effect``: delete, upsert, update, or null if inapplicable."""
    is_upsert = "ready AND operation IN ('INSERT', 'UPDATE') AND isnotnull(fields)"
    parsed_payload = json_values.parse_object("payload_json")
    keyed_payload = json_values.with_member(
        parsed_payload, "merge_key", json_values.to_json_string("merge_key_value")
    )
    enriched_df = targets.with_fields(changes_df.drop("merge_key"), catalog).selectExpr(
        "*", f"coalesce({is_ready(catalog.settings)}, false) AS ready"
    )
    parsed_df = with_columns_once(
        enriched_df, payload=f"IF({is_upsert}, {keyed_payload}, NULL)"
    )
    bad_fields = f"IF({validation.has_valid_merge_key()}, {validation.bad_fields(catalog)}, NULL)"
    effect = """CASE
        WHEN ready AND operation = 'DELETE' AND isnotnull(fields) THEN 'delete'
        WHEN size(bad_fields) = 0 THEN 'upsert'
        WHEN forall(bad_fields, name -> isnull(payload[name])) THEN 'update' END"""
    return with_columns_once(parsed_df, bad_fields=bad_fields).selectExpr(
        "pending_key",
        *KEY_COLUMNS,
        "version",
        "status",
        "ready",
        "payload",
        f"{effect} AS effect",
    )


def _first_change_per_version(changes_df: DataFrame) -> DataFrame:
    """Return the first pending change per key and version, excluding superseded versions."""
    resolved_by_key = changes_df.filter("status = 'RESOLVED'").groupBy(*KEY_COLUMNS)
    return (
        changes_df.filter("status = 'PENDING'")
        .groupBy(*KEY_COLUMNS, "version")
        .agg(
            F.min("pending_key").alias("pending_key"),
            F.expr("min_by(effect, pending_key) effect"),
        )
        .join(
            prepare_for_skew_join(
                resolved_by_key.agg(F.max("version").alias("reached"))
            ),
            KEY_COLUMNS,
            "left",
        )
        .filter("isnull(reached) OR version > reached")
    )


def _find_version_gaps(changes_df: DataFrame) -> DataFrame:
    """Return, per key, the position of each missing version that directly follows a known one."""
    versions_df = changes_df.select(*KEY_COLUMNS, "version").distinct()
    next_versions_df = versions_df.selectExpr(
        *KEY_COLUMNS, "try_add(version, 1) AS version", "'' AS pending_key"
    )
    return next_versions_df.dropna().join(
        versions_df, [*KEY_COLUMNS, "version"], "left_anti"
    )


def _find_inapplicable_changes(
    deduplicated_df: DataFrame, stored_keys: DataFrame
) -> DataFrame:
    """Return changes with a null ``effect`` and updates that would match no target row."""
    bucketed_df = deduplicated_df.withColumn("run", F.shiftright("version", _RUN_BITS))
    bucket_ends_df = bucketed_df.groupBy(*KEY_COLUMNS, "run").agg(
        F.max_by("effect", "version").alias("effect")
    )
    prev_bucket_effect = (
        F.lag("effect")
        .over(Window.partitionBy(*KEY_COLUMNS).orderBy("run"))
        .alias("carried")
    )
    existing_keys_df = (
        stored_keys.distinct().toDF(*KEY_COLUMNS).withColumn("initial", F.lit("upsert"))
    )
    bucket_starts_df = bucket_ends_df.select(
        *KEY_COLUMNS, "run", prev_bucket_effect
    ).join(existing_keys_df, KEY_COLUMNS, "left")
    prev_effect = F.lag("effect").over(
        Window.partitionBy(*KEY_COLUMNS, "run").orderBy("version")
    )
    return (
        bucketed_df.join(bucket_starts_df, [*KEY_COLUMNS, "run"])
        .withColumn(
            "before", F.coalesce(prev_effect, "carried", "initial", F.lit("delete"))
        )
        .filter("isnull(effect) OR effect = 'update' AND before = 'delete'")
    )
