"""Dry-run previews of merges and archive replays. No tables are modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions.sql import column, lit, struct
from lettermend.operators import merge, validation
from lettermend.operators.frames import with_columns_once
from lettermend.operators.side_tables import REASON_CATEGORY
from lettermend.plans.decide import decide
from lettermend.sources.catalog import Catalog, TargetTable
from lettermend.sources.scratch import materialize
from lettermend.sources.terms import ErrorTerms


def preview_merge_impact(
    dlq_df: DataFrame, catalog: Catalog, stored_keys: DataFrame
) -> DataFrame:
    """Count the inserts and updates that merging the valid records would make in each target table.

    ``stored_keys`` has a ``target_table`` and ``key`` for every stored row. Both sides are unioned
    and counted per key in one aggregation, which avoids join skew from hot keys.
    """
    validated_df = with_columns_once(dlq_df, storable=validation.is_storable(catalog))
    incoming_df = validated_df.selectExpr(
        "target_table",
        f"IF(storable, {merge.MERGE_KEY_VALUE}, NULL) AS key",
        "true AS is_letter",
    )
    key_counts_df = (
        incoming_df.unionByName(stored_keys.withColumn("is_letter", F.lit(False)))
        .groupBy("target_table", "key")
        .agg(
            F.expr("count_if(is_letter) AS letters"),
            F.expr("count_if(NOT is_letter) AS rows"),
        )
    )
    is_incoming_key = "isnotnull(key) AND letters > 0"
    return key_counts_df.groupBy(F.col("target_table").alias("table_id")).agg(
        F.expr("sum(letters) AS letters"),
        F.expr(f"sum(IF({is_incoming_key}, letters, 0)) AS storable"),
        F.expr(f"count_if({is_incoming_key} AND rows = 0) AS inserted_keys"),
        F.expr(f"count_if({is_incoming_key} AND rows > 0) AS updated_keys"),
        F.expr(f"sum(IF({is_incoming_key}, rows, 0)) AS updated_rows"),
    )


def column_changes(
    target_df: DataFrame, rows: DataFrame, target: TargetTable
) -> DataFrame:
    """Count the stored values per column that merging ``rows`` would keep, fill, change or clear.

    Note that a set-based merge sets a column to null wherever the incoming record omits it.
    """
    changes_df = materialize(merge.changes_by_key(rows, target))
    assignments = merge.build_assignments(changes_df, target)
    effects = []
    for field in target.fields:
        old_value = f"old.{column(field.name)}"
        new_value = assignments[field.name]
        effect = f"""CASE WHEN {old_value} <=> {new_value} THEN 'kept' WHEN isnull({old_value}) THEN 'filled'
            WHEN isnull({new_value}) THEN 'cleared' ELSE 'changed' END"""
        effects.append(struct(field_name=lit(field.name), effect=effect))
    merge_key = column(target.merge_key)
    return (
        target_df.alias("old")
        .join(changes_df.alias("new"), F.expr(f"old.{merge_key} = new.{merge_key}"))
        .selectExpr(f"inline(array({', '.join(effects)}))")
        .groupBy("field_name")
        .pivot("effect", ["kept", "filled", "changed", "cleared"])
        .count()
        .fillna(0)
    )


def preview_archive_replay(
    archive_df: DataFrame, catalog: Catalog, terms: ErrorTerms
) -> DataFrame:
    """Count archived rows by reason category and their decision under current rules and schemas.

    The archive does not store IDs, retry counts or error details, so each row is evaluated as a
    first failure at the time it was archived.
    """
    dlq_df = archive_df.selectExpr(
        "string(monotonically_increasing_id()) AS dlq_id",
        "raw_original_message AS original_message",
        "error_type",
        "error_message",
        "string(NULL) AS error_details",
        "created_at AS failed_timestamp",
        "0L AS retry_count",
        "target_table AS table_name",
        f"{REASON_CATEGORY} AS family",
    )
    outcomes_df = decide(dlq_df, catalog, terms, "family")
    return outcomes_df.groupBy("family", "decision").agg(F.count("*").alias("reviews"))
