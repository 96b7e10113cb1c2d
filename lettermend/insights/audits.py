"""Report on the archive and fix log, and reconcile DLQ status columns with stored data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lettermend.functions import json_values
from lettermend.functions.sql import let
from lettermend.functions.temporal import to_utc_date
from lettermend.functions.text import label, trim_whitespace
from lettermend.operators import decisions, targets
from lettermend.operators.frames import with_columns_once
from lettermend.operators.payloads import EVENT_ID
from lettermend.operators.repair.keys import sanitize_id
from lettermend.operators.side_tables import AUTOMATIC_PREFIX, REASON_CATEGORY
from lettermend.sources.catalog import Catalog


def find_missing_replays(
    dlq_df: DataFrame,
    catalog: Catalog,
    table_ids: Sequence[str],
    stored_keys: DataFrame,
) -> DataFrame:
    """Return event IDs that are marked as replayed but missing from the given target tables."""
    is_replayed = decisions.decision_in(decisions.REPLAY, decisions.FIX_AND_REPLAY)
    replayed_df = targets.filter_with_target(
        dlq_df.filter(f"reprocessed AND {is_replayed}"), catalog
    )
    sanitized_id = sanitize_id(json_values.to_text("sent_id"))
    repaired_key = let(
        "sent_id",
        json_values.canonical("original_message", EVENT_ID),
        f"IF({json_values.is_string('sent_id')}, {sanitized_id}, NULL)",
    )
    return (
        with_columns_once(
            replayed_df.filter(F.col("target_table").isin(*table_ids)), key=repaired_key
        )
        .filter("key <> ''")
        .groupBy("target_table", "key")
        .agg(
            F.count("*").alias("letters"),
            F.max("reprocessed_timestamp").alias("last_replayed"),
        )
        .join(stored_keys.distinct(), ["target_table", "key"], "left_anti")
        .withColumnRenamed("key", EVENT_ID)
    )


def find_archive_mismatches(dlq_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Return (message, error type) groups whose discard count differs from the archive count."""
    discarded_df = dlq_df.filter(decisions.decision_in(decisions.DISCARD)).select(
        _hash_text("original_message"), "error_type", "dlq_id"
    )
    archive_hashes_df = archive_df.select(
        _hash_text("raw_original_message"), "error_type"
    )
    return (
        discarded_df.unionByName(archive_hashes_df, allowMissingColumns=True)
        .groupBy("digest", "error_type")
        .agg(
            F.min("dlq_id").alias("first_dlq_id"),
            F.count("dlq_id").alias("discards"),
            F.count_if(F.isnull("dlq_id")).alias("archived"),
        )
        .filter("discards > 0 AND discards <> archived")
        .selectExpr(
            "first_dlq_id",
            "error_type",
            "discards",
            "archived",
            "IF(archived < discards, 'lost', 'doubled') AS finding",
        )
    )


def summarize_review_reasons(archive_df: DataFrame) -> DataFrame:
    """Count archived rows and distinct messages by day, reason category and ``automatic`` flag."""
    return (
        archive_df.filter("isnotnull(created_at)")
        .groupBy(
            F.expr(to_utc_date("created_at")).alias("review_day"),
            F.expr(REASON_CATEGORY).alias("family"),
            F.col("reason")
            .startswith(AUTOMATIC_PREFIX)
            .eqNullSafe(True)
            .alias("automatic"),
        )
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct(_hash_text("raw_original_message")).alias("messages"),
        )
    )


def count_fix_notes(fix_log_df: DataFrame) -> DataFrame:
    """Count distinct fix log rows by error type and fix note."""
    note_prefix = trim_whitespace("substring_index(piece, ':', 1)")
    note_prefixes = f"transform(split(fixes_applied, ','), piece -> {note_prefix})"
    notes = f"array_remove(array_distinct({note_prefixes}), '')"
    deduplicated_df = fix_log_df.select(
        _hash_text(F.to_json(F.struct("*"))),
        F.expr(label("error_type")).alias("error_type"),
        "fixes_applied",
    ).distinct()
    return (
        deduplicated_df.selectExpr("error_type", f"explode({notes}) AS note")
        .groupBy("error_type", "note")
        .agg(F.count("*").alias("results"))
        .join(deduplicated_df.groupBy("error_type").count(), "error_type")
        .selectExpr("error_type", "note", "results", "results / count AS share")
    )


def _hash_text(text: Column | str) -> Column:
    """Hash text with SHA-256 to avoid shuffling long strings."""
    return F.unhex(F.sha2(text, 256)).alias("digest")
