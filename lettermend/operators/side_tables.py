"""Build review archive, fix log and retry outbox rows from dead letter outcomes."""

from pyspark.sql import DataFrame

from lettermend.functions import json_values
from lettermend.functions.sql import Sql, lit
from lettermend.functions.text import truncate_text, first_match
from lettermend.operators import decisions, hints
from lettermend.operators.payloads import PAYLOAD_JSON, RAW_MESSAGE_NAME
from lettermend.operators.repair.rule import NEEDS_REVIEW_PREFIX
from lettermend.operators.routing import MANUAL_PREFIX
from lettermend.settings import Settings

AUTOMATIC_PREFIX = "auto_manual_from_discard:"
# The archived reason with the automatic prefix and trailing details stripped.
REASON_CATEGORY = first_match(
    "coalesce(reason, '')", f"^(?:{AUTOMATIC_PREFIX})?([^:;]*)", 1
)

_IS_FLAGGED_BY_REPAIR = f"startswith(discard_reason, {lit(NEEDS_REVIEW_PREFIX)})"
# On these routes a missing message is archived as JSON null.
_POLICY_ROUTES = "('publish_failed', 'observability', 'decorator', 'manual')"
# On these routes ``original_json`` holds the unmodified message, so there is no need to reparse it.
_INTACT_ROUTES = "('direct', 'repair')"


def archive_rows(outcomes_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one archive row per discarded dead letter, with its ``dlq_id`` for tracing.

    Rows flagged for review during repair use their repaired payload and resolved target table.
    Discards that no rule flagged for review are also archived, marked with ``AUTOMATIC_PREFIX``.
    """
    is_manual_review = f"startswith(discard_reason, {lit(MANUAL_PREFIX)})"
    raw_text = json_values.to_json_string("coalesce(original_message, 'None')")
    original_json = json_values.canonical("original_message")
    if "original_json" in outcomes_df.columns:
        original_json = f"coalesce(IF(route IN {_INTACT_ROUTES}, original_json, NULL), {original_json})"
    message = f"""CASE
        WHEN isnull(original_message) AND NOT {is_manual_review} THEN '{{}}'
        WHEN isnull(original_message) AND route IN {_POLICY_ROUTES} THEN 'null'
        ELSE coalesce({original_json}, {json_values.wrapped_in(RAW_MESSAGE_NAME, raw_text)}) END"""
    table = "table_name"
    if "payload" in outcomes_df.columns:
        message = f"IF({_IS_FLAGGED_BY_REPAIR}, {PAYLOAD_JSON}, {message})"
        table = f"IF({_IS_FLAGGED_BY_REPAIR}, target_table, {table})"
    automatic_reason = (
        f"concat({lit(AUTOMATIC_PREFIX)}, {truncate_text('discard_reason', 500)})"
    )
    return outcomes_df.filter(decisions.decision_in(decisions.DISCARD)).selectExpr(
        "original_message AS raw_original_message",
        f"{message} AS fixed_message",
        "error_type",
        "error_message",
        f"IF({is_manual_review}, discard_reason, {automatic_reason}) AS reason",
        f"{table} AS target_table",
        f"{lit(settings.now)} AS created_at",
        "dlq_id",
    )


def build_fix_log_rows(
    outcomes_df: DataFrame, fixed_json: Sql = PAYLOAD_JSON
) -> DataFrame:
    """Return one fix log row per dead letter that was repaired and not flagged for review."""
    is_fix_only = decisions.decision_in(decisions.FIX_ONLY)
    return outcomes_df.filter(
        f"isnotnull(original_json) AND {_IS_FLAGGED_BY_REPAIR} IS NOT TRUE"
    ).selectExpr(
        "original_message AS raw_original_message",
        "original_json AS original_message",
        f"{fixed_json} AS fixed_message",
        "fix_applied AS fixes_applied",
        "error_type",
        "error_message",
        f"IF({is_fix_only}, decision, 'PENDING_REPLAY') AS decision",
        "string(NULL) AS discard_reason",
    )


def outbox_rows(outcomes_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one message per requeued dead letter, with its original body and consumer attributes."""
    attributes = {
        "source": lit(settings.job_name),
        "reason": "IF(route = 'requeue', 'requeue_error_type', 'operational_merge_error')",
        "dlq_error_type": "coalesce(error_type, '')",
        "dlq_table_name": "coalesce(table_name, '')",
        settings.retry_count_attribute: f"string(greatest({hints.NEXT_RETRY_COUNT}, 1))",
    }
    map_args = ", ".join(f"{lit(name)}, {value}" for name, value in attributes.items())
    return outcomes_df.filter(decisions.decision_in(decisions.REQUEUED)).selectExpr(
        "dlq_id",
        f"{lit(settings.retry_topic)} AS topic",
        "coalesce(original_message, 'null') AS body",
        f"map({map_args}) AS attributes",
        f"{lit(settings.now)} AS created_at",
    )


def as_kafka_records(outbox_df: DataFrame) -> DataFrame:
    """Convert outbox rows to the schema expected by Spark's Kafka sink."""
    header = "named_struct('key', entry.key, 'value', binary(entry.value))"
    return outbox_df.selectExpr(
        "topic",
        "dlq_id AS key",
        "body AS value",
        f"transform(map_entries(attributes), entry -> {header}) AS headers",
    )
