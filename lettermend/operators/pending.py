"""Store conflicting or out-of-order CDC events in the pending table until they can be applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.functions import field_types, json_values, temporal
from lettermend.functions.json_values import to_json_string, to_text
from lettermend.functions.sql import Sql, typed_literal, let, lit
from lettermend.functions.text import label, replaced
from lettermend.operators import decisions, targets
from lettermend.operators.frames import with_columns_once
from lettermend.operators.merge import upsert
from lettermend.operators.ordering import FAILURE_SORT_KEY
from lettermend.operators.payloads import EVENT_ID, PAYLOAD_JSON, RAW_MESSAGE_NAME
from lettermend.settings import Settings
from lettermend.sources.scratch import staged
from lettermend.sources.tables import Table

# Maps CDC operation codes to canonical operation names.
_OPERATIONS = {
    **dict.fromkeys(("I", "C", "INSERT"), "INSERT"),
    **dict.fromkeys(("U", "UPDATE"), "UPDATE"),
    **dict.fromkeys(("D", "DELETE"), "DELETE"),
}

# Keys and value expressions of the JSON object that is hashed into `pending_key`.
_IDENTITY = {
    "dlq_table": to_json_string("source_dlq_table"),
    "dlq_row_id": to_json_string("source_dlq_row_id"),
    "target_table": to_json_string("target_table"),
    "merge_key": to_json_string("merge_key"),
    "merge_key_value": to_json_string("merge_key_value"),
    "operation": to_json_string("operation"),
    "event_version": "string(event_version)",
    "event_id": to_json_string("event_id"),
    "payload_hash": to_json_string("payload_hash"),
    "error_type": to_json_string("error_type"),
}


def park(
    table: Table,
    outcomes: DataFrame,
    settings: Settings,
    write_id: str,
    has_ids: bool = True,
) -> None:
    """Upsert deferred CDC events, preserving the ID and retry history of existing rows."""
    if table.commit_of(write_id):
        return
    now = lit(settings.now)
    is_new = "isnull(old.pending_key)"
    # Derive the ID from the key so that reruns write identical rows.
    new_id = replaced(
        "new.pending_key", "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    on_insert = {
        "pending_id": new_id,
        "retry_count": "0L",
        "first_seen_at": now,
        "created_at": now,
    }
    with staged(build_change_events(outcomes, settings, has_ids)) as changes_df:
        assignments = {
            **{name: f"new.{name}" for name in changes_df.columns},
            **{"status": "'PENDING'", "next_retry_at": now, "updated_at": now},
            "max_retry_count": f"{settings.max_retries}L",
            **{
                name: f"IF({is_new}, {value}, old.{name})"
                for name, value in on_insert.items()
            },
        }
        table.update(
            lambda existing_df: upsert(
                existing_df, changes_df, "pending_key", assignments
            ),
            write_id,
            keys=changes_df.select("pending_key"),
        )


def build_change_events(
    outcomes: DataFrame, settings: Settings, has_ids: bool
) -> DataFrame:
    """Convert ``CDC_PENDING`` records to change events, one per ``pending_key``."""
    raw_message = to_json_string("coalesce(original_message, 'None')")
    table_merge_key = f"""{typed_literal(settings.merge_keys, "map<string,string>")}[
        {targets.qualify_table_name("table_name", settings)}]"""
    pending_df = with_columns_once(
        outcomes.filter(decisions.decision_in(decisions.CDC_PENDING)),
        payload=f"coalesce(payload, map({lit(RAW_MESSAGE_NAME)}, {raw_message}))",
        merge_key=f"coalesce({table_merge_key}, {lit(settings.merge_key)})",
    )
    operation = (
        f"{typed_literal(_OPERATIONS, 'map<string,string>')}[{label(to_text('given'))}]"
    )
    timestamp = temporal.utc_datetime_to_timestamp(
        field_types.parse_utc_datetime("given")
    )
    event_columns = {
        "source_dlq_table": lit(settings.queue_table),
        "source_dlq_row_id": "dlq_id" if has_ids else "string(NULL)",
        "target_table": "table_name",
        "merge_key": "merge_key",
        "merge_key_value": to_text("payload[merge_key]"),
        "operation": _read_with_fallback("operation", "op", operation),
        "event_version": _read_with_fallback(
            "version", "event_version", field_types.parse_integer("given")
        ),
        "event_timestamp": _read_with_fallback(
            "timestamp", "event_timestamp", timestamp
        ),
        "event_id": to_text(f"payload[{lit(EVENT_ID)}]"),
        "payload_json": PAYLOAD_JSON,
        "route_reason": "discard_reason",
        "source_metadata_json": f"coalesce({json_values.canonical('error_details')}, '{{}}')",
    }
    hashed_df = with_columns_once(pending_df, **event_columns).withColumn(
        "payload_hash", F.sha1("payload_json")
    )
    key_entries = ", ".join(
        f"{lit(name)}, {value}" for name, value in _IDENTITY.items()
    )
    keyed_df = with_columns_once(
        hashed_df,
        pending_key=f"sha1({json_values.to_json_object(f'map({key_entries})')})",
    )
    columns = (
        "pending_key",
        *event_columns,
        "payload_hash",
        "error_type",
        "error_message",
    )
    if has_ids:
        return keyed_df.select(*columns)
    # Without a DLQ row ID, several records can share a key. Deduplicate, keeping the latest.
    latest_record = F.max_by(F.struct(*columns), F.expr(FAILURE_SORT_KEY)).alias("last")
    return keyed_df.groupBy("pending_key").agg(latest_record).select("last.*")


def _read_with_fallback(name: str, fallback_name: str, parse_expr: Sql) -> Sql:
    """Bind ``given`` in ``parse_expr`` to payload field ``name``, or ``fallback_name`` if empty."""
    preferred = f"payload[{lit(name)}]"
    fallback = f"payload[{lit(fallback_name)}]"
    return let(
        "given",
        f"IF({json_values.is_empty(preferred)}, {fallback}, {preferred})",
        parse_expr,
    )
