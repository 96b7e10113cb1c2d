"""Schemas for the dead-letter queue (DLQ) and its supporting tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_COUNT = LongType()
_TIME = TimestampType()
_FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Columns required in every DLQ table.
PLAIN_LETTERS_SCHEMA = _build_schema(
    original_message=_TEXT,
    error_type=_TEXT,
    error_message=_TEXT,
    error_details=_TEXT,
    failed_timestamp=_TIME,
    pipeline_job_id=_TEXT,
    retry_count=_COUNT,
    table_name=_TEXT,
    reprocessed=_FLAG,
    reprocessed_timestamp=_TIME,
)

# Full DLQ schema, including all optional columns.
LETTERS_SCHEMA = StructType(
    _build_schema(dlq_id=_TEXT).fields
    + PLAIN_LETTERS_SCHEMA.fields
    + _build_schema(decision=_TEXT, fix_applied=_TEXT, discard_reason=_TEXT).fields
)

ERROR_TERMS_SCHEMA = _build_schema(term=_TEXT, term_kind=_TEXT, term_class=_TEXT)

TARGET_FIELDS_SCHEMA = _build_schema(
    table_id=_TEXT,
    field_path=_TEXT,
    field_no=IntegerType(),
    field_type=_TEXT,
    field_mode=_TEXT,
)

MANUAL_REVIEWS_SCHEMA = _build_schema(
    raw_original_message=_TEXT,
    fixed_message=_TEXT,
    error_type=_TEXT,
    error_message=_TEXT,
    reason=_TEXT,
    target_table=_TEXT,
    created_at=_TIME,
)

FIX_RESULTS_SCHEMA = _build_schema(
    raw_original_message=_TEXT,
    original_message=_TEXT,
    fixed_message=_TEXT,
    fixes_applied=_TEXT,
    error_type=_TEXT,
    error_message=_TEXT,
    decision=_TEXT,
    discard_reason=_TEXT,
)

PENDING_CHANGES_SCHEMA = _build_schema(
    pending_key=_TEXT,
    pending_id=_TEXT,
    source_dlq_table=_TEXT,
    source_dlq_row_id=_TEXT,
    target_table=_TEXT,
    merge_key=_TEXT,
    merge_key_value=_TEXT,
    operation=_TEXT,
    event_version=_COUNT,
    event_timestamp=_TIME,
    event_id=_TEXT,
    payload_json=_TEXT,
    payload_hash=_TEXT,
    error_type=_TEXT,
    error_message=_TEXT,
    status=_TEXT,
    route_reason=_TEXT,
    retry_count=_COUNT,
    max_retry_count=_COUNT,
    first_seen_at=_TIME,
    last_attempt_at=_TIME,
    next_retry_at=_TIME,
    resolved_at=_TIME,
    resolution=_TEXT,
    manual_reason=_TEXT,
    source_metadata_json=_TEXT,
    created_at=_TIME,
    updated_at=_TIME,
)

RETRY_OUTBOX_SCHEMA = _build_schema(
    dlq_id=_TEXT,
    topic=_TEXT,
    body=_TEXT,
    attributes=MapType(_TEXT, _TEXT),
    created_at=_TIME,
)

WRITE_ATTEMPTS_SCHEMA = _build_schema(
    attempt_id=_COUNT,
    dlq_id=_TEXT,
    write_kind=_TEXT,
    attempted_at=_TIME,
    succeeded=_FLAG,
    error_text=_TEXT,
)

JOB_METRICS_SCHEMA = _build_schema(
    job_id=_TEXT,
    job_name=_TEXT,
    metric_type=_TEXT,
    metric_name=_TEXT,
    point_time=_TIME,
    metric_value=_COUNT,
)
