WITH latest AS (
    SELECT dlq_id AS attempted_id, write_kind, succeeded, error_text
    FROM write_attempts
    WHERE write_kind IN ('merge', 'publish')
    QUALIFY row_number() OVER (PARTITION BY dlq_id ORDER BY attempted_at DESC, attempt_id DESC) = 1
)
SELECT
    dlq_id,
    CASE
        WHEN write_kind = 'publish' OR NOT succeeded THEN coalesce(retry_count, 0) + 1
        ELSE retry_count
    END AS retry_count,
    CASE WHEN succeeded THEN true ELSE reprocessed END AS reprocessed,
    CASE
        WHEN succeeded THEN TIMESTAMP '2024-01-31 00:00:00'
        ELSE timezone('UTC', reprocessed_timestamp)
    END AS reprocessed_timestamp,
    CASE
        WHEN NOT succeeded THEN 'RETRY_PENDING'
        WHEN write_kind = 'merge' THEN 'REPLAY'
        WHEN write_kind = 'publish' THEN 'REQUEUED_TO_INPUT_TOPIC'
        ELSE decision
    END AS decision,
    CASE write_kind
        WHEN 'merge' THEN 'operational_error_direct_merge_attempt'
        WHEN 'publish' THEN 'requeue_by_error_type_to_input_topic'
        ELSE fix_applied
    END AS fix_applied,
    CASE
        WHEN write_kind IS NULL THEN discard_reason
        WHEN write_kind = 'merge' AND succeeded THEN NULL
        WHEN write_kind = 'merge'
            THEN concat('retry_pending_operational_merge_error:', left(error_text, 200))
        WHEN succeeded THEN concat('requeued_by_error_type:', error_type)
        ELSE concat('retry_pending_requeue_publish_failed:', error_type)
    END AS discard_reason
FROM dead_letters
LEFT JOIN latest ON attempted_id = CASE WHEN NOT reprocessed THEN dlq_id END
