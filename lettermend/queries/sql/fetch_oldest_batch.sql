SELECT
    dlq_id,
    row_number() OVER (ORDER BY failed_timestamp, dlq_id)::INT AS position,
    timezone('UTC', failed_timestamp) AS failed_timestamp,
    error_type,
    error_message,
    error_details,
    table_name,
    pipeline_job_id,
    retry_count,
    original_message
FROM dead_letters
WHERE NOT reprocessed
      AND error_type <> 'DESERIALIZATION_ERROR'
      AND failed_timestamp < TIMESTAMPTZ '2024-01-30 22:30:00+00'
ORDER BY position
LIMIT 500
