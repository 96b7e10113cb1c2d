WITH due AS (
    SELECT
        *,
        upper(regexp_replace(error_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS type_term,
        lower(concat(error_message, ' ', error_details)) AS report
    FROM dead_letters
    WHERE NOT reprocessed
      AND error_type <> 'DESERIALIZATION_ERROR'
      AND failed_timestamp < TIMESTAMPTZ '2024-01-30 22:30:00+00'
)
SELECT
    dlq_id,
    coalesce(original_message, 'null') AS body,
    'redrive' AS source,
    'requeue_error_type' AS reason,
    error_type AS dlq_error_type,
    coalesce(table_name, '') AS dlq_table_name,
    (greatest(coalesce(retry_count, 0), 0) + 1)::VARCHAR AS dlq_retry_count
FROM due
WHERE type_term IN (SELECT term FROM error_terms WHERE term_class = 'requeue')
  AND coalesce(retry_count, 0) < 5
  AND NOT regexp_matches(report, '\$[0-9]{8}($|[^\pL0-9_])')
  AND NOT EXISTS (FROM error_terms WHERE term_class = 'decorator' AND contains(report, term))
