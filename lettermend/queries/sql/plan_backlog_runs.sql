WITH backlog AS (
    SELECT *, row_number() OVER (ORDER BY failed_timestamp, dlq_id) - 1 AS place
    FROM dead_letters
    WHERE NOT reprocessed
      AND error_type <> 'DESERIALIZATION_ERROR'
      AND failed_timestamp < TIMESTAMPTZ '2024-01-30 22:30:00+00'
)
SELECT
    dlq_id,
    place // 500 + 1 AS run_no,
    (place % 500 + 1)::INT AS position,
    timezone('UTC', failed_timestamp) AS failed_timestamp
FROM backlog
