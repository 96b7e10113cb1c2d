SELECT
    time_bucket(INTERVAL 3600 SECOND, timezone('UTC', failed_timestamp)) AS window_start,
    coalesce(term_class, 'other') AS error_class,
    count(*) AS letters,
    count(DISTINCT (
        original_message,
        error_type,
        failed_timestamp,
        coalesce(table_name, ''),
        coalesce(pipeline_job_id, ''),
        coalesce(retry_count, -1)
    )) AS failures
FROM dead_letters
LEFT JOIN error_terms
    ON term_kind = 'type'
    AND term = upper(regexp_replace(error_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
WHERE failed_timestamp IS NOT NULL
GROUP BY 1, 2
