SELECT
    first(dlq_id ORDER BY failed_timestamp, dlq_id) AS first_dlq_id,
    count(DISTINCT failed_timestamp) AS failures,
    count(*) AS letters,
    timezone('UTC', min(failed_timestamp)) AS first_failure,
    timezone('UTC', max(failed_timestamp)) AS last_failure,
    max(coalesce(retry_count, 0)) AS max_retries,
    max_retries >= 3 AS looping,
    count(*) FILTER (NOT reprocessed) AS open_letters
FROM dead_letters
WHERE failed_timestamp IS NOT NULL AND regexp_matches(original_message, '[^\s\v\x85\pZ]')
GROUP BY original_message
HAVING failures > 1
