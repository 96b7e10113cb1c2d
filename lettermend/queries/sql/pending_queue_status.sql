SELECT
    status,
    coalesce(upper(regexp_replace(error_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
        AS error_type,
    count(*) AS changes,
    count(DISTINCT merge_key_value) AS distinct_keys,
    count(*) FILTER (retry_count >= coalesce(max_retry_count, 5)) AS exhausted,
    count(*) FILTER (
        status = 'PENDING'
        AND retry_count < coalesce(max_retry_count, 5)
        AND next_retry_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
    ) AS ready,
    timezone('UTC', min(first_seen_at)) AS oldest_seen
FROM pending_changes
GROUP BY 1, 2
