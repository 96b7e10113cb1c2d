SELECT
    CASE
        WHEN reprocessed IS NULL THEN 'no_flag'
        WHEN error_type IS NULL THEN 'no_error_type'
        WHEN error_type = 'DESERIALIZATION_ERROR' THEN 'excluded_type'
        WHEN failed_timestamp IS NULL THEN 'no_timestamp'
        WHEN failed_timestamp >= TIMESTAMPTZ '2024-01-30 22:30:00+00' THEN 'in_grace'
        ELSE 'due'
    END AS state,
    coalesce(upper(regexp_replace(error_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
        AS error_type,
    count(*) AS letters,
    timezone('UTC', min(failed_timestamp)) AS oldest_failure,
    count(*) FILTER (failed_timestamp < TIMESTAMPTZ '2024-01-30 00:00:00+00') AS over_1_day,
    count(*) FILTER (failed_timestamp < TIMESTAMPTZ '2024-01-24 00:00:00+00') AS over_7_days
FROM dead_letters
WHERE reprocessed IS NOT TRUE
GROUP BY 1, 2
