WITH failures AS (
    SELECT
        pipeline_job_id,
        timezone('UTC', failed_timestamp) AS failed_at,
        failed_at - lag(failed_at) OVER (PARTITION BY pipeline_job_id ORDER BY failed_at) AS pause
    FROM dead_letters
    WHERE pipeline_job_id IS NOT NULL AND failed_timestamp IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 600 SECOND)
            OVER (PARTITION BY pipeline_job_id ORDER BY failed_at) AS burst
    FROM failures
)
SELECT
    pipeline_job_id,
    min(failed_at) AS first_failure,
    max(failed_at) AS last_failure,
    count(*) AS letters
FROM numbered
GROUP BY pipeline_job_id, burst
