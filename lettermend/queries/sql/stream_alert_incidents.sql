WITH series AS (
    SELECT
        metric_name,
        job_id,
        time_bucket(INTERVAL 300 SECOND, timezone('UTC', point_time)) AS window_start,
        max(metric_value) AS peak
    FROM job_metrics
    WHERE metric_type = 'user_counter'
      AND metric_value IS NOT NULL
      AND metric_name = 'discarded_routed_to_manual'
    GROUP BY ALL
),
firing AS (
    SELECT
        window_start,
        sum(peak)::BIGINT AS total,
        epoch(window_start) / 300 - row_number() OVER (ORDER BY window_start) AS incident
    FROM series
    GROUP BY window_start
    HAVING total > 100
)
SELECT
    min(window_start) AS opened_at,
    max(window_start) + INTERVAL 300 SECOND AS closed_at,
    count(*) AS windows,
    max(total) AS peak
FROM firing
GROUP BY incident
