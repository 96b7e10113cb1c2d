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
)
SELECT window_start, sum(peak)::BIGINT AS total, count(*) AS series_count
FROM series
GROUP BY window_start
HAVING total > 100
