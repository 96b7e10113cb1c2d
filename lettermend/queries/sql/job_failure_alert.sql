SELECT
    time_bucket(INTERVAL 300 SECOND, timezone('UTC', point_time)) AS window_start,
    max(metric_value) AS peak,
    count(DISTINCT job_id) FILTER (metric_value > 0.5) AS failed_jobs
FROM job_metrics
WHERE metric_type = 'is_failed' AND starts_with(job_name, 'redrive')
GROUP BY window_start
HAVING peak > 0.5
