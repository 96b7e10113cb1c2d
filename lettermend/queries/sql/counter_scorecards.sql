WITH series AS (
    SELECT
        metric_name,
        job_id,
        time_bucket(INTERVAL 180 SECOND, timezone('UTC', point_time)) AS window_start,
        max(metric_value) AS peak
    FROM job_metrics
    WHERE metric_type = 'user_counter'
      AND metric_value IS NOT NULL
      AND metric_name IS NOT NULL
    GROUP BY ALL
),
latest AS (
    SELECT metric_name, window_start, sum(peak)::BIGINT AS total
    FROM series
    GROUP BY metric_name, window_start
    QUALIFY window_start = max(window_start) OVER (PARTITION BY metric_name)
)
SELECT metric_name, window_start, total
FROM unnest(['discarded_routed_to_manual', 'cdc_pending_routed', 'merge_failed', 'failed'])
    AS cards (metric_name)
LEFT JOIN latest USING (metric_name)
