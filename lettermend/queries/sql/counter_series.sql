WITH series AS (
    SELECT
        metric_name,
        job_id,
        time_bucket(INTERVAL 180 SECOND, timezone('UTC', point_time)) AS window_start,
        max(metric_value) AS peak
    FROM job_metrics
    WHERE metric_type = 'user_counter'
      AND metric_value IS NOT NULL
      AND metric_name IN (
          'fetched', 'replayed', 'fixed_and_replayed', 'fixed_only',
          'discarded_routed_to_manual', 'cdc_pending_routed', 'merge_failed', 'failed'
      )
    GROUP BY ALL
)
SELECT metric_name, window_start, sum(peak)::BIGINT AS total, count(*) AS series_count
FROM series
GROUP BY ALL
