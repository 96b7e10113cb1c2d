WITH points AS (
    SELECT
        *,
        metric_type = 'user_counter' AND 1 = row_number() OVER (
            PARTITION BY job_id, metric_type, metric_name
            ORDER BY metric_value IS NULL, point_time DESC, metric_value DESC
        ) AS is_final,
        CASE WHEN is_final THEN metric_name END AS final_of
    FROM job_metrics
    WHERE starts_with(job_name, 'redrive')
)
SELECT
    job_id,
    timezone('UTC', min(point_time)) AS first_point,
    timezone('UTC', max(point_time)) AS last_point,
    coalesce(max(metric_value) FILTER (final_of = 'fetched'), 0) AS fetched,
    coalesce(max(metric_value) FILTER (final_of = 'replayed'), 0) AS replayed,
    coalesce(max(metric_value) FILTER (final_of = 'fixed_and_replayed'), 0) AS fixed_and_replayed,
    coalesce(max(metric_value) FILTER (final_of = 'fixed_only'), 0) AS fixed_only,
    coalesce(max(metric_value) FILTER (final_of = 'discarded'), 0) AS discarded,
    coalesce(max(metric_value) FILTER (final_of = 'cdc_pending_routed'), 0) AS cdc_pending_routed,
    coalesce(max(metric_value) FILTER (final_of = 'failed'), 0) AS failed,
    fetched - replayed - fixed_and_replayed - fixed_only - discarded - cdc_pending_routed - failed
        AS unaccounted,
    count(*) FILTER (metric_type = 'is_failed' AND metric_value > 0) > 0 AS job_failed
FROM points
GROUP BY job_id
