WITH changes AS (
    SELECT
        regexp_replace(target_table, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS written,
        replace(coalesce(nullif(written, ''), 'order_events'), ':', '.') AS dotted,
        CASE len(string_split(dotted, '.')) WHEN 3 THEN '' WHEN 2 THEN 'proj.' ELSE 'proj.ds.' END
            || dotted AS full_name,
        merge_key_value,
        event_version,
        status
    FROM pending_changes
    WHERE merge_key_value IS NOT NULL AND event_version IS NOT NULL
)
SELECT
    full_name AS target_table,
    merge_key_value,
    lead(event_version) OVER downwards AS after_version,
    event_version AS before_version,
    (sum(count(*) FILTER (status = 'PENDING')) OVER downwards)::BIGINT AS blocked
FROM changes
GROUP BY full_name, merge_key_value, event_version
WINDOW downwards AS (PARTITION BY full_name, merge_key_value ORDER BY event_version DESC)
QUALIFY after_version + 1 < before_version
