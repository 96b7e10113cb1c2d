WITH discarded AS (
    SELECT original_message, error_type, min(dlq_id) AS first_dlq_id, count(*) AS discards
    FROM dead_letters
    WHERE decision = 'DISCARD'
    GROUP BY ALL
),
archive AS (
    SELECT raw_original_message, error_type, count(*) AS copies FROM manual_reviews GROUP BY ALL
)
SELECT
    first_dlq_id,
    discarded.error_type,
    discards,
    coalesce(copies, 0) AS archived,
    CASE WHEN archived < discards THEN 'lost' ELSE 'doubled' END AS finding
FROM discarded
LEFT JOIN archive
    ON original_message IS NOT DISTINCT FROM raw_original_message
    AND discarded.error_type IS NOT DISTINCT FROM archive.error_type
WHERE archived <> discards
