WITH reviews AS (
    SELECT
        *,
        coalesce(starts_with(reason, 'auto_manual_from_discard:'), false) AS automatic,
        coalesce(regexp_replace(reason, '^auto_manual_from_discard:', ''), '') AS cause
    FROM manual_reviews
    WHERE created_at IS NOT NULL
)
SELECT
    timezone('UTC', created_at)::DATE AS review_day,
    split_part(split_part(cause, ':', 1), ';', 1) AS family,
    automatic,
    count(*) AS reviews,
    count(DISTINCT raw_original_message) AS messages
FROM reviews
GROUP BY ALL
