WITH signed AS (
    SELECT
        dlq_id,
        coalesce(upper(regexp_replace(error_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
            AS error_type,
        split_part(coalesce(error_message, ''), chr(10), 1) AS first_line,
        regexp_replace(first_line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed,
        regexp_replace(lower(trimmed), '[0-9]+', '#', 'g') AS signature
    FROM dead_letters
)
SELECT
    error_type,
    row_number() OVER (PARTITION BY error_type ORDER BY count(*) DESC, signature)::INT AS position,
    signature,
    count(*) AS letters,
    count(*) / sum(count(*)) OVER (PARTITION BY error_type) AS share,
    min(dlq_id) AS example_dlq_id
FROM signed
GROUP BY error_type, signature
QUALIFY position <= 10
