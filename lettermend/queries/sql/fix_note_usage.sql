WITH results AS (
    SELECT
        row_number() OVER () AS result_no,
        coalesce(upper(regexp_replace(error_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
            AS error_type,
        fixes_applied
    FROM (SELECT DISTINCT * FROM fix_results)
),
notes AS (
    SELECT
        result_no,
        error_type,
        split_part(piece, ':', 1) AS head,
        regexp_replace(head, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS note
    FROM (SELECT *, unnest(string_split(fixes_applied, ',')) AS piece FROM results)
)
SELECT
    error_type,
    note,
    count(DISTINCT result_no) AS results,
    count(DISTINCT result_no) / any_value(total) AS share
FROM notes
JOIN (SELECT error_type, count(*) AS total FROM results GROUP BY error_type) USING (error_type)
WHERE note <> ''
GROUP BY error_type, note
