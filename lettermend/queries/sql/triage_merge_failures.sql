WITH failures AS (
    SELECT
        attempt_id,
        dlq_id,
        coalesce(error_text, '') AS answer,
        coalesce(retry_count, 0) + 1 AS tries,
        CASE
            WHEN bool_or(term_class = 'bad_payload') THEN 'payload'
            WHEN bool_or(term_class IN ('outage', 'merge_outage')) THEN 'operational'
            ELSE 'unexpected'
        END AS cause
    FROM write_attempts
    JOIN dead_letters USING (dlq_id)
    LEFT JOIN error_terms ON term_kind = 'phrase' AND contains(lower(error_text), term)
    WHERE write_kind = 'merge' AND NOT succeeded
    GROUP BY 1, 2, 3, 4
)
SELECT
    attempt_id,
    dlq_id,
    cause,
    CASE
        WHEN cause = 'payload' THEN 'REPAIR'
        WHEN cause = 'unexpected' THEN 'RETRY_PENDING'
        WHEN tries >= 5 THEN 'DISCARD'
        ELSE 'REQUEUED_TO_INPUT_TOPIC'
    END AS action,
    CASE action
        WHEN 'RETRY_PENDING' THEN 'retry_pending_unexpected_processing_error:' || left(answer, 200)
        WHEN 'DISCARD' THEN 'manual_intervention_poison_pill_dlq_requeue_limit_hit:' || tries
        WHEN 'REQUEUED_TO_INPUT_TOPIC' THEN 'requeued_after_operational_merge_error'
    END AS reason
FROM failures
