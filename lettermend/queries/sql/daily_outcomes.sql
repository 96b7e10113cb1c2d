SELECT
    timezone('UTC', reprocessed_timestamp)::DATE AS run_day,
    count(*) AS settled,
    count(*) FILTER (decision IN ('REPLAY', 'REQUEUED_TO_INPUT_TOPIC')) AS replayed,
    count(*) FILTER (decision = 'FIX_AND_REPLAY') AS fixed_and_replayed,
    count(*) FILTER (decision = 'DISCARD') AS discarded,
    count(*) FILTER (decision = 'CDC_PENDING_ROUTED') AS cdc_pending_routed,
    settled - replayed - fixed_and_replayed - discarded - cdc_pending_routed AS other,
    discarded / settled AS discard_rate
FROM dead_letters
WHERE reprocessed AND reprocessed_timestamp IS NOT NULL
GROUP BY run_day
