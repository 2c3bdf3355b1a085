-- Messages per feed, day and operation.
WITH messages AS (
    SELECT 'release' AS feed, seq, ts_ms, op, msg_key AS record_key FROM release_changes
    UNION SELECT 'request', seq, ts_ms, op, msg_key FROM request_changes
    UNION SELECT 'campaign', seq, ts_ms, op, campaign_key::VARCHAR FROM campaign_changes
), counts AS (
    SELECT feed, epoch_ms(ts_ms)::DATE AS ts_date, op, count(*) AS messages, count(DISTINCT record_key) AS record_keys
    FROM messages GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY feed, ts_date) AS share FROM counts
