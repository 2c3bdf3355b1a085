-- Consecutive arrivals of a feed that lie half an hour or more apart.
WITH arrivals AS (
    SELECT 'release' AS feed, epoch_us(arrived_at) // 1000 AS at_ms FROM release_changes
    UNION ALL SELECT 'request', epoch_us(arrived_at) // 1000 FROM request_changes
    UNION ALL SELECT 'campaign', epoch_us(arrived_at) // 1000 FROM campaign_changes
    UNION ALL SELECT 'redeem_messages', epoch_us(arrived_at) // 1000 FROM redeem_messages
    UNION ALL SELECT 'redeem_rows', epoch_us(arrived_at) // 1000 FROM redeem_rows
    UNION ALL SELECT 'redeem_frames', epoch_us(arrived_at) // 1000 FROM redeem_frames
    UNION ALL SELECT 'campaign_frames', epoch_us(arrived_at) // 1000 FROM campaign_frames
), steps AS (
    SELECT *, lag(at_ms) OVER (PARTITION BY feed ORDER BY at_ms) AS previous_ms FROM arrivals
)
SELECT feed, epoch_ms(previous_ms) AS silent_from, epoch_ms(at_ms) AS silent_until, at_ms - previous_ms AS silent_ms
FROM steps WHERE silent_ms >= 30 * 60 * 1000
