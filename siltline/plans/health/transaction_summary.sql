-- The events of each transaction across both feeds.
WITH feeds AS (
    SELECT 'release' AS feed, * FROM release_changes
    UNION ALL SELECT 'request', * FROM request_changes
), events AS (
    SELECT "transaction".id AS transaction_id, "transaction".total_order AS n, feed, msg_key, make_timestamp(epoch_us(arrived_at)) AS arrival
    FROM feeds
)
SELECT transaction_id, count(DISTINCT n) AS event_count, max(n) AS max_order,
    coalesce(min(n) = 1 AND max(n) = count(DISTINCT n), false) AS gapless,
    count(DISTINCT msg_key) FILTER (feed = 'release') AS release_documents,
    count(DISTINCT msg_key) FILTER (feed = 'request') AS request_documents,
    min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM events
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
