-- The runs of four or more messages with gaps under five minutes.
WITH messages AS (
    SELECT DISTINCT seq, msg_key, ts_ms, op FROM release_changes WHERE ts_ms IS NOT NULL
), gaps AS (
    SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY msg_key ORDER BY ts_ms, seq) >= 300000, true) AS starts FROM messages
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY msg_key ORDER BY ts_ms, seq) AS run FROM gaps
)
SELECT msg_key, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS messages, count(*) FILTER (op = 'u') AS updates
FROM numbered
GROUP BY msg_key, run
HAVING count(*) >= 4
