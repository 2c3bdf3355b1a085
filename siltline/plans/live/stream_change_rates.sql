-- Every row counted in the four windows that hold it.
WITH feeds AS (
    SELECT 'release' AS feed, * FROM release_changes
    UNION ALL SELECT 'request', * FROM request_changes
), placed AS (
    SELECT feed, op, time_bucket(INTERVAL 15 MINUTE, epoch_ms(ts_ms)) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM feeds WHERE ts_ms IS NOT NULL
)
SELECT feed, window_start, count(*) AS row_count, count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 'r') AS snapshot_reads,
    count(*) FILTER (op IS NULL OR op NOT IN ('c', 'u', 'd', 'r')) AS other_ops
FROM placed
GROUP BY ALL
