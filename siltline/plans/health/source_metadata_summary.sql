-- Messages and times per connector version, collection and snapshot phase.
WITH messages AS (
    SELECT 'release' AS feed, seq, ts_ms, source.connector AS connector, source.version AS version, source.db AS db,
        source.collection AS source_object, source.snapshot AS phase, source.ts_ms AS source_ts_ms
    FROM release_changes
    UNION
    SELECT 'request', seq, ts_ms, source.connector, source.version, source.db, source.collection, source.snapshot, source.ts_ms
    FROM request_changes
    UNION
    SELECT 'campaign', seq, ts_ms, source.connector, source.version, source.db, source."table", source.snapshot, source.ts_ms
    FROM campaign_changes
)
SELECT connector, version, db, source_object, coalesce(phase, 'false') AS snapshot, count(*) AS messages,
    min(source_ts_ms) AS first_source_ts_ms, max(source_ts_ms) AS last_source_ts_ms,
    max(ts_ms - source_ts_ms) AS max_capture_lag_ms
FROM messages
GROUP BY ALL
