-- Rows, messages, emissions and changes per feed and day.
WITH feeds AS (
    SELECT 'release' AS feed, * FROM release_changes
    UNION ALL SELECT 'request', * FROM request_changes
), counts AS (
    SELECT feed, epoch_ms(source.ts_ms)::DATE AS source_date, count(*) AS row_count, count(DISTINCT seq) AS messages,
        count(DISTINCT (msg_key, source.ts_ms, source.ord, ts_ms)) AS emissions,
        count(DISTINCT (msg_key, source.ts_ms, source.ord)) AS changes
    FROM feeds GROUP BY ALL
)
SELECT feed, source_date, row_count, changes, row_count - messages AS repeated_rows,
    messages - emissions AS resent_messages, emissions - changes AS reread_changes
FROM counts
