-- What each of four runs reads, and the table after it.
WITH changes AS (
    SELECT *, ts_ms AS ts, epoch_ms(ts_ms)::DATE AS ts_date,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END AS JSON) AS doc FROM request_changes)
), timed AS (
    SELECT *, CASE
        WHEN arrived_at < TIMESTAMPTZ '2025-03-06 00:00:00+00' THEN 1
        WHEN arrived_at < TIMESTAMPTZ '2025-03-11 00:00:00+00' THEN 2
        ELSE 3
    END AS first_run
    FROM changes
), runs(run) AS (VALUES (1), (2), (3), (4)), states AS (
    SELECT run, ts, doc FROM runs JOIN timed ON first_run <= run WHERE oid IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, ts_date, oid ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT run,
    (SELECT count(*) FROM timed WHERE first_run = run) AS rows_read,
    (SELECT count(*) FROM timed WHERE first_run = run AND (oid IS NULL OR ts IS NULL)) AS rows_rejected,
    count(ts) AS table_rows, count(*) FILTER ((doc ->> '$.status') = 'approved') AS approved_rows, max(ts) AS max_ts
FROM runs LEFT JOIN states USING (run)
GROUP BY run
