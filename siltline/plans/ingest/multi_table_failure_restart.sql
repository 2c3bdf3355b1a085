-- Two runs, in the first of which the request table stops after a week.
WITH topics AS (
    SELECT 'release' AS table_name, * FROM release_changes
    UNION ALL SELECT 'requested', * FROM request_changes
), changes AS (
    SELECT *, ts_ms AS ts, epoch_ms(ts_ms)::DATE AS ts_date,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END AS JSON) AS doc FROM topics)
), timed AS (
    SELECT *, oid IS NOT NULL AND ts IS NOT NULL AS usable,
        CASE WHEN table_name = 'requested' AND arrived_at >= TIMESTAMPTZ '2025-03-08 00:00:00+00' THEN 2 ELSE 1 END AS first_run
    FROM changes
), runs(run, table_name, outcome) AS (
    VALUES (1, 'release', 'ok'), (1, 'requested', 'failed'), (2, 'release', 'ok'), (2, 'requested', 'ok')
)
SELECT run, table_name, outcome, count(*) FILTER (first_run = run) AS rows_committed,
    count(DISTINCT (ts_date, oid)) FILTER (usable AND first_run <= run) AS table_rows,
    count(DISTINCT ts_date) FILTER (usable AND first_run <= run) AS partition_count
FROM runs LEFT JOIN timed USING (table_name)
GROUP BY ALL
