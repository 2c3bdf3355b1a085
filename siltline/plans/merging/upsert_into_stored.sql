-- Stored rows against the best change for each of them.
WITH changes AS (
    SELECT *, ts_ms AS ts, epoch_ms(ts_ms)::DATE AS ts_date,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END AS JSON) AS doc FROM release_changes)
), winners AS (
    SELECT * FROM changes WHERE oid IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ts_date, oid ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST) = 1
), stored AS (SELECT *, TRY_CAST("values" AS JSON) AS doc FROM release_stored), paired AS (
    SELECT ts_date, oid, coalesce(w.ts >= s.ts, s.ts IS NULL) AS change_wins,
        CASE WHEN change_wins THEN w.ts ELSE s.ts END AS ts,
        CASE WHEN change_wins THEN w.op ELSE s.op END AS op,
        CASE WHEN change_wins THEN w.doc ELSE s.doc END AS doc,
        CASE WHEN s.ts IS NULL THEN 'inserted' WHEN w.ts IS NULL THEN 'untouched' WHEN change_wins THEN 'updated' ELSE 'kept' END AS outcome
    FROM winners w FULL JOIN stored s USING (ts_date, oid)
)
SELECT ts_date, oid, ts, op, CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status, outcome
FROM paired
