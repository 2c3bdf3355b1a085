-- The newest of all stored rows and changes of each release.
WITH changes AS (
    SELECT *, ts_ms AS ts, epoch_ms(ts_ms)::DATE AS ts_date,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END AS JSON) AS doc FROM release_changes)
), stored AS (SELECT *, TRY_CAST("values" AS JSON) AS doc FROM release_stored), versions AS (
    SELECT oid, ts_date, ts, op, doc, 1 AS is_change, seq FROM changes WHERE oid IS NOT NULL AND ts IS NOT NULL
    UNION ALL SELECT oid, ts_date, ts, op, doc, 0, NULL FROM stored
)
SELECT oid, ts_date, ts, op, CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
    nullif(max(ts_date) FILTER (is_change = 0) OVER (PARTITION BY oid), ts_date) AS moved_from
FROM versions
QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts DESC NULLS LAST, is_change DESC NULLS LAST, seq DESC NULLS LAST, ts_date DESC NULLS LAST) = 1
