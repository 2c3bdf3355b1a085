-- The stored releases, with three days taken from the feed instead.
WITH changes AS (
    SELECT *, ts_ms AS ts, epoch_ms(ts_ms)::DATE AS ts_date,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END AS JSON) AS doc FROM release_changes)
), winners AS (
    SELECT * FROM changes WHERE oid IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ts_date, oid ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST) = 1
), stored AS (SELECT *, TRY_CAST("values" AS JSON) AS doc FROM release_stored), final AS (
    SELECT ts_date, oid, ts, op, doc, true AS rebuilt FROM winners WHERE ts_date BETWEEN '2025-03-01' AND '2025-03-03'
    UNION ALL
    SELECT ts_date, oid, ts, op, doc, false FROM stored WHERE ts_date NOT BETWEEN '2025-03-01' AND '2025-03-03'
)
SELECT ts_date, oid, ts, op, CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status, rebuilt
FROM final
