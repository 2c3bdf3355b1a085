-- The releases per day, before and after the changes are merged in.
WITH changes AS (
    SELECT *, ts_ms AS ts, epoch_ms(ts_ms)::DATE AS ts_date,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END AS JSON) AS doc FROM release_changes)
), keys AS (
    SELECT ts_date, oid, true AS was_stored FROM release_stored
    UNION ALL SELECT ts_date, oid, false FROM changes WHERE oid IS NOT NULL AND ts IS NOT NULL
)
SELECT 'ts_date=' || ts_date AS partition_name, NOT bool_or(was_stored) AS added,
    count(*) FILTER (was_stored) AS rows_before, count(DISTINCT oid) AS rows_after
FROM keys
GROUP BY ts_date
