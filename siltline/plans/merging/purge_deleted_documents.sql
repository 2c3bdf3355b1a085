-- The stored rows per day, and those of them that belong to deleted releases.
WITH latest AS (
    SELECT *, TRY_CAST(after AS JSON) AS doc FROM release_changes
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
), deleted AS (
    SELECT DISTINCT CASE WHEN json_type(id, '$."$oid"') = 'VARCHAR' THEN id ->> '$."$oid"' END AS oid, true AS gone
    FROM (SELECT TRY_CAST(msg_key AS JSON) AS id FROM latest WHERE op = 'd')
)
SELECT ts_date, count(*) AS rows_before, count(gone) AS rows_removed, count(*) - count(gone) AS rows_after,
    count(gone) > 0 AS rewritten
FROM release_stored LEFT JOIN deleted USING (oid)
GROUP BY ts_date
