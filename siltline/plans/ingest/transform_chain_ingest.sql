-- The newest decided version of each request per day.
WITH changes AS (
    SELECT *, ts_ms AS ts, epoch_ms(ts_ms)::DATE AS ts_date,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, TRY_CAST(after AS JSON) AS doc FROM request_changes)
)
SELECT ts_date, oid, ts,
    CASE WHEN json_type(doc, '$.request_ref') = 'VARCHAR' THEN doc ->> '$.request_ref' END AS request_ref,
    doc ->> '$.status' AS status,
    CASE WHEN json_type(doc, '$.reason') = 'VARCHAR' THEN doc ->> '$.reason' END AS reason,
    CASE WHEN json_type(doc, '$.updatedAt."$date"') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.updatedAt."$date"' AS BIGINT) END
        - CASE WHEN json_type(doc, '$.createdAt."$date"') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.createdAt."$date"' AS BIGINT) END AS decision_ms
FROM changes
WHERE oid IS NOT NULL AND ts IS NOT NULL AND (doc ->> '$.status') IN ('approved', 'rejected')
QUALIFY row_number() OVER (PARTITION BY ts_date, oid ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST) = 1
