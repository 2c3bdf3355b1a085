-- The requests whose newest change is no delete.
WITH latest AS (
    SELECT *, TRY_CAST(after AS JSON) AS doc FROM request_changes
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT msg_key, seq, ts_ms, op,
    CASE WHEN json_type(doc, '$.request_ref') = 'VARCHAR' THEN doc ->> '$.request_ref' END AS request_ref,
    CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status
FROM latest
WHERE op IS DISTINCT FROM 'd'
