-- The stored releases whose newest change is no delete.
WITH newest AS (
    SELECT op, TRY_CAST(msg_key AS JSON) AS id FROM release_changes
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC) = 1
), deleted AS (
    SELECT id ->> '$."$oid"' AS oid FROM newest WHERE op = 'd' AND json_type(id, '$."$oid"') = 'VARCHAR'
), remaining AS (
    SELECT *, TRY_CAST("values" AS JSON) AS doc FROM release_stored ANTI JOIN deleted USING (oid)
)
SELECT ts_date, oid, ts,
    CASE WHEN json_type(doc, '$.coupon_code') = 'VARCHAR' THEN doc ->> '$.coupon_code' END AS coupon_code,
    CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status
FROM remaining
