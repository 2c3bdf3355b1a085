-- Typed fields of each request's newest change per day.
WITH changes AS (
    SELECT seq, ts_ms AS ts, CASE WHEN op = 'd' THEN before ELSE after END AS image FROM request_changes
), documents AS (
    SELECT seq, ts, CASE WHEN json_valid(image) THEN image END AS doc FROM changes WHERE ts IS NOT NULL
), newest AS (
    SELECT CAST(epoch_ms(ts) AS DATE) AS ts_date, doc ->> '$._id."$oid"' AS oid, ts, doc
    FROM documents
    WHERE json_type(doc, '$._id."$oid"') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY ts_date, oid ORDER BY ts DESC, seq DESC) = 1
)
SELECT ts_date, oid, ts,
       CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
       CASE WHEN json_type(doc, '$.campaign_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.campaign_id' AS BIGINT) END AS campaign_id,
       CASE WHEN json_type(doc, '$.device.kind') = 'VARCHAR' THEN doc ->> '$.device.kind' END AS device_kind,
       CASE WHEN json_type(doc, '$.createdAt."$date"') LIKE '%BIGINT'
            THEN epoch_ms(TRY_CAST(doc ->> '$.createdAt."$date"' AS BIGINT)) END AS created_at_ts
FROM newest
