-- The newest version of each redemption on one route against that on the other.
WITH envelopes AS (
    SELECT *, CASE WHEN json_type(envelope, '$.op') = 'VARCHAR' THEN envelope ->> '$.op' END AS op,
        CASE WHEN json_type(envelope, '$.ts_ms') LIKE '%BIGINT' THEN TRY_CAST(envelope ->> '$.ts_ms' AS BIGINT) END AS ts
    FROM (SELECT DISTINCT *, TRY_CAST(msg_value AS JSON) AS envelope FROM redeem_messages WHERE msg_value IS NOT NULL)
), images AS (
    SELECT *, CASE WHEN op = 'd' THEN envelope -> '$.before' ELSE envelope -> '$.after' END AS image FROM envelopes
), changes AS (
    SELECT *, CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, CASE WHEN json_type(image) = 'VARCHAR' THEN TRY_CAST(image ->> '$' AS JSON) END AS doc FROM images)
), by_messages AS (
    SELECT oid, op,
        CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS message_status,
        CASE WHEN json_type(doc, '$.amount') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.amount' AS BIGINT) END AS message_amount
    FROM changes WHERE oid IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY oid ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST) = 1
), redemptions AS (
    SELECT * FROM redeem_rows WHERE _id <> ''
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT coalesce(m.oid, r._id) AS oid,
    CASE
        WHEN m.op = 'd' THEN CASE WHEN r._id IS NOT NULL THEN 'deleted_but_present' END
        WHEN r._id IS NULL THEN 'only_messages'
        WHEN m.oid IS NULL THEN 'only_rows'
        WHEN message_status IS DISTINCT FROM r.status OR message_amount IS DISTINCT FROM r.amount THEN 'different'
    END AS finding,
    message_status, r.status AS row_status, message_amount, r.amount AS row_amount
FROM by_messages m FULL JOIN redemptions r ON m.oid = r._id
WHERE finding IS NOT NULL
