-- The newest accepted message of each redemption per day of change.
WITH envelopes AS (
    SELECT *, CASE WHEN json_type(envelope, '$.op') = 'VARCHAR' THEN envelope ->> '$.op' END AS op,
        CASE WHEN json_type(envelope, '$.ts_ms') LIKE '%BIGINT' THEN TRY_CAST(envelope ->> '$.ts_ms' AS BIGINT) END AS ts
    FROM (SELECT DISTINCT *, TRY_CAST(msg_value AS JSON) AS envelope FROM redeem_messages WHERE msg_value IS NOT NULL)
), images AS (
    SELECT *, CASE WHEN op = 'd' THEN envelope -> '$.before' ELSE envelope -> '$.after' END AS image FROM envelopes
), changes AS (
    SELECT *, CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, CASE WHEN json_type(image) = 'VARCHAR' THEN TRY_CAST(image ->> '$' AS JSON) END AS doc FROM images)
)
SELECT epoch_ms(ts)::DATE AS ts_date, oid, ts, op,
    CASE WHEN json_type(envelope, '$.source.ts_ms') LIKE '%BIGINT' THEN TRY_CAST(envelope ->> '$.source.ts_ms' AS BIGINT) END AS source_ts_ms,
    CASE WHEN json_type(envelope, '$.transaction.id') = 'VARCHAR' THEN envelope ->> '$.transaction.id' END AS transaction_id,
    CASE WHEN json_type(envelope, '$.updateDescription.updatedFields') = 'VARCHAR'
        THEN envelope ->> '$.updateDescription.updatedFields' END AS updated_fields,
    doc ->> '$.coupon_code' AS coupon_code, doc ->> '$.status' AS status, doc ->> '$.amount' AS amount
FROM changes
WHERE json_type(envelope, '$.source') = 'OBJECT' AND ts IS NOT NULL AND oid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts_date, oid ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST) = 1
