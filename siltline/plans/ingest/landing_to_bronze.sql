-- The newest after image of each release per day of change.
WITH changes AS (
    SELECT *, ts_ms AS ts, epoch_ms(ts_ms)::DATE AS ts_date,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, TRY_CAST(after AS JSON) AS doc FROM release_changes)
), winners AS (
    SELECT * FROM changes WHERE oid IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ts_date, oid ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT ts_date, oid, ts_ms, op, "transaction".id AS transaction_id, len(json_keys(doc))::INTEGER AS field_count,
    doc ->> '$.coupon_code' AS coupon_code, doc ->> '$.status' AS status, doc ->> '$.createdAt' AS created_at_json
FROM winners
