-- The fixed columns of the flat release table.
WITH stored AS (SELECT *, TRY_CAST("values" AS JSON) AS doc FROM release_stored)
SELECT oid, ts_date, ts,
    CASE WHEN json_type(doc, '$.coupon_code') = 'VARCHAR' THEN doc ->> '$.coupon_code' END AS coupon_code,
    CASE WHEN json_type(doc, '$.campaign_id') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.campaign_id' AS BIGINT) END AS campaign_id,
    CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
    (CASE
        WHEN json_type(doc, '$.phone_number') = 'DOUBLE' THEN TRY_CAST(trunc((doc ->> '$.phone_number')::DOUBLE) AS BIGINT)
        WHEN json_type(doc, '$.phone_number') LIKE '%BIGINT' OR regexp_full_match(doc ->> '$.phone_number', '[0-9]+')
            THEN TRY_CAST(doc ->> '$.phone_number' AS BIGINT)
    END)::VARCHAR AS user_phone_number,
    epoch_ms(CASE WHEN json_type(doc, '$.createdAt."$date"') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.createdAt."$date"' AS BIGINT) END) AS created_at_ts,
    epoch_ms(CASE WHEN json_type(doc, '$.updatedAt."$date"') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.updatedAt."$date"' AS BIGINT) END) AS updated_at_ts,
    CASE
        WHEN regexp_full_match(doc ->> '$.metadata.receivedAt', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(doc ->> '$.metadata.receivedAt' AS TIMESTAMPTZ)))
        WHEN regexp_full_match(doc ->> '$.metadata.receivedAt', '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?')
            THEN TRY_CAST(doc ->> '$.metadata.receivedAt' AS TIMESTAMP)
    END AS release_date,
    CASE WHEN json_type(referral, '$.body') = 'VARCHAR' THEN referral ->> '$.body' END AS message_body,
    CASE WHEN json_type(referral, '$.source_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN referral ->> '$.source_id' END AS meta_ads_id
FROM (SELECT *, doc -> '$.metadata.metadata.entry[0].changes[0].value.messages[0].referral' AS referral FROM stored)
