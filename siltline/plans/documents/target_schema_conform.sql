-- Request documents in the declared columns, and the columns that lost a value.
WITH documents AS (SELECT DISTINCT seq, TRY_CAST(after AS JSON) AS doc FROM request_changes), converted AS (
    SELECT seq, doc,
        CASE WHEN json_type(doc, '$.request_ref') = 'VARCHAR' THEN doc ->> '$.request_ref' END AS request_ref,
        CASE WHEN json_type(doc, '$.campaign_id') LIKE '%BIGINT' OR regexp_full_match(doc ->> '$.campaign_id', '[0-9]+')
            THEN TRY_CAST(doc ->> '$.campaign_id' AS BIGINT) END AS campaign_id,
        CASE WHEN json_type(doc, '$.quantity') LIKE '%BIGINT' OR regexp_full_match(doc ->> '$.quantity', '[0-9]+')
            THEN TRY_CAST(doc ->> '$.quantity' AS INTEGER) END AS quantity,
        CASE doc ->> '$.opt_in' WHEN 'true' THEN true WHEN 'false' THEN false END AS opt_in,
        CASE WHEN json_type(doc, '$.referrer') = 'VARCHAR' THEN doc ->> '$.referrer' END AS referrer,
        CASE WHEN json_type(doc, '$.device.build') LIKE '%BIGINT' OR regexp_full_match(doc ->> '$.device.build', '[0-9]+')
            THEN TRY_CAST(doc ->> '$.device.build' AS INTEGER) END AS device_build
    FROM documents
    WHERE json_type(doc) = 'OBJECT'
)
SELECT * EXCLUDE (doc),
    concat_ws(',',
        CASE WHEN campaign_id IS NULL AND json_type(doc, '$.campaign_id') <> 'NULL' THEN 'campaign_id' END,
        CASE WHEN device_build IS NULL AND json_type(doc, '$.device.build') <> 'NULL' THEN 'device_build' END,
        CASE WHEN opt_in IS NULL AND json_type(doc, '$.opt_in') <> 'NULL' THEN 'opt_in' END,
        CASE WHEN quantity IS NULL AND json_type(doc, '$.quantity') <> 'NULL' THEN 'quantity' END,
        CASE WHEN referrer IS NULL AND json_type(doc, '$.referrer') <> 'NULL' THEN 'referrer' END,
        CASE WHEN request_ref IS NULL AND json_type(doc, '$.request_ref') <> 'NULL' THEN 'request_ref' END
    ) AS lost_columns
FROM converted
