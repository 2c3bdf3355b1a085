-- What becomes of four fields of every stored release.
WITH stored AS (SELECT *, TRY_CAST("values" AS JSON) AS doc FROM release_stored), checks AS (
    SELECT ts_date, doc, 'user_phone_number' AS column_name, json_type(doc, '$.phone_number') AS found,
    CASE
        WHEN json_type(doc, '$.phone_number') = 'DOUBLE' THEN TRY_CAST(trunc((doc ->> '$.phone_number')::DOUBLE) AS BIGINT)
        WHEN json_type(doc, '$.phone_number') LIKE '%BIGINT' OR regexp_full_match(doc ->> '$.phone_number', '[0-9]+')
            THEN TRY_CAST(doc ->> '$.phone_number' AS BIGINT)
    END IS NOT NULL AS ok
    FROM stored
    UNION ALL
    SELECT ts_date, doc, 'created_at_ts', json_type(doc, '$.createdAt."$date"') AS found, found LIKE '%BIGINT' FROM stored
    UNION ALL
    SELECT ts_date, doc, 'updated_at_ts', json_type(doc, '$.updatedAt."$date"') AS found, found LIKE '%BIGINT' FROM stored
    UNION ALL
    SELECT ts_date, doc, 'release_date', json_type(doc, '$.metadata.receivedAt'),
    CASE
        WHEN regexp_full_match(doc ->> '$.metadata.receivedAt', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(doc ->> '$.metadata.receivedAt' AS TIMESTAMPTZ)))
        WHEN regexp_full_match(doc ->> '$.metadata.receivedAt', '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?')
            THEN TRY_CAST(doc ->> '$.metadata.receivedAt' AS TIMESTAMP)
    END IS NOT NULL
    FROM stored
)
SELECT ts_date, column_name, count(*) FILTER (json_type(doc) IS DISTINCT FROM 'OBJECT') AS no_document,
    count(*) FILTER (json_type(doc) = 'OBJECT' AND coalesce(found, 'NULL') = 'NULL') AS absent,
    count(*) FILTER (ok) AS converted, count(*) FILTER (found <> 'NULL' AND NOT ok) AS lost
FROM checks
GROUP BY ALL
