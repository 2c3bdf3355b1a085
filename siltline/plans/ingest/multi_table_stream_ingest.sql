-- The newest change of each document per table and day.
WITH topics AS (
    SELECT 'release' AS table_name, * FROM release_changes
    UNION ALL SELECT 'requested', * FROM request_changes
), changes AS (
    SELECT *, ts_ms AS ts, epoch_ms(ts_ms)::DATE AS ts_date,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END AS JSON) AS doc FROM topics)
)
SELECT table_name, ts_date, oid, ts, op, source.collection AS collection, "transaction".id AS transaction_id,
    len(json_keys(doc))::INTEGER AS field_count,
    CASE WHEN json_type(doc, '$.request_ref') = 'VARCHAR' THEN doc ->> '$.request_ref' END AS request_ref,
    CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status
FROM changes
WHERE oid IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, ts_date, oid ORDER BY ts DESC NULLS LAST, seq DESC NULLS LAST) = 1
