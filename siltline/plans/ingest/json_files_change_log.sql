-- Every usable request change, once.
WITH changes AS (
    SELECT *, ts_ms AS ts, epoch_ms(ts_ms)::DATE AS ts_date,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END AS JSON) AS doc FROM request_changes)
)
SELECT DISTINCT seq, oid, ts_date, ts, op, source.ts_ms AS source_ts_ms, source.ts_ns AS source_ts_ns,
    source.ord AS source_ord, updateDescription.updatedFields AS updated_fields, "transaction".total_order AS total_order,
    CASE WHEN json_type(doc, '$.message') = 'VARCHAR' THEN doc ->> '$.message' END AS message
FROM changes
WHERE oid IS NOT NULL AND ts IS NOT NULL
