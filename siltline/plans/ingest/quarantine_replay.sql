-- The messages that fail the strict rules and pass the lenient ones.
WITH envelopes AS (
    SELECT *, CASE WHEN json_type(envelope, '$.op') = 'VARCHAR' THEN envelope ->> '$.op' END AS op,
        CASE WHEN json_type(envelope, '$.ts_ms') LIKE '%BIGINT' THEN TRY_CAST(envelope ->> '$.ts_ms' AS BIGINT) END AS ts
    FROM (SELECT DISTINCT *, TRY_CAST(msg_value AS JSON) AS envelope FROM redeem_messages WHERE msg_value IS NOT NULL)
), images AS (
    SELECT *, CASE WHEN op = 'd' THEN envelope -> '$.before' ELSE envelope -> '$.after' END AS image FROM envelopes
), changes AS (
    SELECT *, CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, CASE WHEN json_type(image) = 'VARCHAR' THEN TRY_CAST(image ->> '$' AS JSON) END AS doc FROM images)
), quarantined AS (
    SELECT seq, coalesce(json_type(envelope, '$.payload') = 'OBJECT', false) AS was_wrapped,
        CASE WHEN was_wrapped THEN envelope -> '$.payload' ELSE envelope END AS opened
    FROM changes
    WHERE json_type(envelope, '$.source') IS DISTINCT FROM 'OBJECT' OR ts IS NULL OR oid IS NULL
), retried AS (
    SELECT seq, was_wrapped, CASE WHEN json_type(opened, '$.op') = 'VARCHAR' THEN opened ->> '$.op' END AS op,
        coalesce(
            CASE WHEN json_type(opened, '$.ts_ms') LIKE '%BIGINT' THEN TRY_CAST(opened ->> '$.ts_ms' AS BIGINT) END,
            CASE WHEN json_type(opened, '$.source.ts_ms') LIKE '%BIGINT' THEN TRY_CAST(opened ->> '$.source.ts_ms' AS BIGINT) END
        ) AS ts,
        CASE WHEN op = 'd' THEN opened -> '$.before' ELSE opened -> '$.after' END AS image,
        CASE WHEN json_type(image) = 'VARCHAR' THEN TRY_CAST(image ->> '$' AS JSON) END AS doc
    FROM quarantined
)
SELECT seq,
    coalesce(
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END,
        CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN doc ->> '$._id' END
    ) AS oid,
    ts, epoch_ms(ts)::DATE AS ts_date, op,
    CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status, was_wrapped
FROM retried
WHERE oid IS NOT NULL AND ts IS NOT NULL
