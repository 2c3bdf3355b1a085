-- The typed envelope fields of every message.
WITH messages AS (
    SELECT DISTINCT seq, TRY_CAST(msg_value AS JSON) AS message,
        CASE
            WHEN msg_value IS NULL THEN 'tombstone'
            WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'invalid'
            WHEN json_type(message, '$.payload') = 'OBJECT' THEN 'wrapped'
            ELSE 'bare'
        END AS form
    FROM redeem_messages
)
SELECT seq, form,
    CASE WHEN json_type(e, '$.op') = 'VARCHAR' THEN e ->> '$.op' END AS op,
    CASE WHEN json_type(e, '$.ts_ms') LIKE '%BIGINT' THEN TRY_CAST(e ->> '$.ts_ms' AS BIGINT) END AS ts_ms,
    CASE WHEN json_type(e, '$.before') = 'VARCHAR' THEN e ->> '$.before' END AS before,
    CASE WHEN json_type(e, '$.after') = 'VARCHAR' THEN e ->> '$.after' END AS after,
    CASE WHEN json_type(e, '$.source.ts_ms') LIKE '%BIGINT' THEN TRY_CAST(e ->> '$.source.ts_ms' AS BIGINT) END AS source_ts_ms,
    CASE WHEN json_type(e, '$.source.ts_ns') LIKE '%BIGINT' THEN TRY_CAST(e ->> '$.source.ts_ns' AS BIGINT) END AS source_ts_ns,
    TRY_CAST(CASE WHEN json_type(e, '$.source.ord') LIKE '%BIGINT' THEN TRY_CAST(e ->> '$.source.ord' AS BIGINT) END AS INTEGER) AS source_ord,
    CASE WHEN json_type(e, '$.source.snapshot') = 'VARCHAR' THEN e ->> '$.source.snapshot' END AS snapshot,
    CASE WHEN json_type(e, '$.transaction.id') = 'VARCHAR' THEN e ->> '$.transaction.id' END AS transaction_id
FROM (SELECT *, CASE WHEN form = 'wrapped' THEN message -> '$.payload' ELSE message END AS e FROM messages)
