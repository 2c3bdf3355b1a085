-- Each release's last change in the database's log.
WITH ranked AS (
    SELECT *, TRY_CAST(after AS JSON) AS doc,
        dense_rank() OVER (
            PARTITION BY msg_key
            ORDER BY source.ts_ms DESC NULLS LAST, source.ord DESC NULLS LAST, "transaction".total_order DESC NULLS LAST
        ) AS place
    FROM release_changes
)
SELECT msg_key, seq, op, source.ts_ms AS source_ts_ms, source.ord AS source_ord,
    CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
    first_value(place) OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC) > 1 AS differs
FROM ranked
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY place, seq DESC) = 1
