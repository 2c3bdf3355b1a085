-- The difference between the releases known on 2025-03-05 and on 2025-03-10.
WITH earlier AS (
    SELECT *, TRY_CAST(after AS JSON) AS doc FROM release_changes WHERE arrived_at < TIMESTAMPTZ '2025-03-05 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
), later AS (
    SELECT *, TRY_CAST(after AS JSON) AS doc FROM release_changes WHERE arrived_at < TIMESTAMPTZ '2025-03-10 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT msg_key, CASE WHEN o.seq IS NULL THEN 'insert' WHEN n.seq IS NULL THEN 'delete' ELSE 'update' END AS net_change,
    o.ts_ms AS old_ts_ms, n.ts_ms AS new_ts_ms,
    CASE WHEN json_type(o.doc, '$.status') = 'VARCHAR' THEN o.doc ->> '$.status' END AS old_status,
    CASE WHEN json_type(n.doc, '$.status') = 'VARCHAR' THEN n.doc ->> '$.status' END AS new_status
FROM (SELECT * FROM earlier WHERE op IS DISTINCT FROM 'd') o
FULL JOIN (SELECT * FROM later WHERE op IS DISTINCT FROM 'd') n USING (msg_key)
WHERE o.seq IS NULL OR n.seq IS NULL OR o.after IS DISTINCT FROM n.after
