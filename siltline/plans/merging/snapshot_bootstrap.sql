-- The campaigns that exist after the snapshot and all streamed changes.
WITH winners AS (
    SELECT *, op IS DISTINCT FROM 'r' AS streamed, bool_or(op = 'r') OVER (PARTITION BY campaign_key) AS in_snapshot
    FROM campaign_changes
    WHERE after IS NOT NULL OR op = 'd'
    QUALIFY row_number() OVER (PARTITION BY campaign_key ORDER BY source.ts_ms DESC NULLS LAST, streamed DESC NULLS LAST, seq DESC NULLS LAST) = 1
)
SELECT campaign_key, after.name AS name, after.status AS status, after.budget AS budget, source.ts_ms AS source_ts_ms,
    CASE WHEN NOT streamed THEN 'snapshot' WHEN in_snapshot THEN 'changed' ELSE 'new' END AS origin
FROM winners
WHERE op IS DISTINCT FROM 'd'
