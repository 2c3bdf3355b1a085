-- The periods in which a campaign's tracked fields stayed the same.
WITH states AS (
    SELECT campaign_key, source.ts_ms AS at_ms, after,
        CASE WHEN op IS DISTINCT FROM 'd' THEN (after.name, after.status, after.discount_pct, after.quota, after.budget) END AS state
    FROM campaign_changes
    WHERE source.ts_ms IS NOT NULL AND (op = 'd' OR after IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY campaign_key, source.ts_ms ORDER BY seq DESC NULLS LAST) = 1
), turns AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY campaign_key ORDER BY at_ms)
), periods AS (
    SELECT *, lead(at_ms) OVER (PARTITION BY campaign_key ORDER BY at_ms) AS until_ms FROM turns
)
SELECT campaign_key, (row_number() OVER (PARTITION BY campaign_key ORDER BY at_ms))::INTEGER AS version_no,
    at_ms AS valid_from_ms, until_ms AS valid_to_ms, until_ms IS NULL AS is_current, after.name AS name,
    after.status AS status, after.discount_pct AS discount_pct, after.quota AS quota, after.budget AS budget
FROM periods
WHERE state IS NOT NULL
