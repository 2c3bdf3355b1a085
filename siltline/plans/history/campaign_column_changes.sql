-- The columns in which the two images of a campaign update differ.
WITH pairs AS (
    SELECT seq, unnest(['campaign_id', 'name', 'merchant', 'status', 'discount_pct', 'quota', 'budget', 'terms', 'created_on']) AS column_name,
        campaign_key, source.ts_ms AS source_ts_ms,
        unnest([
            before.campaign_id::VARCHAR, before.name::VARCHAR, before.merchant::VARCHAR,
            before.status::VARCHAR, before.discount_pct::VARCHAR, before.quota::VARCHAR,
            before.budget::VARCHAR, before.terms::VARCHAR, before.created_on::VARCHAR
        ]) AS old_value,
        unnest([
            after.campaign_id::VARCHAR, after.name::VARCHAR, after.merchant::VARCHAR,
            after.status::VARCHAR, after.discount_pct::VARCHAR, after.quota::VARCHAR,
            after.budget::VARCHAR, after.terms::VARCHAR, after.created_on::VARCHAR
        ]) AS new_value
    FROM campaign_changes
    WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
)
SELECT DISTINCT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
