-- Chains walked downwards from their roots; coupons that are never reached hang on a cycle.
WITH RECURSIVE links AS (
    SELECT CASE WHEN json_type(doc, '$.coupon_code') = 'VARCHAR' THEN doc ->> '$.coupon_code' END AS code,
        CASE WHEN json_type(doc, '$.replaces') = 'VARCHAR' THEN doc ->> '$.replaces' END AS parent
    FROM (SELECT *, TRY_CAST(after AS JSON) AS doc FROM release_changes)
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
), reached AS (
    SELECT code, coalesce(parent, code) AS root_code, (parent IS NOT NULL)::INTEGER AS depth, parent IS NULL AS root_known
    FROM links
    WHERE parent IS NULL OR parent NOT IN (SELECT code FROM links)
    UNION ALL
    SELECT links.code, root_code, depth + 1, root_known FROM links JOIN reached ON links.parent = reached.code
)
SELECT code AS coupon_code, root_code, depth, root_known,
    CASE WHEN root_code IS NOT NULL THEN count(*) OVER (PARTITION BY root_code) END AS chain_size
FROM links LEFT JOIN reached USING (code)
