-- Documents with fewer distinct version numbers than their lowest and highest one span.
WITH changes AS (
    SELECT 'release' AS feed, * FROM release_changes UNION ALL BY NAME SELECT 'request' AS feed, * FROM request_changes
), documents AS (
    SELECT feed, msg_key, TRY_CAST(unnest([after, updateDescription.updatedFields]) AS JSON) AS doc FROM changes
), versions AS (
    SELECT feed, msg_key, TRY_CAST(doc ->> '$.__v' AS BIGINT) AS version
    FROM documents WHERE json_type(doc, '$.__v') LIKE '%BIGINT'
)
SELECT feed, msg_key, min(version) AS first_version, max(version) AS last_version,
    last_version - first_version + 1 - count(DISTINCT version) AS missing_versions
FROM versions GROUP BY feed, msg_key HAVING missing_versions > 0
