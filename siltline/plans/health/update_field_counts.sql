-- Messages and documents per action and path.
WITH feeds AS (
    SELECT 'release' AS feed, * FROM release_changes
    UNION ALL SELECT 'request', * FROM request_changes
), edits AS (
    SELECT feed, seq, msg_key, 'set' AS action, unnest(json_keys(TRY_CAST(updateDescription.updatedFields AS JSON))) AS path FROM feeds
    UNION ALL SELECT feed, seq, msg_key, 'removed', unnest(updateDescription.removedFields) FROM feeds
    UNION ALL SELECT feed, seq, msg_key, 'truncated', unnest(updateDescription.truncatedArrays).field FROM feeds
)
SELECT feed, action, path, count(DISTINCT seq) AS messages, count(DISTINCT msg_key) AS documents
FROM edits
WHERE path IS NOT NULL
GROUP BY ALL
