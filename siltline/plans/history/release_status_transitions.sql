-- The moves from each stay of a release to its next.
WITH states AS (
    SELECT msg_key, source.ts_ms AS at_ms, source.ord AS ord, seq,
        CASE WHEN op = 'd' THEN 'deleted' WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS state
    FROM (SELECT *, TRY_CAST(after AS JSON) AS doc FROM release_changes)
    WHERE source.ts_ms IS NOT NULL AND state IS NOT NULL
), stays AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY msg_key ORDER BY at_ms, ord NULLS FIRST, seq)
), moves AS (
    SELECT msg_key, state AS from_status, lead(state) OVER history AS to_status, lead(at_ms) OVER history - at_ms AS took_ms
    FROM stays
    WINDOW history AS (PARTITION BY msg_key ORDER BY at_ms, ord NULLS FIRST, seq)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT msg_key) AS documents,
    avg(took_ms) AS mean_ms, max(took_ms) AS max_ms
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
