-- Counts and ranges for each top-level field of the current documents.
WITH feeds AS (
    SELECT 'release' AS feed, * FROM release_changes
    UNION ALL SELECT 'request', * FROM request_changes
), latest AS (
    SELECT feed, op, TRY_CAST(after AS JSON) AS doc FROM feeds
    QUALIFY row_number() OVER (PARTITION BY feed, msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
), documents AS (
    SELECT feed, doc, count(*) OVER (PARTITION BY feed) AS in_feed FROM latest WHERE op IS DISTINCT FROM 'd' AND json_type(doc) = 'OBJECT'
), entries AS (
    SELECT feed, in_feed, e.key AS field, e.type,
        CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS string,
        CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN e.value::DOUBLE END AS number
    FROM documents, json_each(doc) e
)
SELECT feed, field, count(*) AS present, count(*) FILTER (type = 'NULL') AS null_values, max(in_feed) - count(*) AS missing,
    count(DISTINCT string) AS distinct_strings, max(length(string)) AS max_length,
    min(number) AS min_number, max(number) AS max_number
FROM entries
GROUP BY feed, field
