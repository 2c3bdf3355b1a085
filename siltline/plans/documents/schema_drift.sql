-- The fields whose kinds differ from those of the day before.
WITH documents AS (
    SELECT epoch_ms(ts_ms)::DATE AS ts_date, TRY_CAST(after AS JSON) AS doc FROM release_changes WHERE ts_ms IS NOT NULL AND json_type(doc) = 'OBJECT'
), seen AS (
    SELECT DISTINCT ts_date, e.key AS field,
        CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(e.type) END AS kind
    FROM documents, json_each(doc) e
    WHERE e.type <> 'NULL'
), kinds AS (
    SELECT ts_date, field, string_agg(kind, ',' ORDER BY kind) AS kinds FROM seen GROUP BY ALL
), days AS (
    SELECT ts_date, lag(ts_date) OVER (ORDER BY ts_date) AS previous_date FROM (SELECT DISTINCT ts_date FROM documents)
), candidates AS (
    SELECT DISTINCT d.ts_date, field, previous_date
    FROM days d JOIN kinds k ON k.ts_date IN (d.ts_date, d.previous_date)
    WHERE previous_date IS NOT NULL
)
SELECT c.ts_date, c.field, previous_date,
    CASE WHEN o.kinds IS NULL THEN 'added' WHEN n.kinds IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
    o.kinds AS old_kinds, n.kinds AS new_kinds
FROM candidates c
LEFT JOIN kinds o ON o.field = c.field AND o.ts_date = c.previous_date
LEFT JOIN kinds n ON n.field = c.field AND n.ts_date = c.ts_date
WHERE o.kinds IS DISTINCT FROM n.kinds
