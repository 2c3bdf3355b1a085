-- The releases that are stored under more than one day.
WITH stored AS (SELECT *, TRY_CAST("values" AS JSON) AS doc FROM release_stored)
SELECT oid, count(*) AS partition_count, min(ts_date) AS first_date, max(ts_date) AS last_date,
    first(status ORDER BY ts_date) AS first_status, last(status ORDER BY ts_date) AS last_status,
    last(op ORDER BY ts_date) IS NOT DISTINCT FROM 'd' AS ends_deleted
FROM (SELECT *, CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status FROM stored)
GROUP BY oid
HAVING count(*) > 1
