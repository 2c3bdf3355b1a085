-- Each day's best change per key against the best of all earlier days.
WITH changes AS (
    SELECT *, ts_ms AS ts, epoch_ms(ts_ms)::DATE AS ts_date,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS oid
    FROM (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END AS JSON) AS doc FROM release_changes)
), offers AS (
    SELECT make_timestamp(epoch_us(arrived_at))::DATE AS batch_date, ts_date, oid, count(*) AS n, max(ts) AS ts
    FROM changes WHERE oid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), met AS (
    SELECT *, (
        SELECT max(e.ts) FROM offers e WHERE e.oid = o.oid AND e.ts_date = o.ts_date AND e.batch_date < o.batch_date
    ) AS stored_ts
    FROM offers o
)
SELECT batch_date, ts_date, sum(n)::BIGINT AS incoming_rows, count(*) FILTER (stored_ts IS NULL) AS inserted,
    count(*) FILTER (ts >= stored_ts) AS updated, count(*) FILTER (ts < stored_ts) AS ignored,
    (SELECT count(DISTINCT oid) FROM offers e WHERE e.ts_date = met.ts_date AND e.batch_date <= met.batch_date) AS partition_rows
FROM met
GROUP BY batch_date, ts_date
