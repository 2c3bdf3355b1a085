-- Each message against the newest earlier one of its key.
WITH messages AS (
    SELECT DISTINCT seq, msg_key, ts_ms, epoch_ms(ts_ms)::DATE AS ts_date, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date
    FROM release_changes
), compared AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY msg_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts_ms AS behind
    FROM messages
)
SELECT arrival_date, count(*) AS messages, count(*) FILTER (ts_ms IS NULL) AS no_time,
    count(*) FILTER (behind > 0) AS out_of_order, max(behind) FILTER (behind > 0) AS max_behind_ms,
    count(*) FILTER (ts_date < arrival_date) AS past_partition,
    count(DISTINCT ts_date) FILTER (ts_date < arrival_date) AS reopened_partitions
FROM compared
GROUP BY arrival_date
