-- The release messages per two-minute run.
WITH runs AS (
    SELECT time_bucket(INTERVAL 2 MINUTE, make_timestamp(epoch_us(arrived_at))) + INTERVAL 2 MINUTE AS run_at,
        count(DISTINCT seq) AS messages, min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT msg_key) AS documents,
        count(DISTINCT epoch_ms(ts_ms)::DATE) AS partitions_touched, min(epoch_ms(ts_ms)::DATE) AS oldest_partition
    FROM release_changes GROUP BY ALL
)
SELECT *, (sum(messages) OVER (ORDER BY run_at))::BIGINT AS messages_so_far FROM runs
