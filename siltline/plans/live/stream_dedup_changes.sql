-- The first copy of each change.
SELECT msg_key, source.ts_ms AS source_ts_ms, source.ord AS source_ord, seq, op, ts_ms, make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM release_changes
QUALIFY row_number() OVER (PARTITION BY msg_key, source.ts_ms, source.ord ORDER BY seq) = 1
