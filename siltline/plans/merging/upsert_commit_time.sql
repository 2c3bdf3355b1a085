-- The best row of each redemption's last arrival day.
SELECT _id, make_timestamp(epoch_us(arrived_at))::DATE AS batch_date, seq, updatedAt, status, amount,
    updatedAt IS DISTINCT FROM max(updatedAt) OVER (PARTITION BY _id) AS stale
FROM redeem_rows
WHERE _id <> ''
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY batch_date DESC NULLS LAST, updatedAt DESC NULLS LAST, seq DESC NULLS LAST) = 1
