-- The result of a run without any failure.
SELECT _id, seq, status, amount, updatedAt, count(*) OVER (PARTITION BY _id) AS logged_rows
FROM redeem_rows
WHERE _id <> ''
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, seq DESC NULLS LAST) = 1
