-- The last updated row per coupon code and outlet.
SELECT coupon_code, outlet, _id, status, amount, updatedAt
FROM redeem_rows
WHERE coupon_code IS NOT NULL OR outlet IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coupon_code, outlet ORDER BY updatedAt DESC NULLS LAST, seq DESC NULLS LAST) = 1
