-- Each campaign change against the one before it in the database's log.
WITH first_copies AS (
    SELECT * FROM campaign_changes
    QUALIFY row_number() OVER (PARTITION BY campaign_key, source.file, source.pos ORDER BY seq) = 1
), chained AS (
    SELECT *, lag(seq) OVER log AS previous_seq, lag(op) OVER log AS previous_op, lag(after) OVER log AS previous_after
    FROM first_copies
    WINDOW log AS (PARTITION BY campaign_key ORDER BY source.file NULLS FIRST, source.pos NULLS FIRST)
)
SELECT seq, campaign_key, op,
    CASE
        WHEN op IN ('u', 'd') AND previous_seq IS NULL THEN 'no_start'
        WHEN op IN ('u', 'd') AND before IS DISTINCT FROM previous_after THEN 'mismatch'
        WHEN op = 'c' AND previous_seq IS NOT NULL AND previous_op IS DISTINCT FROM 'd' THEN 'created_twice'
    END AS issue,
    previous_seq
FROM chained
WHERE issue IS NOT NULL
