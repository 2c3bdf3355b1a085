-- The ten newest stored releases.
SELECT (row_number() OVER (ORDER BY ts DESC, oid, ts_date))::INTEGER AS row_no, oid, ts_date, ts, op, "values" AS document
FROM release_stored
QUALIFY row_no <= 10
