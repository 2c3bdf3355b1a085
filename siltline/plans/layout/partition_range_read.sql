-- One week of stored releases, once for each folder style.
SELECT unnest(['named', 'bare']) AS layout, ts_date, oid, ts, length("values") AS document_length
FROM release_stored
WHERE ts_date BETWEEN '2025-02-20' AND '2025-02-26'
