-- Every chat message in the stored releases.
WITH stored AS (SELECT *, TRY_CAST("values" AS JSON) AS doc FROM release_stored), entries AS (
    SELECT ts_date, oid, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS entry_pos
    FROM (SELECT *, json_extract(doc, '$.metadata.metadata.entry[*]') AS items FROM stored)
), changes AS (
    SELECT ts_date, oid, entry_pos, unnest(items) AS change, generate_subscripts(items, 1) - 1 AS change_pos
    FROM (SELECT *, json_extract(entry, '$.changes[*]') AS items FROM entries)
), messages AS (
    SELECT ts_date, oid, entry_pos, change_pos, unnest(items) AS m, generate_subscripts(items, 1) - 1 AS message_pos
    FROM (SELECT *, json_extract(change, '$.value.messages[*]') AS items FROM changes)
)
SELECT ts_date, oid, entry_pos::INTEGER AS entry_pos, change_pos::INTEGER AS change_pos, message_pos::INTEGER AS message_pos,
    CASE WHEN json_type(m, '$.id') = 'VARCHAR' THEN m ->> '$.id' END AS message_id,
    CASE WHEN json_type(m, '$.text.body') = 'VARCHAR' THEN m ->> '$.text.body' END AS message_text,
    CASE WHEN json_type(m, '$.referral.body') = 'VARCHAR' THEN m ->> '$.referral.body' END AS message_body,
    CASE WHEN json_type(m, '$.referral.source_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN m ->> '$.referral.source_id' END AS meta_ads_id
FROM messages
