-- The basket items in the newest envelope of each redemption, unless that is a delete.
WITH messages AS (
    SELECT seq, msg_key, TRY_CAST(msg_value AS JSON) AS message FROM redeem_messages
), envelopes AS (
    SELECT seq, msg_key,
        CASE WHEN json_type(message, '$.payload') = 'OBJECT' THEN message -> '$.payload' ELSE message END AS envelope
    FROM messages WHERE json_type(message) = 'OBJECT'
), newest AS (
    SELECT msg_key, envelope ->> '$.op' AS op,
        CASE WHEN json_type(envelope, '$.after') = 'VARCHAR' THEN TRY_CAST(envelope ->> '$.after' AS JSON) END AS doc,
        CASE WHEN json_type(envelope, '$.ts_ms') LIKE '%BIGINT' THEN (envelope ->> '$.ts_ms')::BIGINT END AS ts_ms
    FROM envelopes
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, seq DESC) = 1
), items AS (
    SELECT msg_key, unnest(range(len(basket)))::INTEGER AS item_pos, unnest(basket) AS item
    FROM (SELECT msg_key, json_extract(doc, '$.basket[*]') AS basket FROM newest WHERE op IS DISTINCT FROM 'd')
)
SELECT msg_key, item_pos,
    CASE WHEN json_type(item, '$.sku') = 'VARCHAR' THEN item ->> '$.sku' END AS sku,
    CASE WHEN json_type(item, '$.qty') LIKE '%BIGINT' THEN (item ->> '$.qty')::BIGINT END AS qty,
    CASE WHEN json_type(item, '$.price') LIKE '%BIGINT' THEN (item ->> '$.price')::BIGINT END AS price
FROM items
