-- The campaigns whose last image in the database's log has no delete after it.
WITH placed AS (
    SELECT *, (coalesce(source.file, ''), coalesce(source.pos, -1), coalesce(source.row, -1), seq) AS place
    FROM campaign_changes
), images AS (
    SELECT campaign_key, arg_max(after, place) AS image, max(place) AS place
    FROM placed WHERE op IS DISTINCT FROM 'd' AND after IS NOT NULL GROUP BY campaign_key
)
SELECT campaign_key AS campaign_id, strftime(epoch_ms(image.created_on), '%Y-%m-%d') AS created_date,
       image.name, image.merchant, image.status, image.discount_pct, image.quota, image.budget
FROM images
WHERE NOT EXISTS (FROM placed d WHERE d.op = 'd' AND d.campaign_key = images.campaign_key AND d.place > images.place)
