-- The current campaigns per day of creation at +07:00.
WITH campaigns AS (
    SELECT * FROM campaign_changes
    QUALIFY row_number() OVER (PARTITION BY campaign_key ORDER BY source.ts_ms DESC NULLS LAST, seq DESC NULLS LAST) = 1
), dated AS (
    SELECT after.created_on AS created_on, (epoch_ms(after.created_on) + INTERVAL 7 HOUR)::DATE AS local_day
    FROM campaigns
    WHERE op IS DISTINCT FROM 'd' AND after.created_on IS NOT NULL
)
SELECT strftime(local_day, '%Y/%m/%d') AS partition_path, year(local_day)::INTEGER AS created_year,
    month(local_day)::INTEGER AS created_month, day(local_day)::INTEGER AS created_day, count(*) AS campaigns,
    count(*) FILTER (epoch_ms(created_on)::DATE <> local_day) AS shifted,
    min(created_on) AS min_created_on, max(created_on) AS max_created_on
FROM dated
GROUP BY local_day
