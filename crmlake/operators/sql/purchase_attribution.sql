-- Touches of buyers before their first purchase, by source and channel (DuckDB).
WITH blanks AS (  -- every character that Unicode counts as white space
  SELECT string_agg(chr(c::INT), '') AS b FROM (
    SELECT unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288] || range(8192, 8203)) AS c)
), buyers AS (
  SELECT nullif(lower(trim(email, (SELECT b FROM blanks))), '') AS email, min(cf_929) AS bought FROM contactdetails d JOIN crmentity ON crmid = contactid AND deleted = 0
  JOIN contactscf c ON c.contactid = d.contactid AND cf_929 IS NOT NULL GROUP BY 1
), touches AS (
  SELECT nullif(lower(trim(email, (SELECT b FROM blanks))), '') AS email, 'interaction' AS source, name AS channel, occurred_at AS moment
  FROM interactions LEFT JOIN interaction_types t ON t.id = interaction_type_id
  UNION ALL SELECT nullif(lower(trim(email, (SELECT b FROM blanks))), ''), 'click', campaign_id, timestamp FROM email_clicks
), ranked AS (
  SELECT email, source, channel, 1.0::DOUBLE / count(*) OVER (PARTITION BY email) AS credit,
         row_number() OVER (PARTITION BY email ORDER BY moment, source, channel NULLS LAST) AS up,
         row_number() OVER (PARTITION BY email ORDER BY moment DESC, source, channel NULLS LAST) AS down
  FROM touches JOIN buyers USING (email) WHERE moment < bought
)
SELECT source, channel, count(*) AS touches, count(DISTINCT email) AS buyers, count(*) FILTER (WHERE up = 1) AS first_touch_buyers,
       count(*) FILTER (WHERE down = 1) AS last_touch_buyers, sum(credit) AS credit
FROM ranked GROUP BY source, channel
