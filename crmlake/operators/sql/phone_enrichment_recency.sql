-- Successful phone lookups per raw platform, platforms without successes included (DuckDB).
WITH g AS (
  SELECT Platform AS raw,
         count(*) FILTER (WHERE ok AND Datetime >= TIMESTAMP '2025-06-27 12:00:00') AS last_24h,
         count(*) FILTER (WHERE ok AND Datetime >= TIMESTAMP '2025-06-21 12:00:00') AS last_7d,
         count(*) FILTER (WHERE ok AND Datetime >= TIMESTAMP '2025-05-29 12:00:00') AS last_30d,
         count(*) FILTER (WHERE ok) AS total
  FROM (SELECT *, coalesce(Phone IS NOT NULL AND Phone NOT IN ('', 'None'), false) AS ok FROM phone_enrichment_logs)
  GROUP BY Platform
)
SELECT coalesce(nullif(raw, ''), 'Unknown') AS platform, last_24h, last_7d, last_30d, total
FROM g ORDER BY total DESC, raw ASC NULLS FIRST LIMIT 100
