-- Classified accounts per type label with recency counts and oldest/newest dates (DuckDB).
WITH j AS (
  SELECT coalesce(nullif(a.account_type, ''), 'Unclassified') AS account_type, cf.cf_925
  FROM accounts a JOIN accountscf cf ON a.accountid = cf.accountid
  WHERE cf.cf_925 > DATE '1970-01-01'
), o AS (SELECT min(cf_925) AS overall FROM accountscf WHERE cf_925 > DATE '1970-01-01')
SELECT account_type,
       count(*) FILTER (WHERE CAST(cf_925 AS TIMESTAMP) >= TIMESTAMP '2025-06-27 12:00:00') AS last_24h,
       count(*) FILTER (WHERE CAST(cf_925 AS TIMESTAMP) >= TIMESTAMP '2025-06-21 12:00:00') AS last_7d,
       count(*) FILTER (WHERE CAST(cf_925 AS TIMESTAMP) >= TIMESTAMP '2025-05-29 12:00:00') AS last_30d,
       count(*) AS total, min(cf_925) AS oldest_date, max(cf_925) AS newest_date,
       (SELECT overall FROM o) AS overall_oldest_date
FROM j GROUP BY account_type
