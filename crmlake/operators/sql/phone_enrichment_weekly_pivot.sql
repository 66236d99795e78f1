-- Sparse weekly counts of successful phone lookups per platform, long form (DuckDB).
WITH c AS (
  SELECT coalesce(Platform, 'Unknown') AS platform,
         CAST(Datetime AS DATE) - CAST(dayofweek(Datetime) - 1 AS INTEGER) AS s, count(*) AS n
  FROM phone_enrichment_logs
  WHERE Phone IS NOT NULL AND Phone NOT IN ('', 'None')
    AND Datetime >= TIMESTAMP '2025-03-05 00:00:00' AND Datetime <= TIMESTAMP '2025-05-21 00:00:00'
  GROUP BY 1, 2
), g AS (SELECT m.platform, w.s FROM (SELECT DISTINCT platform FROM c) m CROSS JOIN (SELECT DISTINCT s FROM c) w)
SELECT g.platform, strftime(g.s, '%Y-%m-%d') || ' → ' || strftime(g.s + 6, '%Y-%m-%d') AS week,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.platform = g.platform AND c.s = g.s
