-- Sparse weekly address-work counts per stage, first 1000 cells, long form (DuckDB).
WITH e AS (
  SELECT module || '_Enhanced' AS metric_type, tagged_on AS ev_at FROM freetagged_objects
  WHERE tag_id = 12 AND tagger_id = 16 AND module IS NOT NULL AND tagged_on IS NOT NULL
  UNION ALL SELECT 'Accounts_Started', CAST(cf_943 AS TIMESTAMP) FROM accountscf WHERE cf_943 IS NOT NULL
  UNION ALL SELECT 'Contacts_Started', CAST(cf_941 AS TIMESTAMP) FROM contactscf WHERE cf_941 IS NOT NULL
), c AS (
  SELECT metric_type, CAST(ev_at AS DATE) - CAST(dayofweek(ev_at) - 1 AS INTEGER) AS s, count(*) AS n
  FROM e WHERE ev_at >= TIMESTAMP '2025-03-05 00:00:00' AND ev_at <= TIMESTAMP '2025-05-21 00:00:00'
  GROUP BY 1, 2 ORDER BY metric_type, s LIMIT 1000
), g AS (SELECT m.metric_type, w.s FROM (SELECT DISTINCT metric_type FROM c) m CROSS JOIN (SELECT DISTINCT s FROM c) w)
SELECT g.metric_type, strftime(g.s, '%Y-%m-%d') || ' → ' || strftime(g.s + 6, '%Y-%m-%d') AS week,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.metric_type = g.metric_type AND c.s = g.s
