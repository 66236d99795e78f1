-- Sparse weekly counts of contacts per email verdict by verdict date, long form (DuckDB).
WITH c AS (
  SELECT cf_907 AS email_status, cf_923 - CAST(dayofweek(cf_923) - 1 AS INTEGER) AS s, count(*) AS n
  FROM contactscf
  WHERE cf_907 IS NOT NULL AND cf_907 <> '' AND cf_923 >= DATE '2025-03-05' AND cf_923 <= DATE '2025-05-21'
  GROUP BY 1, 2
), g AS (SELECT m.email_status, w.s FROM (SELECT DISTINCT email_status FROM c) m CROSS JOIN (SELECT DISTINCT s FROM c) w)
SELECT g.email_status, strftime(g.s, '%Y-%m-%d') || ' → ' || strftime(g.s + 6, '%Y-%m-%d') AS week,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.email_status = g.email_status AND c.s = g.s
