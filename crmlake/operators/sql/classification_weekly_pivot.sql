-- Classified accounts per type label in 7-day bins counted from the start date, long form (DuckDB).
WITH r AS (
  SELECT coalesce(nullif(a.account_type, ''), 'Unclassified') AS account_type, cf.cf_925
  FROM accounts a JOIN accountscf cf ON a.accountid = cf.accountid
  WHERE cf.cf_925 > DATE '1970-01-01' AND cf.cf_925 >= DATE '2025-03-05' AND cf.cf_925 <= DATE '2025-05-21'
), w AS (SELECT CAST(s AS DATE) AS s FROM generate_series(TIMESTAMP '2025-03-05', TIMESTAMP '2025-05-21', INTERVAL 7 DAY) t(s)),
c AS (
  SELECT account_type, DATE '2025-03-05' + CAST(7 * (date_diff('day', DATE '2025-03-05', cf_925) // 7) AS INTEGER) AS s,
         count(*) AS n
  FROM r GROUP BY 1, 2
), l AS (SELECT DISTINCT account_type FROM r)
SELECT l.account_type,
       strftime(w.s, '%Y-%m-%d') || '_to_' || strftime(least(w.s + 6, DATE '2025-05-21'), '%Y-%m-%d') AS week,
       coalesce(c.n, 0) AS n
FROM l CROSS JOIN w LEFT JOIN c ON c.account_type = l.account_type AND c.s = w.s
