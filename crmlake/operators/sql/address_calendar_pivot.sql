-- Dense calendar-week address-work counts per stage with totals, long form (DuckDB).
WITH e AS (
  SELECT module || '_Enhanced' AS metric_type, tagged_on AS ev_at FROM freetagged_objects
  WHERE tag_id = 12 AND tagger_id = 16 AND module IS NOT NULL AND tagged_on IS NOT NULL
  UNION ALL SELECT 'Accounts_Started', CAST(cf_943 AS TIMESTAMP) FROM accountscf WHERE cf_943 IS NOT NULL
  UNION ALL SELECT 'Contacts_Started', CAST(cf_941 AS TIMESTAMP) FROM contactscf WHERE cf_941 IS NOT NULL
), k AS (SELECT * FROM e WHERE ev_at >= TIMESTAMP '2025-03-03 00:00:00' AND ev_at <= TIMESTAMP '2025-05-21 00:00:00'),
w AS (SELECT CAST(s AS DATE) AS s FROM generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-05-21', INTERVAL 7 DAY) t(s)),
t AS (SELECT metric_type, count(*) AS total FROM k GROUP BY 1),
c AS (
  SELECT metric_type, CAST(ev_at AS DATE) - CAST(isodow(ev_at) - 1 AS INTEGER) AS s, count(*) AS n
  FROM k WHERE ev_at = CAST(CAST(ev_at AS DATE) AS TIMESTAMP) GROUP BY 1, 2
)
SELECT t.metric_type AS module,
       strftime(w.s, '%Y-%m-%d') || '_to_' || strftime(least(w.s + 6, DATE '2025-05-21'), '%Y-%m-%d') AS week,
       coalesce(c.n, 0) AS n, t.total
FROM t CROSS JOIN w LEFT JOIN c ON c.metric_type = t.metric_type AND c.s = w.s
