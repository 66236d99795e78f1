-- Dense weekly typed-event counts per type and normalized status with totals, long form (DuckDB).
WITH k AS (
  SELECT t.name AS interaction_type,
         CASE WHEN i.interaction_type_id = 2 AND i.status ILIKE '%like%' THEN 'Like'
              WHEN i.interaction_type_id = 2 AND i.status ILIKE '%comment%' THEN 'Comment'
              WHEN i.interaction_type_id = 2 AND i.status ILIKE '%repost%' THEN 'Share'
              ELSE coalesce(i.status, 'No Status') END AS status,
         i.occurred_at AS ev_at
  FROM interactions i JOIN interaction_types t ON i.interaction_type_id = t.id
  WHERE i.occurred_at >= TIMESTAMP '2025-03-03 00:00:00' AND i.occurred_at <= TIMESTAMP '2025-05-21 00:00:00'
), g AS (SELECT interaction_type, status, count(*) AS total_interactions FROM k GROUP BY 1, 2),
w AS (SELECT CAST(s AS DATE) AS s FROM generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-05-21', INTERVAL 7 DAY) t(s))
SELECT g.interaction_type, g.status,
       strftime(w.s, '%Y-%m-%d') || '_to_' || strftime(w.s + 6, '%Y-%m-%d') AS week,
       count(k.ev_at) AS n, g.total_interactions
FROM g CROSS JOIN w
LEFT JOIN k ON k.interaction_type = g.interaction_type AND k.status = g.status
           AND k.ev_at >= CAST(w.s AS TIMESTAMP) AND k.ev_at <= CAST(w.s + 6 AS TIMESTAMP)
GROUP BY g.interaction_type, g.status, w.s, g.total_interactions
