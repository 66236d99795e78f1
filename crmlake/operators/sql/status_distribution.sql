-- Typed events per type and raw status with the status's share within its type (DuckDB).
WITH g AS (
  SELECT t.name AS interaction_type, i.status AS raw_status, count(*) AS cnt, count(DISTINCT i.email) AS unique_users
  FROM interactions i JOIN interaction_types t ON i.interaction_type_id = t.id
  GROUP BY t.name, i.status
), w AS (SELECT *, sum(cnt) OVER (PARTITION BY interaction_type) AS type_n FROM g)
SELECT interaction_type, coalesce(raw_status, 'No Status') AS status, cnt AS "count", unique_users,
       CAST((20000 * cnt + type_n) // NULLIF(2 * type_n, 0) AS DOUBLE) / 100 AS pct_within_type
FROM w
