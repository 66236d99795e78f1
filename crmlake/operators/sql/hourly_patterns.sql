-- Volume and users per hour of day with each hour's share of all events (DuckDB).
WITH g AS (
  SELECT CAST(hour(occurred_at) AS INTEGER) AS hour_of_day, count(*) AS total_interactions,
         count(DISTINCT email) AS unique_users
  FROM interactions GROUP BY 1
), w AS (SELECT *, sum(total_interactions) OVER () AS all_n FROM g)
SELECT hour_of_day, total_interactions, unique_users,
       CAST((20000 * total_interactions + all_n) // NULLIF(2 * all_n, 0) AS DOUBLE) / 100 AS percentage_of_total
FROM w
