-- One-row repeat rate over users with an email (DuckDB).
WITH u AS (SELECT email, count(*) AS n FROM interactions WHERE email IS NOT NULL GROUP BY email),
a AS (
  SELECT count(*) AS total, sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS one_time,
         sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS ret, sum(n) AS nsum, max(n) AS mx
  FROM u
)
SELECT total AS total_users_with_email, CAST(one_time AS BIGINT) AS one_time_users,
       CAST(ret AS BIGINT) AS returning_users,
       CAST((20000 * ret + total) // NULLIF(2 * total, 0) AS DOUBLE) / 100 AS retention_rate_pct,
       CAST((200 * nsum + total) // NULLIF(2 * total, 0) AS DOUBLE) / 100 AS avg_interactions_per_user,
       CAST(mx AS BIGINT) AS max_interactions_by_single_user
FROM a
