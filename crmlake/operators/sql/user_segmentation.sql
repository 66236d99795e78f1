-- Users banded by event count into five segments (DuckDB).
WITH u AS (
  SELECT email, count(*) AS n, count(DISTINCT CAST(occurred_at AS DATE)) AS d
  FROM interactions WHERE email IS NOT NULL GROUP BY email
), s AS (
  SELECT CASE WHEN n >= 20 THEN 'Power Users (20+)' WHEN n >= 10 THEN 'Active Users (10-19)'
              WHEN n >= 5 THEN 'Regular Users (5-9)' WHEN n >= 2 THEN 'Casual Users (2-4)'
              ELSE 'One-time Users (1)' END AS user_segment,
         count(*) AS users, sum(n) AS nsum, sum(d) AS dsum
  FROM u GROUP BY 1
), w AS (SELECT *, sum(users) OVER () AS all_users FROM s)
SELECT user_segment, users AS users_in_segment,
       CAST((20000 * users + all_users) // NULLIF(2 * all_users, 0) AS DOUBLE) / 100 AS percentage_of_users,
       CAST(nsum AS BIGINT) AS total_interactions_from_segment,
       CAST((200 * nsum + users) // NULLIF(2 * users, 0) AS DOUBLE) / 100 AS avg_interactions_per_user,
       CAST((200 * dsum + users) // NULLIF(2 * users, 0) AS DOUBLE) / 100 AS avg_days_active
FROM w
