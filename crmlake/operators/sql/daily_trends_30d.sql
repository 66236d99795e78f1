-- Daily volume, users, types and posts over the 30 days before midnight of the report day (DuckDB).
WITH g AS (
  SELECT CAST(occurred_at AS DATE) AS activity_date, count(*) AS total_interactions,
         count(DISTINCT email) AS unique_users, count(DISTINCT interaction_type_id) AS interaction_types_used,
         count(DISTINCT post_url) AS unique_posts_engaged
  FROM interactions WHERE occurred_at >= TIMESTAMP '2025-05-29 00:00:00'
  GROUP BY 1
)
SELECT activity_date, dayname(activity_date) AS day_of_week, total_interactions, unique_users,
       interaction_types_used, unique_posts_engaged,
       CAST((200 * total_interactions + unique_users) // NULLIF(2 * unique_users, 0) AS DOUBLE) / 100 AS avg_interactions_per_user
FROM g
