-- Monthly volume, active users, types, posts, events per user and active days (DuckDB).
WITH g AS (
  SELECT CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month,
         strftime(occurred_at, '%Y-%m') AS year_month, count(*) AS total_interactions,
         count(DISTINCT email) AS monthly_active_users, count(DISTINCT interaction_type_id) AS interaction_types_used,
         count(DISTINCT post_url) AS unique_posts, count(DISTINCT CAST(occurred_at AS DATE)) AS active_days_in_month
  FROM interactions GROUP BY 1, 2, 3
)
SELECT year, month, year_month, total_interactions, monthly_active_users, interaction_types_used, unique_posts,
       CAST((200 * total_interactions + monthly_active_users) // NULLIF(2 * monthly_active_users, 0) AS DOUBLE) / 100 AS avg_interactions_per_user,
       active_days_in_month
FROM g
