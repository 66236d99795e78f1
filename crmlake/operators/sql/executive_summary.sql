-- One-row overview of the interaction log (DuckDB).
WITH a AS (
  SELECT count(*) AS n, count(DISTINCT email) AS users, count(DISTINCT interaction_type_id) AS types,
         count(DISTINCT post_url) AS posts, min(occurred_at) AS first_at, max(occurred_at) AS last_at
  FROM interactions
), b AS (
  SELECT *, CAST(date_diff('day', CAST(first_at AS DATE), CAST(last_at AS DATE)) AS INTEGER) AS span FROM a
)
SELECT n AS total_interactions, users AS total_unique_users, types AS total_interaction_types,
       posts AS total_unique_posts,
       CAST((200 * n + users) // NULLIF(2 * users, 0) AS DOUBLE) / 100 AS avg_interactions_per_user,
       first_at AS first_interaction_date, last_at AS last_interaction_date, span AS days_of_activity,
       CAST((200 * n + span) // NULLIF(2 * span, 0) AS DOUBLE) / 100 AS avg_daily_interactions
FROM b
