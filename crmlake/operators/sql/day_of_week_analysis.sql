-- Volume, users, mean hour and types per weekday, Sunday = 1 (DuckDB).
WITH g AS (
  SELECT dayname(occurred_at) AS day_name, CAST(dayofweek(occurred_at) + 1 AS INTEGER) AS day_number,
         count(*) AS total_interactions, count(DISTINCT email) AS unique_users,
         sum(hour(occurred_at)) AS hs, count(occurred_at) AS hn,
         count(DISTINCT interaction_type_id) AS interaction_types_used
  FROM interactions GROUP BY 1, 2
)
SELECT day_name, day_number, total_interactions, unique_users,
       CAST((200 * hs + hn) // NULLIF(2 * hn, 0) AS DOUBLE) / 100 AS avg_hour_of_interaction,
       interaction_types_used
FROM g
