-- The 50 emails with the highest rounded events per day between first and last event (DuckDB).
WITH u AS (
  SELECT email, min(occurred_at) AS first_interaction, max(occurred_at) AS last_interaction, count(*) AS n,
         CAST(date_diff('day', CAST(min(occurred_at) AS DATE), CAST(max(occurred_at) AS DATE)) AS INTEGER) AS span
  FROM interactions WHERE email IS NOT NULL GROUP BY email
)
SELECT email, first_interaction, last_interaction, n AS total_interactions, span AS days_between_first_last,
       CAST((200 * n + span) // NULLIF(2 * span, 0) AS DOUBLE) / 100 AS interactions_per_day
FROM u WHERE n > 1 AND span > 0
ORDER BY interactions_per_day DESC, email ASC
LIMIT 50
