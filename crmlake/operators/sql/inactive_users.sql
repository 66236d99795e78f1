-- The 100 emails idle longest among those last seen more than 30 days before the report day (DuckDB).
WITH u AS (
  SELECT email, max(occurred_at) AS last_interaction,
         CAST(date_diff('day', CAST(max(occurred_at) AS DATE), DATE '2025-06-28') AS INTEGER) AS idle,
         count(*) AS n, count(DISTINCT interaction_type_id) AS types
  FROM interactions WHERE email IS NOT NULL GROUP BY email
)
SELECT email, last_interaction, idle AS days_since_last_interaction, n AS total_historical_interactions,
       types AS interaction_types_used
FROM u WHERE idle > 30
ORDER BY days_since_last_interaction DESC, email ASC
LIMIT 100
