-- The 50 most active emails among typed events (DuckDB).
SELECT i.email, count(*) AS total_interactions, count(DISTINCT i.interaction_type_id) AS interaction_types_used,
       count(DISTINCT CAST(i.occurred_at AS DATE)) AS days_active, min(i.occurred_at) AS first_interaction,
       max(i.occurred_at) AS last_interaction,
       CAST(date_diff('day', CAST(min(i.occurred_at) AS DATE), CAST(max(i.occurred_at) AS DATE)) + 1 AS INTEGER) AS engagement_span_days,
       string_agg(DISTINCT t.name, ', ' ORDER BY t.name) AS interaction_types
FROM interactions i JOIN interaction_types t ON i.interaction_type_id = t.id
WHERE i.email IS NOT NULL
GROUP BY i.email
ORDER BY total_interactions DESC, i.email ASC
LIMIT 50
