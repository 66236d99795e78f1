-- The 100 posts with the most typed events (DuckDB).
SELECT i.post_url, count(*) AS total_interactions, count(DISTINCT i.email) AS unique_engagers,
       count(DISTINCT i.interaction_type_id) AS interaction_types, count(DISTINCT i.status) AS unique_statuses,
       min(i.occurred_at) AS first_interaction, max(i.occurred_at) AS last_interaction,
       CAST(date_diff('day', CAST(min(i.occurred_at) AS DATE), CAST(max(i.occurred_at) AS DATE)) + 1 AS INTEGER) AS engagement_span_days,
       string_agg(DISTINCT t.name, ', ' ORDER BY t.name) AS interaction_types_list
FROM interactions i JOIN interaction_types t ON i.interaction_type_id = t.id
WHERE i.post_url IS NOT NULL
GROUP BY i.post_url
ORDER BY total_interactions DESC, i.post_url ASC
LIMIT 100
