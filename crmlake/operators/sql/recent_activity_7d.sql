-- Typed events of the last seven days per date and type, with the statuses seen (DuckDB).
SELECT CAST(i.occurred_at AS DATE) AS activity_date, t.name AS interaction_type, count(*) AS interactions,
       count(DISTINCT i.email) AS unique_users,
       string_agg(DISTINCT i.status, ', ' ORDER BY i.status) AS statuses_used
FROM interactions i JOIN interaction_types t ON i.interaction_type_id = t.id
WHERE i.occurred_at >= TIMESTAMP '2025-06-21 00:00:00'
GROUP BY 1, 2
