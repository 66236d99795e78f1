-- Typed events per type and raw status in the last four weeks before midnight of the report day (DuckDB).
SELECT t.name AS interaction_type, coalesce(i.status, 'No Status') AS status,
       CAST(count(*) FILTER (WHERE i.occurred_at >= TIMESTAMP '2025-06-21 00:00:00') AS BIGINT) AS current_week,
       CAST(count(*) FILTER (WHERE i.occurred_at >= TIMESTAMP '2025-06-14 00:00:00' AND i.occurred_at < TIMESTAMP '2025-06-21 00:00:00') AS BIGINT) AS previous_week,
       CAST(count(*) FILTER (WHERE i.occurred_at >= TIMESTAMP '2025-06-07 00:00:00' AND i.occurred_at < TIMESTAMP '2025-06-14 00:00:00') AS BIGINT) AS two_weeks_ago,
       CAST(count(*) FILTER (WHERE i.occurred_at >= TIMESTAMP '2025-05-31 00:00:00' AND i.occurred_at < TIMESTAMP '2025-06-07 00:00:00') AS BIGINT) AS three_weeks_ago,
       count(*) AS total_4_weeks
FROM interactions i JOIN interaction_types t ON i.interaction_type_id = t.id
WHERE i.occurred_at >= TIMESTAMP '2025-05-31 00:00:00'
GROUP BY t.name, i.status
