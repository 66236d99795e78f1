-- Per known interaction type: volume, users, share, events per user, first/last, active days (DuckDB).
WITH g AS (
  SELECT t.name AS interaction_type, t.description, count(*) AS total_count,
         count(DISTINCT i.email) AS unique_users, min(i.occurred_at) AS first_occurrence,
         max(i.occurred_at) AS last_occurrence, count(DISTINCT CAST(i.occurred_at AS DATE)) AS active_days
  FROM interactions i JOIN interaction_types t ON i.interaction_type_id = t.id
  GROUP BY t.id, t.name, t.description
), w AS (SELECT *, sum(total_count) OVER () AS all_n FROM g)
SELECT interaction_type, description, total_count, unique_users,
       CAST((20000 * total_count + all_n) // NULLIF(2 * all_n, 0) AS DOUBLE) / 100 AS percentage_of_total,
       CAST((200 * total_count + unique_users) // NULLIF(2 * unique_users, 0) AS DOUBLE) / 100 AS avg_per_user,
       first_occurrence, last_occurrence, active_days
FROM w
