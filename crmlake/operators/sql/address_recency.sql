-- Address-work events per stage counted back from midnight of the report day (DuckDB).
WITH e AS (
  SELECT module || '_Enhanced' AS metric_type, tagged_on AS ev_at FROM freetagged_objects
  WHERE tag_id = 12 AND tagger_id = 16 AND module IS NOT NULL
  UNION ALL SELECT 'Accounts_Started', CAST(cf_943 AS TIMESTAMP) FROM accountscf WHERE cf_943 IS NOT NULL
  UNION ALL SELECT 'Contacts_Started', CAST(cf_941 AS TIMESTAMP) FROM contactscf WHERE cf_941 IS NOT NULL
)
SELECT metric_type AS module,
       count(*) FILTER (WHERE ev_at >= TIMESTAMP '2025-06-27 00:00:00') AS last_24h,
       count(*) FILTER (WHERE ev_at >= TIMESTAMP '2025-06-21 00:00:00') AS last_7d,
       count(*) FILTER (WHERE ev_at >= TIMESTAMP '2025-05-29 00:00:00') AS last_30d,
       count(*) AS total
FROM e GROUP BY metric_type
