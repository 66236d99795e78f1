-- Contacts per exact email verdict by verdict date: 24 hours, 7 days, one month, all (DuckDB).
SELECT cf_907 AS email_status,
       count(*) FILTER (WHERE CAST(cf_923 AS TIMESTAMP) >= TIMESTAMP '2025-06-27 12:00:00') AS last_24h,
       count(*) FILTER (WHERE CAST(cf_923 AS TIMESTAMP) >= TIMESTAMP '2025-06-21 12:00:00') AS last_7d,
       count(*) FILTER (WHERE CAST(cf_923 AS TIMESTAMP) >= TIMESTAMP '2025-05-28 12:00:00') AS last_30d,
       count(*) AS total
FROM contactscf WHERE cf_907 IS NOT NULL AND cf_907 <> ''
GROUP BY cf_907
ORDER BY total DESC, email_status ASC
LIMIT 100
