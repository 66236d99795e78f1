-- Non-zero cells of the four weekly pivots over the widened range 2025-03-03..2025-05-25, plus contact counts (DuckDB).
WITH cls AS (
  SELECT coalesce(nullif(a.account_type, ''), 'Unclassified') AS g,
         DATE '2025-03-03' + CAST(7 * (date_diff('day', DATE '2025-03-03', cf.cf_925) // 7) AS INTEGER) AS s
  FROM accounts a JOIN accountscf cf ON a.accountid = cf.accountid
  WHERE cf.cf_925 > DATE '1970-01-01' AND cf.cf_925 >= DATE '2025-03-03' AND cf.cf_925 <= DATE '2025-05-25'
), ph AS (
  SELECT coalesce(Platform, 'Unknown') AS g, CAST(Datetime AS DATE) - CAST(dayofweek(Datetime) - 1 AS INTEGER) AS s
  FROM phone_enrichment_logs
  WHERE Phone IS NOT NULL AND Phone NOT IN ('', 'None')
    AND Datetime >= TIMESTAMP '2025-03-03 00:00:00' AND Datetime <= TIMESTAMP '2025-05-25 00:00:00'
), em AS (
  SELECT cf_907 AS g, cf_923 - CAST(dayofweek(cf_923) - 1 AS INTEGER) AS s
  FROM contactscf
  WHERE cf_907 IS NOT NULL AND cf_907 <> '' AND cf_923 >= DATE '2025-03-03' AND cf_923 <= DATE '2025-05-25'
), e AS (
  SELECT module || '_Enhanced' AS metric_type, tagged_on AS ev_at FROM freetagged_objects
  WHERE tag_id = 12 AND tagger_id = 16 AND module IS NOT NULL AND tagged_on IS NOT NULL
  UNION ALL SELECT 'Accounts_Started', CAST(cf_943 AS TIMESTAMP) FROM accountscf WHERE cf_943 IS NOT NULL
  UNION ALL SELECT 'Contacts_Started', CAST(cf_941 AS TIMESTAMP) FROM contactscf WHERE cf_941 IS NOT NULL
), ad AS (
  SELECT metric_type AS g, CAST(ev_at AS DATE) - CAST(dayofweek(ev_at) - 1 AS INTEGER) AS s, count(*) AS n
  FROM e WHERE ev_at >= TIMESTAMP '2025-03-03 00:00:00' AND ev_at <= TIMESTAMP '2025-05-25 00:00:00'
  GROUP BY 1, 2 ORDER BY metric_type, s LIMIT 1000
)
SELECT 'account_classification' AS section, g AS group_label,
       strftime(s, '%Y-%m-%d') || '_to_' || strftime(least(s + 6, DATE '2025-05-25'), '%Y-%m-%d') AS week, count(*) AS n
FROM cls GROUP BY g, s
UNION ALL
SELECT 'phone_enrichment', g, strftime(s, '%Y-%m-%d') || ' → ' || strftime(s + 6, '%Y-%m-%d'), count(*) FROM ph GROUP BY g, s
UNION ALL
SELECT 'email_verification', g, strftime(s, '%Y-%m-%d') || ' → ' || strftime(s + 6, '%Y-%m-%d'), count(*) FROM em GROUP BY g, s
UNION ALL
SELECT 'address_enhancement', g, strftime(s, '%Y-%m-%d') || ' → ' || strftime(s + 6, '%Y-%m-%d'), n FROM ad
UNION ALL
SELECT 'contact_count_by_account_type', a.account_type, CAST(NULL AS VARCHAR), count(*)
FROM contactdetails c JOIN accounts a ON c.accountid = a.accountid GROUP BY a.account_type
