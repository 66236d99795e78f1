-- Enrichment steps done and open for every live account and contact (DuckDB).
WITH s AS (
  SELECT 'account' AS entity, a.accountid AS crmid, coalesce(f.cf_925 > DATE '1970-01-01', false) AS classified,
         CAST(NULL AS BOOLEAN) AS email_verified, f.cf_943 IS NOT NULL AS address_started
  FROM accounts a LEFT JOIN accountscf f USING (accountid)
  UNION ALL
  SELECT 'contact', c.contactid, NULL, coalesce(f.cf_907 <> '', false), f.cf_941 IS NOT NULL
  FROM contactdetails c LEFT JOIN contactscf f USING (contactid)
), t AS (
  SELECT s.entity, s.crmid, e.smownerid, classified, email_verified,
         EXISTS (SELECT 1 FROM phone_enrichment_logs p WHERE p.crmid = s.crmid AND p.Phone NOT IN ('', 'None')) AS phone_found,
         address_started,
         EXISTS (SELECT 1 FROM freetagged_objects o WHERE o.object_id = s.crmid AND tag_id = 12 AND tagger_id = 16
                 AND module IS NOT NULL) AS address_enhanced
  FROM s JOIN crmentity e ON e.crmid = s.crmid AND e.deleted = 0
)
SELECT *, CAST((classified IS FALSE) AS INT) + CAST((email_verified IS FALSE) AS INT) + CAST((phone_found IS FALSE) AS INT)
          + CAST((address_started IS FALSE) AS INT) + CAST((address_enhanced IS FALSE) AS INT) AS open_steps
FROM t
