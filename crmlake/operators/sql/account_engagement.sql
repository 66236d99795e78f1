-- Engagement of every live account through the addresses of its live contacts (DuckDB).
WITH c AS (
  SELECT d.accountid, d.contactid, lower(d.email) AS address FROM contactdetails d JOIN crmentity e ON e.crmid = d.contactid
  WHERE e.deleted = 0 AND d.accountid IS NOT NULL
), hits AS (
  SELECT DISTINCT c.accountid, i.id, i.interaction_type_id, i.occurred_at
  FROM c JOIN interactions i ON lower(i.email) = c.address WHERE i.email <> ''
), per AS (
  SELECT accountid, count(*) AS interactions, count(DISTINCT interaction_type_id) AS types,
         count(DISTINCT CAST(occurred_at AS DATE)) AS days, max(occurred_at) AS latest
  FROM hits GROUP BY accountid
), people AS (
  SELECT accountid, count(*) AS contacts,
         count(*) FILTER (WHERE address <> '' AND address IN (SELECT lower(email) FROM interactions WHERE email IS NOT NULL)) AS engaged
  FROM c GROUP BY accountid
)
SELECT a.accountid, a.accountname, coalesce(contacts, 0) AS contacts, coalesce(engaged, 0) AS engaged_contacts,
       coalesce(interactions, 0) AS interactions, coalesce(types, 0) AS interaction_types_used,
       coalesce(days, 0) AS active_days, latest AS last_interaction
FROM accounts a JOIN crmentity e ON e.crmid = a.accountid AND e.deleted = 0
LEFT JOIN people USING (accountid) LEFT JOIN per USING (accountid)
