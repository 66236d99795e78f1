-- Addresses that engage but are no live contact's, with the live account of their domain (DuckDB).
WITH blanks AS (  -- every character that Unicode counts as white space
  SELECT string_agg(chr(c::INT), '') AS b FROM (
    SELECT unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288] || range(8192, 8203)) AS c)
), events AS (
  SELECT nullif(lower(trim(email, (SELECT b FROM blanks))), '') AS email, 1 AS i, (interaction_type_id IS NOT DISTINCT FROM 42)::INT AS w, 0 AS c, occurred_at AS moment FROM interactions
  UNION ALL SELECT nullif(lower(trim(email, (SELECT b FROM blanks))), ''), 0, 0, 1, timestamp FROM email_clicks
), known AS (
  SELECT nullif(lower(trim(email, (SELECT b FROM blanks))), '') AS email FROM contactdetails JOIN crmentity ON crmid = contactid AND deleted = 0
  UNION SELECT nullif(lower(trim(secondaryemail, (SELECT b FROM blanks))), '') FROM contactdetails JOIN crmentity ON crmid = contactid AND deleted = 0
), owners AS (
  SELECT nullif(lower(trim(cf_869, (SELECT b FROM blanks))), '') AS domain, min(accountid) AS accountid, arg_min(smownerid, accountid) AS smownerid
  FROM accountscf JOIN crmentity ON crmid = accountid AND deleted = 0 GROUP BY 1
), leads AS (
  SELECT email, sum(i)::BIGINT AS interactions, sum(w)::BIGINT AS web_forms, sum(c)::BIGINT AS clicks, min(moment) AS first_seen, max(moment) AS last_seen
  FROM events WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM known WHERE email IS NOT NULL) GROUP BY email
)
SELECT leads.*, accountid, smownerid FROM leads LEFT JOIN owners ON email LIKE '%@%' AND domain = split_part(email, '@', -1)
