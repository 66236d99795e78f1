-- For each lower-cased domain, the profile of the lowest-id live account with all five parts (DuckDB).
WITH keys AS (SELECT DISTINCT lower(cf_869) AS domain_key FROM accountscf WHERE cf_869 IS NOT NULL AND cf_869 <> ''),
cand AS (
  SELECT lower(cf.cf_869) AS domain_key, a.accountid, a.accountname, a.account_type, a.website,
         CASE WHEN a.annualrevenue <> 0 THEN CAST(a.annualrevenue AS DOUBLE) END AS annualrevenue,
         b.bill_country, s.ship_country, strftime(cf.cf_885, '%Y-%m-%d') AS cf_885,
         CASE WHEN cf.cf_891 <> 0 THEN CAST(cf.cf_891 AS DOUBLE) END AS cf_891,
         row_number() OVER (PARTITION BY lower(cf.cf_869) ORDER BY a.accountid) AS rn
  FROM crmentity e JOIN accounts a ON a.accountid = e.crmid
  JOIN accountbillads b ON b.accountaddressid = e.crmid
  JOIN accountshipads s ON s.accountaddressid = e.crmid
  JOIN accountscf cf ON cf.accountid = e.crmid
  WHERE e.deleted = 0
)
SELECT k.domain_key, c.accountid, c.accountname, c.account_type, c.website, c.annualrevenue, c.bill_country,
       c.ship_country, c.cf_885, c.cf_891
FROM keys k LEFT JOIN cand c ON c.domain_key = k.domain_key AND c.rn = 1
