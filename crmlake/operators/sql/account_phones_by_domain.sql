-- For each exact non-empty domain, the lowest-id live account holding it, with its phones (DuckDB).
WITH keys AS (SELECT DISTINCT cf_869 AS domain FROM accountscf WHERE cf_869 IS NOT NULL AND cf_869 <> ''),
live AS (
  SELECT cf.cf_869 AS domain, a.accountid, a.accountname, a.phone, a.otherphone, cf.cf_909, cf.cf_911, cf.cf_913,
         row_number() OVER (PARTITION BY cf.cf_869 ORDER BY a.accountid) AS rn
  FROM accountscf cf JOIN accounts a ON a.accountid = cf.accountid
  JOIN crmentity e ON e.crmid = cf.accountid AND e.deleted = 0
)
SELECT k.domain, l.accountid, l.accountname, l.phone, l.otherphone, l.cf_909, l.cf_911, l.cf_913
FROM keys k LEFT JOIN live l ON l.domain = k.domain AND l.rn = 1
