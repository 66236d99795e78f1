-- Every header id with its assembled five-part account, or not found (DuckDB).
WITH full_rec AS (
  SELECT e.crmid, e.setype, e.deleted, a.accountname, a.account_type, a.annualrevenue, a.website,
         b.bill_country, b.bill_city, s.ship_country, s.ship_city, cf.cf_869, cf.cf_925, cf.cf_933
  FROM crmentity e JOIN accounts a ON a.accountid = e.crmid
  JOIN accountbillads b ON b.accountaddressid = e.crmid
  JOIN accountshipads s ON s.accountaddressid = e.crmid
  JOIN accountscf cf ON cf.accountid = e.crmid
)
SELECT k.crmid, f.crmid IS NOT NULL AS found, f.setype, f.deleted, f.accountname, f.account_type, f.annualrevenue,
       f.website, f.bill_country, f.bill_city, f.ship_country, f.ship_city, f.cf_869, f.cf_925, f.cf_933
FROM crmentity k LEFT JOIN full_rec f ON f.crmid = k.crmid
