-- Contacts per raw account type of the account they belong to (DuckDB).
SELECT a.account_type, count(*) AS contact_count
FROM contactdetails c JOIN accounts a ON c.accountid = a.accountid
GROUP BY a.account_type
