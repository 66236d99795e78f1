-- Corporate groups: every live account follows its parents to the one without, or to the lowest id of a loop (DuckDB).
WITH RECURSIVE live AS (
  SELECT a.* FROM accounts a JOIN crmentity ON crmid = accountid AND deleted = 0
), up AS (
  SELECT l.accountid AS id, p.accountid AS parent FROM live l LEFT JOIN live p ON p.accountid = l.parentid AND p.accountid <> l.accountid
), reach AS (
  SELECT id, parent AS seen FROM up WHERE parent IS NOT NULL
  UNION SELECT r.id, u.parent FROM reach r JOIN up u ON u.id = r.seen WHERE u.parent IS NOT NULL
), heads AS (
  SELECT id FROM reach GROUP BY id HAVING min(seen) = id
), tree AS (
  SELECT id, CASE WHEN id NOT IN (SELECT id FROM heads) THEN parent END AS parent FROM up
), way AS (
  SELECT id, id AS top, 1 AS level FROM tree WHERE parent IS NULL
  UNION ALL SELECT t.id, w.top, w.level + 1 FROM way w JOIN tree t ON t.parent = w.id
), people AS (
  SELECT accountid AS id, count(*) AS n FROM contactdetails JOIN crmentity ON crmid = contactid AND deleted = 0 GROUP BY 1
)
SELECT top AS top_accountid, max(accountname) FILTER (WHERE way.id = top) AS accountname, count(*) AS accounts, max(level) AS levels,
       count(*) FILTER (WHERE cf_933 = '1') AS customers, coalesce(sum(n), 0)::BIGINT AS contacts,
       sum(coalesce(annualrevenue, 0)) AS total_revenue
FROM way JOIN live ON live.accountid = way.id LEFT JOIN accountscf c ON c.accountid = way.id LEFT JOIN people ON people.id = way.id
GROUP BY top
