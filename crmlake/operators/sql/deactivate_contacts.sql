-- Live contacts matched by a deactivation message's email become ex-customers dated 2025-06-28 (DuckDB).
WITH msgs AS (
    SELECT body FROM inbound_feed
    WHERE feed = 'customer_status' AND json_valid(body) AND json_type(body) = 'OBJECT'
), keys AS (
    SELECT DISTINCT lower(json_extract_string(body, '$.email')) AS k
    FROM msgs
    WHERE lower(trim(json_extract_string(body, '$.status'), ' ' || chr(9) || chr(10) || chr(13))) = 'inactive'
      AND json_extract_string(body, '$.dataType') = 'contact'
      AND json_extract_string(body, '$.email') <> ''
)
SELECT c.contactid, '0' AS cf_927, DATE '2025-06-28' AS cf_931, cf.cf_929
FROM contactdetails c
JOIN contactscf cf ON cf.contactid = c.contactid
JOIN crmentity e ON e.crmid = c.contactid AND e.deleted = 0
WHERE lower(c.email) IN (SELECT k FROM keys)
