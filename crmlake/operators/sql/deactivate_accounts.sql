-- Live accounts matched by a deactivation message's domain become ex-customers dated 2025-06-28 (DuckDB).
WITH msgs AS (
    SELECT body FROM inbound_feed
    WHERE feed = 'customer_status' AND json_valid(body) AND json_type(body) = 'OBJECT'
), keys AS (
    SELECT DISTINCT lower(json_extract_string(body, '$.domain')) AS k
    FROM msgs
    WHERE lower(trim(json_extract_string(body, '$.status'), ' ' || chr(9) || chr(10) || chr(13))) = 'inactive'
      AND json_extract_string(body, '$.dataType') = 'account'
      AND json_extract_string(body, '$.domain') <> ''
)
SELECT cf.accountid, '0' AS cf_933, DATE '2025-06-28' AS cf_937, cf.cf_935
FROM accountscf cf
JOIN crmentity e ON e.crmid = cf.accountid AND e.deleted = 0
WHERE lower(cf.cf_869) IN (SELECT k FROM keys)
