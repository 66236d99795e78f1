-- Load checks per CRM table: rows, null keys, rows of repeated keys, not-null breaches.
SELECT 'crmentity' AS table_name, (SELECT count(*) FROM crmentity)::BIGINT AS row_count, (SELECT count(*) FROM crmentity WHERE crmid IS NULL)::BIGINT AS null_key_rows,
       (SELECT count(*) FROM crmentity WHERE crmid IN (SELECT crmid FROM crmentity WHERE crmid IS NOT NULL GROUP BY crmid HAVING count(*) > 1))::BIGINT AS duplicate_key_rows, (SELECT count(*) FROM crmentity WHERE crmid IS NULL OR smcreatorid IS NULL OR smownerid IS NULL OR modifiedby IS NULL OR createdtime IS NULL OR modifiedtime IS NULL OR version IS NULL OR deleted IS NULL)::BIGINT AS not_null_violations
UNION ALL
SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts)::BIGINT AS row_count, (SELECT count(*) FROM accounts WHERE accountid IS NULL)::BIGINT AS null_key_rows,
       (SELECT count(*) FROM accounts WHERE accountid IN (SELECT accountid FROM accounts WHERE accountid IS NOT NULL GROUP BY accountid HAVING count(*) > 1))::BIGINT AS duplicate_key_rows, (SELECT count(*) FROM accounts WHERE accountid IS NULL OR account_no IS NULL OR accountname IS NULL)::BIGINT AS not_null_violations
UNION ALL
SELECT 'accountscf' AS table_name, (SELECT count(*) FROM accountscf)::BIGINT AS row_count, (SELECT count(*) FROM accountscf WHERE accountid IS NULL)::BIGINT AS null_key_rows,
       (SELECT count(*) FROM accountscf WHERE accountid IN (SELECT accountid FROM accountscf WHERE accountid IS NOT NULL GROUP BY accountid HAVING count(*) > 1))::BIGINT AS duplicate_key_rows, (SELECT count(*) FROM accountscf WHERE accountid IS NULL OR cf_933 IS NULL)::BIGINT AS not_null_violations
UNION ALL
SELECT 'accountbillads' AS table_name, (SELECT count(*) FROM accountbillads)::BIGINT AS row_count, (SELECT count(*) FROM accountbillads WHERE accountaddressid IS NULL)::BIGINT AS null_key_rows,
       (SELECT count(*) FROM accountbillads WHERE accountaddressid IN (SELECT accountaddressid FROM accountbillads WHERE accountaddressid IS NOT NULL GROUP BY accountaddressid HAVING count(*) > 1))::BIGINT AS duplicate_key_rows, (SELECT count(*) FROM accountbillads WHERE accountaddressid IS NULL)::BIGINT AS not_null_violations
UNION ALL
SELECT 'accountshipads' AS table_name, (SELECT count(*) FROM accountshipads)::BIGINT AS row_count, (SELECT count(*) FROM accountshipads WHERE accountaddressid IS NULL)::BIGINT AS null_key_rows,
       (SELECT count(*) FROM accountshipads WHERE accountaddressid IN (SELECT accountaddressid FROM accountshipads WHERE accountaddressid IS NOT NULL GROUP BY accountaddressid HAVING count(*) > 1))::BIGINT AS duplicate_key_rows, (SELECT count(*) FROM accountshipads WHERE accountaddressid IS NULL)::BIGINT AS not_null_violations
UNION ALL
SELECT 'contactdetails' AS table_name, (SELECT count(*) FROM contactdetails)::BIGINT AS row_count, (SELECT count(*) FROM contactdetails WHERE contactid IS NULL)::BIGINT AS null_key_rows,
       (SELECT count(*) FROM contactdetails WHERE contactid IN (SELECT contactid FROM contactdetails WHERE contactid IS NOT NULL GROUP BY contactid HAVING count(*) > 1))::BIGINT AS duplicate_key_rows, (SELECT count(*) FROM contactdetails WHERE contactid IS NULL OR contact_no IS NULL OR lastname IS NULL)::BIGINT AS not_null_violations
UNION ALL
SELECT 'contactscf' AS table_name, (SELECT count(*) FROM contactscf)::BIGINT AS row_count, (SELECT count(*) FROM contactscf WHERE contactid IS NULL)::BIGINT AS null_key_rows,
       (SELECT count(*) FROM contactscf WHERE contactid IN (SELECT contactid FROM contactscf WHERE contactid IS NOT NULL GROUP BY contactid HAVING count(*) > 1))::BIGINT AS duplicate_key_rows, (SELECT count(*) FROM contactscf WHERE contactid IS NULL OR cf_927 IS NULL)::BIGINT AS not_null_violations
UNION ALL
SELECT 'interactions' AS table_name, (SELECT count(*) FROM interactions)::BIGINT AS row_count, (SELECT count(*) FROM interactions WHERE id IS NULL)::BIGINT AS null_key_rows,
       (SELECT count(*) FROM interactions WHERE id IN (SELECT id FROM interactions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT AS duplicate_key_rows, (SELECT count(*) FROM interactions WHERE id IS NULL)::BIGINT AS not_null_violations
UNION ALL
SELECT 'interaction_types' AS table_name, (SELECT count(*) FROM interaction_types)::BIGINT AS row_count, (SELECT count(*) FROM interaction_types WHERE id IS NULL)::BIGINT AS null_key_rows,
       (SELECT count(*) FROM interaction_types WHERE id IN (SELECT id FROM interaction_types WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT AS duplicate_key_rows, (SELECT count(*) FROM interaction_types WHERE id IS NULL)::BIGINT AS not_null_violations
UNION ALL
SELECT 'freetagged_objects' AS table_name, (SELECT count(*) FROM freetagged_objects)::BIGINT AS row_count, 0::BIGINT AS null_key_rows,
       0::BIGINT AS duplicate_key_rows, (SELECT count(*) FROM freetagged_objects WHERE FALSE)::BIGINT AS not_null_violations
UNION ALL
SELECT 'phone_enrichment_logs' AS table_name, (SELECT count(*) FROM phone_enrichment_logs)::BIGINT AS row_count, 0::BIGINT AS null_key_rows,
       0::BIGINT AS duplicate_key_rows, (SELECT count(*) FROM phone_enrichment_logs WHERE FALSE)::BIGINT AS not_null_violations
