-- Each non-empty account website reduced to lower-cased scheme and authority, cut to 100 characters (DuckDB).
WITH p AS (
  SELECT accountid, website,
         regexp_extract(website, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)', 1) AS scheme,
         regexp_extract(website, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)', 2) AS authority
  FROM accounts WHERE website IS NOT NULL AND website <> ''
)
SELECT accountid, website,
       CASE WHEN scheme = '' OR authority = '' THEN '' ELSE substring(lower(scheme) || '://' || authority, 1, 100) END AS base_url
FROM p
