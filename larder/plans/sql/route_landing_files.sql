-- Feed and load flag of every landed file version.
WITH f AS (
  SELECT DISTINCT file_path, landed_at FROM (SELECT file_path, landed_at FROM api_page UNION ALL
                                            SELECT file_path, landed_at FROM report_file)),
g AS (
  SELECT file_path, landed_at,
    CASE
      WHEN regexp_extract(file_path, '^landing/([^/]+)/', 1) IN ('calls','surveys','people','conversations','mailboxes',
           'campaigns','email_events','applicant_exports') THEN regexp_extract(file_path, '^landing/([^/]+)/', 1)
      WHEN starts_with(regexp_extract(file_path, '^reports/([^/]+)/', 1), 'firebase') THEN
        CASE WHEN contains(file_path, 'session_start') THEN 'firebase_session_start'
             WHEN contains(file_path, 'ecomerce_purchase') THEN 'firebase_ecomerce_purchase' ELSE 'firebase' END
      WHEN regexp_extract(file_path, '^reports/([^/]+)/', 1) IN ('adwords','facebook','GoogleAnalytics','applicants')
        THEN regexp_extract(file_path, '^reports/([^/]+)/', 1)
    END AS feed
  FROM f),
lastf AS (SELECT feed, max(file_path) AS last FROM g
          WHERE feed IN ('adwords','facebook','firebase','firebase_session_start','firebase_ecomerce_purchase') GROUP BY feed)
SELECT g.file_path, g.landed_at, g.feed,
  CASE WHEN g.feed IS NULL THEN false WHEN lastf.last IS NOT NULL THEN g.file_path = lastf.last ELSE true END AS is_loaded
FROM g LEFT JOIN lastf ON lastf.feed = g.feed
