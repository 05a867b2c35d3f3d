-- Ledger rows of every landed file version with its archive name.
WITH v AS (
  SELECT DISTINCT file_path, length, landed_at FROM (SELECT file_path, length, landed_at FROM api_page UNION ALL
                                                    SELECT file_path, length, landed_at FROM report_file))
SELECT file_path, length, landed_at,
  'processed_files/' ||
  CASE WHEN contains(regexp_extract(file_path, '([^/]*)$', 1), '.')
       THEN regexp_replace(file_path, '\.[^./]*$', '') || '_' || strftime(landed_at AT TIME ZONE 'UTC', '%Y%m%d') || '.' ||
            regexp_extract(file_path, '\.([^./]*)$', 1)
       ELSE file_path || '_' || strftime(landed_at AT TIME ZONE 'UTC', '%Y%m%d') END AS archive_path
FROM v
