-- Mailboxes of the newest mailbox landing.
WITH p AS (SELECT DISTINCT file_path, landed_at, body FROM api_page
  WHERE starts_with(file_path, 'landing/mailboxes/') AND body <> '' AND json_valid(body)
    AND json_type(json_extract(body, '$.mailboxes')) = 'ARRAY'),
r AS (SELECT landed_at, unnest(json_transform(json_extract(body, '$.mailboxes'), '[{"id":"BIGINT","name":"VARCHAR","email":"VARCHAR","slug":"VARCHAR","createdAt":"VARCHAR"}]')) AS m FROM p)
SELECT m.id, m.name, m.email, m.slug, m.createdAt AS created_at FROM r WHERE landed_at = (SELECT max(landed_at) FROM r)
