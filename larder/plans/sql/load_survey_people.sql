-- Insert-only people: each id from the first landing that carries it.
WITH p AS (SELECT DISTINCT file_path, landed_at, body FROM api_page
  WHERE starts_with(file_path, 'landing/people/') AND body <> '' AND json_valid(body)
    AND json_type(json_extract(body, '$.data')) = 'ARRAY'),
r AS (SELECT landed_at, unnest(json_transform(json_extract(body, '$.data'), '[{"id":"VARCHAR","name":"VARCHAR","email":"VARCHAR","created_at":"BIGINT","last_sent_at":"BIGINT","last_responded_at":"BIGINT","next_survey_scheduled_at":"BIGINT"}]')) AS x FROM p),
f AS (SELECT x.id, min(landed_at) AS first FROM r WHERE x.id IS NOT NULL GROUP BY x.id)
SELECT x.id, x.name, x.email, x.created_at, x.last_sent_at, x.last_responded_at, x.next_survey_scheduled_at
FROM r LEFT JOIN f ON f.id = x.id
WHERE x.id IS NULL OR r.landed_at = f.first
