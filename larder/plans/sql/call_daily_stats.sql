-- Per day and direction, statistics of the latest version of each call.
WITH p AS (
  SELECT DISTINCT file_path, landed_at, body FROM api_page
  WHERE starts_with(file_path, 'landing/calls/') AND body <> '' AND json_valid(body)
    AND json_type(json_extract(body, '$.calls')) = 'ARRAY'),
r AS (SELECT file_path, landed_at, unnest(json_transform(json_extract(body, '$.calls'), '[{"id":"BIGINT","direction":"VARCHAR","status":"VARCHAR","missed_call_reason":"VARCHAR","started_at":"BIGINT","answered_at":"BIGINT","ended_at":"BIGINT","duration":"BIGINT","direct_link":"VARCHAR","raw_digits":"VARCHAR","cost":"VARCHAR"}]')) AS c FROM p),
x AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.id ORDER BY landed_at DESC, file_path DESC, c.direct_link DESC NULLS LAST,
                                 c.direction DESC NULLS LAST, c.status DESC NULLS LAST, c.missed_call_reason DESC NULLS LAST,
                                 c.started_at DESC NULLS LAST, c.answered_at DESC NULLS LAST, c.ended_at DESC NULLS LAST,
                                 c.duration DESC NULLS LAST) AS rn
  FROM r WHERE c.id IS NOT NULL),
latest AS (SELECT * FROM x WHERE rn = 1)
SELECT CAST(DATE '1970-01-01' + CAST(floor(started_at / 86400) AS INTEGER) AS DATE) AS day, direction,
       count(*) AS calls, count(answered_at) AS answered, count(*) FILTER (WHERE answered_at IS NULL) AS missed,
       CAST(sum(duration) AS BIGINT) AS duration_sum, avg(duration) AS avg_duration
FROM latest GROUP BY 1, 2
