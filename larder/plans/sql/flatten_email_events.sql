-- One row per event record of every readable e-mail event page.
WITH p AS (
  SELECT DISTINCT file_path, landed_at, body FROM api_page
  WHERE starts_with(file_path, 'landing/email_events/') AND body <> '' AND json_valid(body)
    AND json_type(json_extract(body, '$.events')) = 'ARRAY'),
r AS (SELECT file_path, unnest(json_transform(json_extract(body, '$.events'),
        '[{"created":"BIGINT","id":"VARCHAR","recipient":"VARCHAR","type":"VARCHAR","emailCampaignId":"BIGINT"}]')) AS e FROM p)
SELECT file_path, e.created, e.id, e.recipient, e.type, e.emailCampaignId AS email_campaign_id FROM r
