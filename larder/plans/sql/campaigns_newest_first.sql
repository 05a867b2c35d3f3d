-- Stored campaigns newest first, numbered from 1.
WITH stored AS (
WITH p AS (SELECT DISTINCT file_path, landed_at, body FROM api_page
  WHERE starts_with(file_path, 'landing/campaigns/') AND body <> '' AND json_valid(body)
    AND json_type(json_extract(body, '$.objects')) = 'ARRAY'),
r AS (SELECT file_path, landed_at, unnest(json_transform(json_extract(body, '$.objects'), '[{"ab":"BOOLEAN","analyticsPageType":"VARCHAR","created":"BIGINT","fromName":"VARCHAR","name":"VARCHAR","id":"BIGINT","campaign":"VARCHAR","campaignName":"VARCHAR","allEmailCampaignIds":["BIGINT"]}]')) AS o FROM p),
e AS (
  SELECT file_path, landed_at, unnest(o.allEmailCampaignIds) AS email_campaign_id, o.id, replace(o.name, '✈', '') AS name,
         replace(o.fromName, '✈', '') AS from_name, coalesce(o.campaign, '') AS campaign,
         coalesce(o.campaignName, '') AS campaign_name, o.created, o.ab, o.analyticsPageType AS analytics_page_type
  FROM r),
f AS (SELECT email_campaign_id, min(landed_at) AS first FROM e WHERE email_campaign_id IS NOT NULL GROUP BY 1)
SELECT e.email_campaign_id, e.id, e.name, e.from_name, e.campaign, e.campaign_name, e.created, e.ab, e.analytics_page_type FROM e LEFT JOIN f ON f.email_campaign_id = e.email_campaign_id
WHERE e.email_campaign_id IS NULL OR e.landed_at = f.first
)
SELECT CAST(row_number() OVER (ORDER BY created DESC NULLS FIRST, email_campaign_id ASC NULLS FIRST) AS BIGINT) AS pos,
       email_campaign_id, created
FROM stored
