SELECT count(*) AS row_count,
       count(campaign_id) AS with_campaign,
       count(automation_id) AS with_automation,
       count(*) FILTER (campaign_id IS NULL AND automation_id IS NULL) AS with_neither,
       count(*) FILTER (campaign_id = automation_id) AS ids_equal,
       count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT automation_id) AS automations
FROM opens_and_clicks
