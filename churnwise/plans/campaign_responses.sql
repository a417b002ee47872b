WITH sends AS (
    SELECT DISTINCT ON (send_id) send_id, customer_id, campaign_id, sent_at FROM campaign_sends
), used AS (
    SELECT DISTINCT event_id, customer_id, event_time, event_type, device, url_path, campaign_id
    FROM web_events
    WHERE ingested_at <= event_time + INTERVAL 72 HOURS
), met AS (
    SELECT s.send_id, e.event_time, lower(trim(e.event_type)) AS kind, e.campaign_id = s.campaign_id AS own
    FROM sends s JOIN used e
        ON e.customer_id = s.customer_id AND e.event_time >= s.sent_at AND e.event_time <= s.sent_at + INTERVAL 48 HOURS
)
SELECT s.send_id, s.customer_id, s.campaign_id, s.sent_at,
    count(*) FILTER (kind = 'email_open' AND own) AS opens,
    count(*) FILTER (kind = 'campaign_click' AND own) AS clicks,
    min(event_time) FILTER (kind IN ('email_open', 'campaign_click') AND own) AS first_response_at,
    count(*) FILTER (kind = 'purchase') AS purchases
FROM sends s LEFT JOIN met USING (send_id)
GROUP BY ALL
