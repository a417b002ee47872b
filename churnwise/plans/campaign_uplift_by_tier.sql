-- Treated versus control conversion, churn and retained revenue per campaign type and risk tier.
WITH e AS (
  SELECT * FROM outcome_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), camp AS (
  SELECT trim(campaign_id) AS campaign_id, min(campaign_type) AS campaign_type FROM campaign_sends GROUP BY 1
), v AS (
  SELECT coalesce(camp.campaign_type, 'unknown') AS campaign_type,
         coalesce(nullif(lower(trim(e.risk_level)), ''), 'unknown') AS risk_level,
         e.is_control, e.conversion, e.churned, e.revenue_retention
  FROM e LEFT JOIN camp ON camp.campaign_id = nullif(trim(e.campaign_id), '')
  WHERE e.conversion IS NOT NULL AND coalesce(e.interaction_count >= 0, true) AND coalesce(e.revenue_retention >= 0, true)
), g AS (
  SELECT campaign_type, risk_level,
         count(*) FILTER (WHERE NOT is_control) AS treated_events,
         count(*) FILTER (WHERE is_control) AS control_events,
         (count(*) FILTER (WHERE NOT is_control AND conversion))::DOUBLE / nullif(count(*) FILTER (WHERE NOT is_control), 0) AS tc,
         (count(*) FILTER (WHERE is_control AND conversion))::DOUBLE / nullif(count(*) FILTER (WHERE is_control), 0) AS cc,
         (count(*) FILTER (WHERE NOT is_control AND churned))::DOUBLE / nullif(count(churned) FILTER (WHERE NOT is_control), 0) AS tch,
         (count(*) FILTER (WHERE is_control AND churned))::DOUBLE / nullif(count(churned) FILTER (WHERE is_control), 0) AS cch,
         avg(revenue_retention) FILTER (WHERE NOT is_control) AS tr,
         avg(revenue_retention) FILTER (WHERE is_control) AS cr
  FROM v GROUP BY campaign_type, risk_level
)
SELECT campaign_type, risk_level, treated_events::BIGINT AS treated_events, control_events::BIGINT AS control_events,
       tc AS treated_conversion_rate, cc AS control_conversion_rate, tc - cc AS conversion_uplift,
       tch AS treated_churn_rate, cch AS control_churn_rate, cch - tch AS churn_reduction,
       tr AS treated_mean_revenue, cr AS control_mean_revenue,
       CASE WHEN cr <> 0 THEN tr / cr - 1 END AS revenue_lift
FROM g
