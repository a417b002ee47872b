-- Weekly campaign review for medium and high risk: conversion, revenue lift over control, churn change.
WITH e AS (
  SELECT * FROM outcome_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), v AS (
  SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, lower(trim(risk_level)) AS risk_level,
         event_time, is_control, conversion, revenue_retention, churned
  FROM e
  WHERE conversion IS NOT NULL AND coalesce(interaction_count >= 0, true) AND coalesce(revenue_retention >= 0, true)
    AND lower(trim(risk_level)) IN ('medium', 'high')
), base AS (
  SELECT risk_level,
         (count(*) FILTER (WHERE churned))::DOUBLE / nullif(count(churned), 0) AS baseline_churn_rate
  FROM v WHERE NOT is_control AND event_time >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
           AND event_time < TIMESTAMPTZ '2025-08-01 00:00:00+00'
  GROUP BY risk_level
), w AS (
  SELECT week_start, risk_level,
         count(*) FILTER (WHERE NOT is_control) AS treated_events,
         count(*) FILTER (WHERE is_control) AS control_events,
         (count(*) FILTER (WHERE NOT is_control AND conversion))::DOUBLE
            / nullif(count(*) FILTER (WHERE NOT is_control), 0) AS conversion_rate,
         (count(*) FILTER (WHERE is_control AND conversion))::DOUBLE
            / nullif(count(*) FILTER (WHERE is_control), 0) AS control_conversion_rate,
         avg(revenue_retention) FILTER (WHERE NOT is_control) AS t_rev,
         avg(revenue_retention) FILTER (WHERE is_control) AS c_rev,
         (count(*) FILTER (WHERE NOT is_control AND churned))::DOUBLE
            / nullif(count(churned) FILTER (WHERE NOT is_control), 0) AS churn_rate
  FROM v GROUP BY week_start, risk_level
)
SELECT w.week_start, w.risk_level, w.treated_events::BIGINT AS treated_events, w.control_events::BIGINT AS control_events,
       w.conversion_rate, w.control_conversion_rate,
       CASE WHEN c_rev <> 0 THEN t_rev / c_rev - 1 END AS revenue_lift,
       w.churn_rate, base.baseline_churn_rate, w.churn_rate - base.baseline_churn_rate AS churn_change
FROM w LEFT JOIN base USING (risk_level)
