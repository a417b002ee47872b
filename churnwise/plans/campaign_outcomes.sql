-- Outcome rollup by campaign and risk level over valid events, each event id counted once.
WITH e AS (
  SELECT * FROM outcome_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), v AS (
  SELECT coalesce(nullif(campaign_id, ''), 'unknown') AS campaign_id,
         coalesce(nullif(risk_level, ''), 'unknown') AS risk_level,
         interaction_count, conversion, revenue_retention, churn_lift
  FROM e
  WHERE conversion IS NOT NULL AND coalesce(interaction_count >= 0, true) AND coalesce(revenue_retention >= 0, true)
)
SELECT campaign_id, risk_level, count(*)::BIGINT AS events,
       coalesce(sum(interaction_count), 0)::BIGINT AS interactions,
       count(*) FILTER (WHERE conversion)::BIGINT AS conversions,
       count(revenue_retention)::BIGINT AS revenue_count, coalesce(sum(revenue_retention), 0.0) AS revenue_sum,
       min(revenue_retention) AS revenue_min, max(revenue_retention) AS revenue_max,
       count(churn_lift)::BIGINT AS lift_count, coalesce(sum(churn_lift), 0.0) AS lift_sum,
       min(churn_lift) AS lift_min, max(churn_lift) AS lift_max
FROM v GROUP BY campaign_id, risk_level
