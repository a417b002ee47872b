-- Baseline (train) and recent (validation, test) cohort members.
SELECT DISTINCT customer_id,
       CASE WHEN split = 'train' THEN 'baseline' ELSE 'recent' END AS cohort
FROM churn_labels
WHERE customer_id IS NOT NULL AND split IN ('train', 'validation', 'test')
