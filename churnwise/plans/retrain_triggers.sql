-- Weekly retrain decision from label shift, AUC / PR-AUC drops and drift alerts persisting three weeks.
WITH j AS (
  SELECT CAST(date_trunc('week', p.predicted_at) AS DATE) AS week_start, p.churn_probability AS s,
         l.churn_next_60d AS label
  FROM prediction_log p JOIN churn_labels l ON l.customer_id = p.customer_id
  WHERE l.churn_next_60d IS NOT NULL
), r AS (SELECT week_start, avg(label) AS label_rate FROM j GROUP BY week_start),
c AS (
  SELECT week_start, s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM j GROUP BY week_start, s
), cum AS (
  SELECT week_start, pos, neg,
         sum(neg) OVER (PARTITION BY week_start ORDER BY s ROWS UNBOUNDED PRECEDING) - neg AS below,
         sum(pos) OVER (PARTITION BY week_start ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY week_start ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp
  FROM c
), m AS (
  SELECT week_start,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg))::DOUBLE END AS auc,
         CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)::DOUBLE) / sum(pos) END AS ap
  FROM cum GROUP BY week_start
), q AS (SELECT * FROM r JOIN m USING (week_start)),
first_week AS (SELECT auc AS first_auc, ap AS first_ap FROM q ORDER BY week_start LIMIT 1),
train AS (SELECT avg(churn_next_60d) AS tr FROM churn_labels WHERE split = 'train'),
d AS (SELECT DISTINCT ON (run_id, feature) * FROM drift_reports),
a AS (
  SELECT DISTINCT feature, CAST(date_trunc('week', run_at) AS DATE) AS wk
  FROM d
  WHERE coalesce(ks_stat > 0.2, false)
     OR (CASE WHEN baseline_mean = 0 THEN recent_mean <> 0
              ELSE abs(recent_mean - baseline_mean) / abs(baseline_mean) > 0.2 END)
), persist AS (
  SELECT DISTINCT a0.wk FROM a a0
  JOIN a a1 ON a1.feature = a0.feature AND a1.wk = a0.wk - INTERVAL 7 DAY
  JOIN a a2 ON a2.feature = a0.feature AND a2.wk = a0.wk - INTERVAL 14 DAY
), flags AS (
  SELECT q.week_start,
         coalesce(abs(q.label_rate - train.tr) / train.tr > 0.1, false) AS label_shift,
         coalesce(q.auc < first_week.first_auc - 0.05, false) AS auc_drop,
         coalesce(q.ap < first_week.first_ap - 0.05, false) AS pr_auc_drop,
         persist.wk IS NOT NULL AS drift_persist
  FROM q CROSS JOIN train CROSS JOIN first_week LEFT JOIN persist ON persist.wk = q.week_start
)
SELECT *, label_shift OR auc_drop OR pr_auc_drop OR drift_persist AS retrain FROM flags
