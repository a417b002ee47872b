-- Weekly label rate, positive rate, exact ROC AUC and average precision of served predictions.
WITH j AS (
  SELECT CAST(date_trunc('week', p.predicted_at) AS DATE) AS week_start, p.churn_probability AS s,
         p.predicted_class, l.churn_next_60d AS label
  FROM prediction_log p JOIN churn_labels l ON l.customer_id = p.customer_id
  WHERE l.churn_next_60d IS NOT NULL
), r AS (
  SELECT week_start, count(*) AS predictions, avg(label) AS label_rate, avg(predicted_class) AS positive_rate
  FROM j GROUP BY week_start
), c AS (
  SELECT week_start, s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM j GROUP BY week_start, s
), cum AS (
  SELECT week_start, pos, neg,
         sum(neg) OVER (PARTITION BY week_start ORDER BY s ROWS UNBOUNDED PRECEDING) - neg AS below,
         sum(pos) OVER (PARTITION BY week_start ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY week_start ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp
  FROM c
), m AS (
  SELECT week_start, sum(pos) AS p, sum(neg) AS n, sum(pos * (below + neg / 2.0)) AS a,
         sum(pos * tp / (tp + fp)::DOUBLE) AS ap
  FROM cum GROUP BY week_start
)
SELECT r.week_start, r.predictions::BIGINT AS predictions, r.label_rate, r.positive_rate,
       CASE WHEN p > 0 AND n > 0 THEN a / (p * n)::DOUBLE END AS roc_auc,
       CASE WHEN p > 0 THEN ap / p END AS average_precision
FROM r JOIN m USING (week_start)
