-- Per-class rows and exact test counts of a stratified 20% hold-out (largest-remainder shares).
WITH o AS (
  SELECT customer_id, count(*) AS total_orders FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), l AS (
  SELECT coalesce(churn_next_60d, 0)::INTEGER AS label FROM churn_labels
), c AS (SELECT label, count(*) AS rows FROM l GROUP BY label),
t AS (SELECT sum(rows) AS n, ceil(0.2 * sum(rows))::BIGINT AS t FROM c),
q AS (
  SELECT c.label, c.rows, t.t * c.rows / t.n::DOUBLE AS exact, floor(t.t * c.rows / t.n::DOUBLE)::BIGINT AS base, t.t
  FROM c, t
), r AS (
  SELECT *, row_number() OVER (ORDER BY exact - base DESC, label) AS rk,
         t - sum(base) OVER () AS missing
  FROM q
)
SELECT label, rows::BIGINT AS rows, (base + CASE WHEN rk <= missing THEN 1 ELSE 0 END)::BIGINT AS test_rows,
       (rows - base - CASE WHEN rk <= missing THEN 1 ELSE 0 END)::BIGINT AS train_rows
FROM r
