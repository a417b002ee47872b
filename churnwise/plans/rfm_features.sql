-- Recency and 180-day frequency, spend, return rate, discount, rating and category breadth per customer.
WITH o AS (
  SELECT * FROM order_lines WHERE order_date <= DATE '2025-09-30' AND customer_id IS NOT NULL
), a AS (
  SELECT customer_id, max(order_date) AS last_date,
         count(*) FILTER (WHERE order_date > DATE '2025-04-03') AS frequency_180d,
         sum(gross_amount) FILTER (WHERE order_date > DATE '2025-04-03') AS money,
         avg(returned) FILTER (WHERE order_date > DATE '2025-04-03') AS return_rate_180d,
         avg(discount_pct) FILTER (WHERE order_date > DATE '2025-04-03') AS avg_discount_pct_180d,
         avg(rating) FILTER (WHERE order_date > DATE '2025-04-03') AS avg_rating_180d,
         count(DISTINCT category) FILTER (WHERE order_date > DATE '2025-04-03') AS category_diversity_180d
  FROM o GROUP BY customer_id
)
SELECT p.customer_id,
       coalesce(date_diff('day', a.last_date, DATE '2025-09-30'), 9999)::INTEGER AS recency_days,
       coalesce(a.frequency_180d, 0)::BIGINT AS frequency_180d,
       coalesce(a.money, 0.0) AS monetary_180d,
       a.return_rate_180d, a.avg_discount_pct_180d, a.avg_rating_180d,
       coalesce(a.category_diversity_180d, 0)::BIGINT AS category_diversity_180d
FROM customer_profiles p LEFT JOIN a USING (customer_id)
